"""Vector links and search against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np

from triplake.llm import vector_links, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, n long, id string"


def _vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    rows = np.concatenate([base, base[:60] + 0.1 * rng.standard_normal((60, 16)), base[:20], 3 * base[5:6]]).astype(np.float32)
    labels = [i % 60 % 3 for i in range(len(rows))]
    data = [(i, [float(v) for v in x], labels[i], 1, "x") for i, x in enumerate(rows)]
    good = data[1]
    odd = [None, [], [0.0] * 16, [None] + good[1][1:], [float("nan")] + good[1][1:], [float("inf")] + good[1][1:], [1.0, 2.0]]
    data += [(1000 + k, x, 1, 1, "x") for k, x in enumerate(odd)] + [(1100, good[1], None, 1, "x")]
    return spark.createDataFrame(data, SCHEMA), rows.astype(float), np.array(labels)


def test_links_equal_brute_force(spark):
    frame, x, labels = _vectors(spark)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    least = np.arange(len(x))
    for _ in range(len(x)):
        least = np.minimum(least, np.where(near, least, len(x)).min(axis=1))
    rows = {r.vec_id: r for r in vector_links.link_vectors(frame).collect()}
    assert near.sum() > 100 and len(rows) == len(x) + 8
    assert [rows[i].n_links for i in range(len(x))] == near.sum(axis=1).tolist()
    assert [rows[i].component_id for i in range(len(x))] == least.tolist()
    assert all(r.n_links == 0 and r.component_id == i and r.kept for i, r in rows.items() if i >= 1000)
    assert vector_links.link_vectors(frame.limit(0)).count() == 0


def test_search_finds_the_nearest(spark):
    frame, x, _ = _vectors(spark)
    x = np.concatenate([x, x[1:2]])
    ids = np.append(np.arange(len(x) - 1), 1100)
    found = {}
    for r in vector_search.search_vectors(frame, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {int(i) for i in ids if i % 20 == 0}
    hits = []
    for q, answers in found.items():
        scores = x @ x[ids.tolist().index(q)]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        hits.append(len({int(ids[i]) for i in best} & {i for i, _ in answers}) / 10)
        assert len(answers) == 10 and answers == sorted(answers, key=lambda a: (-a[1], a[0]))
    assert np.mean(hits) >= 0.9
    assert vector_search.search_vectors(frame.limit(0)).count() == 0


def test_each_dimension_is_a_group_of_its_own(spark):
    rng = np.random.default_rng(8)
    rows = [rng.standard_normal(16).tolist() for _ in range(50)] + [rng.standard_normal(8).tolist() for _ in range(20)]
    rows += [rows[3], rows[60], rows[60]]
    frame = spark.createDataFrame([(i, x, 1, 1, "x") for i, x in enumerate(rows)], SCHEMA)
    links = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(frame, cosine=0.99).collect()}
    assert {i: x for i, x in links.items() if x[0]} == {3: (1, 3), 70: (1, 3), 60: (2, 60), 71: (2, 60), 72: (2, 60)}
    found = {}
    for r in vector_search.search_vectors(frame, k=5).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == {0, 20, 40, 60} and {71, 72} <= found[60]
    assert all(len(x) == 5 and {len(rows[i]) for i in x} == {len(rows[q])} for q, x in found.items())


def test_missing_and_repeated_ids(spark):
    rng = np.random.default_rng(2)
    a, b, c, *others = [rng.standard_normal(16).astype(np.float32).tolist() for _ in range(43)]
    rows = [(7, a), (7, b), (7, b), (None, a), (9, b), (None, c), (None, c), (20, a), (20, a), (20, others[0])]
    rows += [(100 + i, x) for i, x in enumerate(others)]
    frame = spark.createDataFrame([(i, x, 1, 1, "x") for i, x in rows], SCHEMA)
    links = sorted(((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in vector_links.link_vectors(frame).collect()))
    assert len(links) == len(rows) and links[:10] == [
        (0, 1, 0, True), (0, 1, 0, True), (0, 3, 7, False), (7, 2, 7, True), (7, 2, 7, True), (7, 3, 7, True),
        (9, 2, 7, False), (20, 1, 20, True), (20, 3, 7, False), (20, 3, 7, False),
    ]
    found = {}
    for r in vector_search.search_vectors(frame, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {20, 100, 120}
    # Of the three rows with id 20 the least vector counts.
    least = np.array(min(a, others[0]), float)
    for vec_id, score in found[20]:
        assert vec_id not in (None, 20) and score in [float((np.array(x, float) * least).sum()) for i, x in rows if i == vec_id]
    assert all(len({i for i, _ in answers}) == 5 for answers in found.values())
