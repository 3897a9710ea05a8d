"""Exact search and whitening against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from triplake.llm import vector_approximation, whitening

SCHEMA = "vec_id long, embedding array<float>, size int, n long, block string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [None if v is None else float(v) for v in x], 1, 1, "b") for i, x in rows], SCHEMA)


def _vectors():
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)), np.zeros((1, 12))])
    return np.concatenate([x, x[:50], 100 * x[7:8]]).astype(np.float32)


def _odd(good):
    """Vectors that take no part."""
    return [None, [], [None, *good[1:]], [float("nan"), *good[1:]], [float("inf"), *good[1:]]]


@pytest.mark.parametrize("block", [64, 8192])
def test_search_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(vector_approximation, "BLOCK", block)
    x = _vectors()
    # Id 20 has two vectors, of which the lesser counts; one row has no id.
    rows = [*enumerate(x), *((2000 + 20 * k, v) for k, v in enumerate(_odd(x[0]))), (20, x[21]), (None, x[0])]
    held = {i: np.floor(64 * v.astype(float)).astype(int) for i, v in enumerate(x)}
    held[20] = min(held[20], held[21], key=tuple)
    ids = np.array(list(held))
    steps = np.array(list(held.values()))
    want = set()
    for q in ids[ids % 20 == 0]:
        scores = steps @ held[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        want |= {(int(q), k, int(ids[i]), int(scores[i])) for k, i in enumerate(best, start=1)}
    assert {tuple(r) for r in vector_approximation.search_exactly(_frame(spark, rows), k=10).collect()} == want


def test_search_in_few_rows_and_by_length(spark):
    rows = [(0, [1, 2]), (1, [2, 2]), (20, [1, 1, 1]), (40, [3, 3]), (60, [1])]
    got = {tuple(r) for r in vector_approximation.search_exactly(_frame(spark, rows)).collect()}
    one = 64 * 64
    assert got == {(0, 1, 40, 9 * one), (0, 2, 1, 6 * one), (40, 1, 1, 12 * one), (40, 2, 0, 9 * one)}
    assert vector_approximation.search_exactly(_frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 1000])
def test_whitening_equals_brute_force(spark, scale):
    x = _vectors() * np.float32(scale)
    rows = [*enumerate(x), *((2000 + k, v) for k, v in enumerate(_odd(x[0])))]
    got = {(r.vec_id, r.component): r for r in whitening.whitened_components(_frame(spark, rows), 5).collect()}
    steps = np.floor(1024 * x.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), steps.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(steps.T.astype(float), bias=True))
    places = (steps - sums / n) @ turned[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 5 * n
    for k in range(5):
        mine = np.array([got[i, k + 1].whitened for i in range(n)])
        assert np.allclose(mine * np.sign(mine @ places[:, k]), places[:, k], atol=1e-8)
        assert np.isclose(got[0, k + 1].explained, values[::-1][k] / values.sum())
    assert [int(got[i, 1].deviation) for i in range(n)] == [sum(int(v) ** 2 for v in n * row - sums) for row in steps.astype(object)]
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-9


def test_whitening_without_variance(spark):
    rows = [(i, [1.0, 2.0]) for i in range(4)] + [(10, [1.0, 0.0, 0.0]), (11, [0.0, 0.0, 0.0])]
    got = {(r.vec_id, r.component): r.whitened for r in whitening.whitened_components(_frame(spark, rows)).collect()}
    assert {k for k, v in got.items() if v is not None} == {(10, 1), (11, 1)} and len(got) == 4 * 2 + 2 * 3
    assert abs(got[10, 1]) == pytest.approx(1) and got[10, 1] == pytest.approx(-got[11, 1])
    assert whitening.whitened_components(_frame(spark, rows).limit(0)).count() == 0
