"""The manifest against a plain recursive one on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_texts, words
from triplake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at long, received long"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _top(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [_digest("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)]
    return nodes[0]


def _rows() -> list[tuple]:
    rows = [(i, f"s{i % 3}", ["en", "fr", "é", None][min(i % 7, 3)], i, " ".join(words(i, 5))) for i in range(150)]
    rows += [(i, None, "one", None, text) for i, text in odd_texts().items()]
    # A language of its own, repeated rows, one id with two texts, and rows without an id.
    return [*rows, (500, "s", "only", 1, "x"), rows[3], rows[3], (7, "s", "en", 1, "other"), (None, "s", "en", 1, "a"), (None, None, None, None, None)]


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_a_recursive_one(spark, monkeypatch, arity):
    monkeypatch.setattr(manifest, "LEVELS", 2)  # several steps of blocks with few rows
    rows = _rows()
    docs = spark.createDataFrame([(*r, "t", 1, 5) for r in rows], SCHEMA)
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: _top([_leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))], arity) for g in order}
    root = _top([tops[g] for g in order], arity)
    got = manifest.build_manifest(docs, arity=arity).collect()
    want = sorted((str(r[0]), _leaf(r), tops[r[2]], root, root, True) for r in rows)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.folded_root, r.verified) for r in got) == want


def test_only_altered_rows_fail(spark):
    docs = spark.createDataFrame([(*r, "t", 1, 5) for r in _rows()], SCHEMA)
    copy = docs.withColumn("text_received", F.when(F.col("doc_id") % 10 == 4, F.concat("text", F.lit("."))).otherwise(F.col("text")))
    got = manifest.build_manifest(copy, received={"text": "text_received"}).collect()
    assert {r.doc_id for r in got if not r.verified} == {*range(4, 150, 10), 904}


def test_empty_and_single(spark):
    docs = spark.createDataFrame([(1, "s", "en", 2, "ab", "t", 1, 5)], SCHEMA)
    row = manifest.build_manifest(docs).first()
    assert row.leaf == row.subroot == row.root == _leaf((1, "s", "en", 2, "ab")) and row.siblings == []
    assert manifest.build_manifest(docs.limit(0)).count() == 0
