"""The whole pipeline on small tables with nulls, repeated rows and copies."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.rows import words
from triplake.llm.frames import stored


def _texts() -> dict[int, str | None]:
    """Made-up documents: plain ones, abusive ones, copies, a shared notice and a shared passage."""
    notice, passage = "This notice may be copied by anyone at any time", " ".join(words(7777, 60))
    texts: dict[int, str | None] = {i: f"{' '.join(words(i, 120))}\n{notice}" for i in range(60)}
    texts |= {100 + i: f"you stupid idiot shut up you moron {' '.join(words(100 + i, 8))} you pathetic idiot!!" for i in range(40)}
    texts |= {200: texts[3], 201: texts[3], 202: f"{' '.join(words(202, 90))} {passage}", 203: f"{passage} {' '.join(words(203, 90))}"}
    return texts | {300: None, 301: "", 302: " \n "}


def test_every_stage_does_its_part(spark, tmp_path):
    texts = _texts()
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()]
    rows += [rows[5], (None, "a text without an id", None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 200)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert name == "packing" or docs.columns == columns
        left[name] = docs
    kept = {name: {r.doc_id: r.text for r in df.collect()} for name, df in left.items() if name != "packing"}
    assert set(texts) - set(kept["toxicity"]) == set(range(100, 140))
    assert all("notice" not in (kept["line dedup"][i] or "") for i in range(1, 60)) and "notice" in kept["line dedup"][0]
    assert {200, 201} & set(kept["near-duplicate documents"]) == set() and {*range(60), 202, 203, None} <= set(kept["near-duplicate documents"])
    last = kept["repeated passages"]
    assert last[203] == " ".join(words(203, 90)) and last[202] == texts[202]
    assert {r.doc_id for r in left["packing"].collect()} == set(last)


def test_whole_tables_with_odd_rows(spark):
    root = data_dir("odd")
    pieces = corpus_pipeline.run(spark, root).collect()
    ends: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert ends and max(ends.values()) <= 4096
