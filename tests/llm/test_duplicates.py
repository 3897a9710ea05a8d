"""Line, passage and document deduplication against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, words
from triplake.llm import line_templates, near_duplicates, repeated_passages


def test_recurring_templates_go_and_sentences_stay(spark):
    own = {i: " ".join(words(i, 30)) for i in range(30)}
    texts = {i: f"{own[i]}\nPage {i} of {i + 7} printed by office\nAll rights reserved." for i in own}
    docs = documents(spark, texts | {50: "Seen once 5 times.\n\nAnd again."} | odd_texts())
    out = line_templates.drop_recurring_lines(docs)
    kept = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and len(kept) == 36
    assert kept[0] == texts[0] and all(kept[i] == own[i] for i in range(1, 30))
    assert {i: kept[i] for i in odd_texts()} == odd_texts() and kept[50] == "Seen once 5 times.\n\nAnd again."
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_fields_whose_values_recur_stay_variable(spark):
    """Made-up notices with two word fields: each value is in 30 documents, each combination in one."""
    names = [chr(97 + k // 26) + chr(97 + k % 26) for k in range(30)]
    notices = [f"This article was written by {a} for {b} and may not be copied" for a in names for b in names]
    other = [f"This article was never meant to please {a} or any other reader here" for a in names[:12]]
    single = "This article was about one thing that nobody else has written on yet"
    texts = {i: f"{words(i, 5)[0]}\n{line}" for i, line in enumerate([*notices, *other, single])}
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert {i for i in texts if kept[i] == texts[i]} == {0, len(notices), len(texts) - 1}


def test_one_document_of_very_many_lines(spark):
    """A made-up log whose lines are all different, and a notice that it shares with others; it recurs within the log."""
    log = [f"{a} {b} {words(a * 400 + b, 1)[0]}" for a, b in ((k // 300, k % 300) for k in range(100_000))]
    log = [line.replace("0", "zero").translate(str.maketrans("123456789", "abcdefghi")) for line in log]
    notice = "This notice may be copied by anyone"
    texts = {i: f"{words(i, 9)}\n{notice}" for i in range(15)} | {20: "\n".join([notice, *log[:50_000], notice, notice, *log[50_000:], notice])}
    start = time.monotonic()
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert kept[20] == "\n".join(log) and kept[0] == texts[0] and all(kept[i] == str(words(i, 9)) for i in range(1, 15))
    assert time.monotonic() - start < 120


def test_repeated_ids_with_other_texts_lose_their_own_lines(spark):
    notice = "This notice may be copied by anyone"
    texts = [(i, f"{notice}\nown {words(i, 3)}") for i in range(12)]
    texts += [(5, f"first\nsecond\n{notice}"), (5, "no such line"), (5, None), (None, notice)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = [(i, t if i in (0, None) or t is None else "\n".join(x for x in t.split("\n") if x != notice)) for i, t in texts]
    assert sorted(map(str, map(tuple, line_templates.drop_recurring_lines(docs).collect()))) == sorted(map(str, want))


def test_near_copies_are_one_class(spark):
    texts = {}
    for group in range(12):
        base = words(group, 200)
        for copy in range(6):
            text = list(base)
            if copy:
                text[copy * 30] = "changed"
            texts[group * 10 + copy] = " ".join(text)
        texts[group * 10 + 6] = texts[group * 10]
        texts[group * 10 + 7] = " ".join(base[:100] + words(1000 + group, 100))
    docs = documents(spark, texts | odd_texts())
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert all(classes[i] == (i if i % 10 == 7 else i // 10 * 10) for i in texts)
    assert classes[900] == classes[901] == 900 and classes[904] == 904
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == 24 + 4
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_rows_without_an_id_have_no_class(spark):
    text = " ".join(words(1, 50))
    docs = documents(spark, {1: text, 2: text, 3: text, 4: text}).withColumn("doc_id", F.when(F.col("doc_id") < 3, F.col("doc_id")))
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted(map(tuple, classes), key=str) == [(1, 1), (2, 1), (None, None), (None, None)]
    assert near_duplicates.keep_one_of_each(docs).count() == 3


def test_large_bucket_of_loose_copies_loses_no_link(spark):
    """Made-up copies that differ enough for many to be linked only through others."""
    draw, base = random.Random(5), words(5, 150)
    texts = {}
    for i in range(150):
        text = list(base)
        for k in range(draw.choice([1, 2, 3, 5])):
            text[draw.randrange(150)] = f"other{i}x{k}"
        texts[i] = " ".join(text)
    docs = documents(spark, texts)
    weights = near_duplicates.word_weights(docs)
    column = pa.array([texts[i] for i in range(150)])
    alike = near_duplicates.block_similarity(column, column, weights)
    least, group = 0.8, list(range(150))
    for _ in group:
        group = [min(group[j] for j in range(150) if alike[i, j] >= least) for i in range(150)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, least).collect()}
    assert 1 < len(set(group)) < 120
    assert got == dict(enumerate(group))


def test_repeated_passages_equal_brute_force(spark):
    passage = words(77, 60)
    texts = {i: " ".join(words(i, 100) + (passage[i % 7 :] if i % 3 else []) + words(i + 500, 25)) for i in range(40)}
    texts |= {60: texts[3], 61: "again " * 70, 62: "one two " * 30, 63: " ".join(passage[:20]), 64: " ".join(passage[:19]), 65: "x\x1cy\u00a0z " * 12} | odd_texts()
    docs = documents(spark, texts)
    seen, want = set(), {}
    for i in sorted(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        keep = [True] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        left = " ".join(w for w, k in zip(found, keep) if k)
        want[i] = (len(found), keep.count(False), hashlib.sha256(left.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.passage_digests(docs).collect()}
    assert got == want
    out = repeated_passages.drop_repeated_passages(docs)
    assert out.columns == docs.columns and out.count() == len(texts)
    assert repeated_passages.passage_digests(docs.limit(0)).count() == 0
