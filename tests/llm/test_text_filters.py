"""Toxicity, quality grades and URL verdicts on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, words
from triplake.llm import quality, toxicity, url_filter


def _labelled(spark, n=900):
    """Every fourth text holds a made-up insult near a second-person word."""
    texts = {}
    for i in range(n):
        text = words(i, 40)
        if i % 4 == 0:
            text[10:12] = ["you", random.Random(i).choice(["blorgface", "snizzle", "BLORGFACE!", "blorgfaces"])]
        texts[i] = " ".join(text)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts] + [(None, 1), (5, None)], "doc_id long, toxic int")
    return documents(spark, texts | odd_texts()), labels


def test_toxicity_is_learned_and_generalises(spark):
    docs, labels = _labelled(spark)
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert len(rows) == 905 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in held) / len(held) > 0.95
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {900, 901, 902, 903, 904} <= {r.doc_id for r in kept.select("doc_id").collect()}


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_toxicity_without_two_kinds_of_labels(spark, toxic):
    docs = documents(spark, {1: "a b", 2: None})
    labels = spark.createDataFrame([(1, toxic)], "doc_id long, toxic int")
    scores = {r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(scores) == 1
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_quality_orders_four_grades(spark):
    signs = ["!!!", "##", "lo", "ka"]
    texts = {i: " ".join([*words(i, 20), *[signs[i % 4]] * 20]) for i in range(400)}
    docs = documents(spark, texts | odd_texts())
    ratings = spark.createDataFrame([(i, i % 4) for i in texts if i % 5] + [(None, 1)], "doc_id long, grade int")
    rows = {r.doc_id: r for r in quality.grade_documents(docs, ratings, least_grade=2).collect()}
    assert len(rows) == 405 and rows[900].expected_grade == rows[901].expected_grade == 0
    held = [i for i in texts if i % 5 == 0]
    assert sum(round(rows[i].expected_grade) == i % 4 for i in held) / len(held) > 0.9
    assert all(rows[i].selected == (i % 4 >= 2) for i in held)
    assert quality.grade_documents(docs.limit(0), ratings).count() == 0


def test_url_rules_and_models(spark):
    urls = [
        "http://WWW.Example.ORG/es/1", "https://a.example.org/en/12", "http://b.org/x?y=/z", "x://shop.com/fr/9#t",
        "http://com/de/", "http://notorg/x", None, "no scheme", "", "http://a.org", "http://é.net/\n/x", "a://b://c/d",
    ]
    known = [f"http://s{i}.org/good/{i}" for i in range(60)] + [f"http://s{i}.com/de/bad/{i}" for i in range(60)]
    known += ["http://new.net/good/77", "http://new.net/de/bad/77"]
    pages = spark.createDataFrame(list(enumerate(urls + known)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rows = [r for _, r in sorted((r.page_id, r) for r in url_filter.judge_urls(pages).collect())]
    assert [r.rule for r in rows[:12]] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/"] + [None] * 7
    assert (rows[0].host, rows[0].path) == ("www.example.org", "/es/1") and (rows[11].host, rows[11].path) == ("b:", "//c/d")
    assert all((rows[k].host, rows[k].path) == ("", "") for k in (6, 7, 8))
    assert [r.verdict for r in rows[:5]] == ["block", "block", "allow", "allow", "block"]
    assert [r.verdict for r in rows[-2:]] == ["allow", "block"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_every_decided_url_teaches_the_models_once(spark):
    """Made-up URLs: one fills most rows, and the number of distinct ones is above that of the sample."""
    own = [f"http://{''.join(words(i, 2))}.org/{''.join(words(i + 50_000, 2))}" for i in range(9_000)]
    own = sorted(set(own))
    rows = [(u, "allow") for u in own] + [("http://often.com/de/x", "block")] * 20_000 + [(f"http://{w}.com/de/", "block") for w in sorted(set(words(3, 50)))]
    model = url_filter.fit_url_model(spark.createDataFrame(rows, "url string, verdict string"))
    _, counts, *_ = model.accepted.levels[0]
    assert counts.sum() == sum(map(len, own))
    _, counts, *_ = model.rejected.levels[0]
    assert counts.sum() == sum(len(u) for u in {u for u, verdict in rows if verdict == "block"})


def test_one_url_of_each_kind_is_enough_for_the_models(spark):
    """Made-up URLs: the others go to the kind that they are like."""
    urls = ["http://a.org/gardens/roses", "http://a.com/de/zzqqxx", "http://b.net/gardens/roses", "http://b.net/de/zzqqxx"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in url_filter.judge_urls(pages).orderBy("page_id").collect()] == ["allow", "block"] * 2
    assert [r.verdict for r in url_filter.judge_urls(pages.where("page_id != 1")).orderBy("page_id").collect()] == ["allow"] * 3


def test_a_task_may_hold_urls_of_one_kind_only(spark):
    rows = spark.createDataFrame([("http://a.org/x", "allow")], "url string, verdict string")
    assert url_filter.context_counts(rows).agg(F.sum("n")).first()[0] == len("http://a.org/x")


def test_a_document_without_an_id_is_held_out(spark):
    docs, labels = documents(spark, {1: "a b"}).withColumn("doc_id", F.lit(None).cast("long")), spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r.held_out for r in toxicity.toxicity_scores(docs, labels).collect()] == [True]
