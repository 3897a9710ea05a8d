"""Grade text quality with an ordinal regression on hashed words.

Graded ratings 0, 1, 2, ... share one weight per hashed feature; ordered
thresholds between the grades turn a text's score into the chance of each
grade (cumulative link model with the logistic function). A text's features are the
shares of its words, of their written forms (letters, capitals, digits and
marks) and of immediate repetitions.

The fit uses at most ``max_rows`` rated documents, picked by a hash of their
id; every document is scored on its whole text. Null and empty texts have no features and
are graded 0. Without two different grades to learn from, every other text has the only grade known (0 with none).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.frames import slices, words_of

BUCKETS = 1 << 16
REPEATED = 0  # the bucket of a word that equals the one before it


def _hashed(words: pa.Array, salt: str) -> np.ndarray:
    distinct = words.dictionary_encode()
    keys = pd.util.hash_array(distinct.dictionary.to_numpy(zero_copy_only=False), hash_key=salt.ljust(16, "."))
    return (keys % (BUCKETS - 1) + 1).astype(np.int64)[np.asarray(distinct.indices)]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three buckets for each word (its letters, its form, repetition or -1), and each text's bounds in the words."""
    words, bounds = words_of(texts)
    coded = words.dictionary_encode()
    form = coded.dictionary
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}]+", "a"), (r"[0-9]+", "0")):
        form = pc.replace_substring_regex(form, pattern, sign)
    at = np.asarray(coded.indices)
    buckets = np.column_stack([_hashed(pc.utf8_lower(coded.dictionary), "word")[at], _hashed(form, "form")[at], np.full(len(at), -1)])
    again = np.flatnonzero(at[1:] == at[:-1]) + 1
    buckets[again, 2] = REPEATED
    buckets[bounds[:-1][bounds[:-1] < len(at)], 2] = -1
    return buckets, bounds


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each text the chance of at least grade 1, of at least grade 2, and so on."""
        values = np.append(self.weights, 0.0)
        parts = [np.zeros((0, len(self.thresholds)))]
        for a, b in slices(texts):
            buckets, bounds = text_features(texts.slice(a, b - a))
            running = np.concatenate([[0.0], np.cumsum(values[buckets].sum(axis=1))])
            score = (running[bounds[1:]] - running[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
            empty = np.asarray(pc.fill_null(pc.binary_length(pc.ascii_trim_whitespace(texts.slice(a, b - a))), 0)) == 0
            parts.append(np.where(empty[:, None], 0.0, 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))))
        return np.concatenate(parts)

    def tail_probabilities(self, text: Column) -> Column:
        @F.arrow_udf("array<double>")
        def chances(texts: pa.Array) -> pa.Array:
            found = self.tails(texts)
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

        return chances(text)


def fit_ordinal(rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, grades: np.ndarray, steps: int = 150, ridge: float = 1e-5) -> QualityModel:
    """Maximum likelihood by Adam steps; entry k says that document ``rows[k]`` has ``shares[k]`` in ``buckets[k]``."""
    top, n = int(grades.max()), len(grades)
    share_above = np.clip([(grades > k).mean() for k in range(top)], 1e-3, 1 - 1e-3)
    cuts = np.log((1 - share_above) / share_above)
    x = np.concatenate([np.zeros(BUCKETS), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.exp(x[BUCKETS + 1 :])
        bounds = np.concatenate([[-np.inf], x[BUCKETS] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, x[buckets] * shares, n)
        with np.errstate(over="ignore"):
            high, low = (1 / (1 + np.exp(score - bounds[grades + k])) for k in (1, 0))
        chance = np.maximum(high - low, 1e-9)
        slope = np.bincount(buckets, (high + low - 1)[rows] * shares, BUCKETS) / n - ridge * x[:BUCKETS]
        moved = np.bincount(grades, high * (1 - high) / chance, top + 1)[:-1] - np.bincount(grades, low * (1 - low) / chance, top + 1)[1:]
        after = np.cumsum(moved[::-1])[::-1] / n
        slope = np.concatenate([slope, after[:1], after[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(x[:BUCKETS], x[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(x[BUCKETS + 1 :]))]))


def fit_quality(docs: DataFrame, ratings: DataFrame, max_rows: int = 8_000) -> QualityModel:
    """Fit on documents (``doc_id``, ``text``) with ratings (``doc_id``, ``grade`` from 0)."""
    rated = ratings.select("doc_id", F.col("grade").cast("int")).dropna().groupBy("doc_id").agg(F.max("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.arrow_udf("struct<buckets: array<int>, shares: array<double>>")
    def counted(texts: pa.Array) -> pa.Array:
        out = []
        for a, b in slices(texts):
            buckets, bounds = text_features(texts.slice(a, b - a))
            for start, end in zip(bounds, bounds[1:]):
                found, counts = np.unique(buckets[start:end], return_counts=True)
                real = found >= 0
                out.append({"buckets": found[real], "shares": counts[real] / (end - start)})
        return pa.array(out, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float64()))]))

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "grade", counted("text").alias("x")).select("doc_id", "grade", "x.*").toPandas().sort_values("doc_id")
    grades = rows["grade"].to_numpy(np.int64)
    if len(set(grades.tolist())) < 2:
        known = int(grades[0]) if len(grades) else 0
        return QualityModel(np.zeros(BUCKETS), np.full(known, -30.0) if known else np.array([30.0]))
    sizes = rows["buckets"].map(len).to_numpy()
    return fit_ordinal(np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows["buckets"].to_numpy()).astype(np.int64), np.concatenate(rows["shares"].to_numpy()), grades)


def grade_documents(docs: DataFrame, ratings: DataFrame, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """Each document's expected grade, and whether it is selected: likely enough to have at least ``least_grade``."""
    tails = fit_quality(docs, ratings).tail_probabilities(F.col("text"))
    rows = docs.select("doc_id", tails.alias("tails"))
    chance = F.coalesce(F.get("tails", F.lit(least_grade - 1)), F.lit(0.0))
    return rows.select(
        "doc_id",
        F.aggregate("tails", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"),
        chance.alias("tail_probability"),
        (chance >= least_chance).alias("selected"),
    )
