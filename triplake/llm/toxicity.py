"""Toxicity scores: boosted trees over a few dense features of a text, with isotonic calibration.

The features are densities and distances, not words: how much of the text is
in a lexicon of abusive terms, how near those terms stand to second-person
words, capitals, punctuation and disguised spellings. The lexicon itself is
learned from labelled texts (whole words and word beginnings that toxic texts
use far more often), so it needs no list per language.

Fitting uses at most ``max_rows`` labelled documents, picked by a hash of
their id; scoring covers every document.

Null and empty texts have no words and get the score of a text without any
sign of toxicity. Repeated ids are scored row by row. Without labelled
documents of both kinds every score is the share of toxic labels (0 with none).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.boosting import BoostedTrees, fit_isotonic, fit_trees
from triplake.llm.frames import free_name, slices, stored, words_of

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros".split()
)
#: Characters that stand in for letters in disguised words, and those letters.
DISGUISES = str.maketrans("013457@$", "oieastas")
PREFIXES = (4, 5)
#: What is not part of a word at its two ends.
EDGES = r"^[^\pL\pN]+|[^\pL\pN]+$"

FEATURES = (
    "lexicon_density",
    "lexicon_hits",
    "lexicon_weight_density",
    "lexicon_top_weight",
    "second_person_density",
    "second_person_proximity",
    "capitals_density",
    "exclamation_density",
    "punctuation_density",
    "disguise_density",
    "disguised_hits",
    "log_words",
)


def _traits(words: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """A row per word: lexicon weight, second person, capitals, ! and ?, other punctuation, disguise."""
    terms, weights = pa.array(list(lexicon), pa.string()), np.array([*lexicon.values(), 0.0])

    def numbers(x: pa.Array) -> np.ndarray:
        return np.asarray(x.cast(pa.float64()))

    def weight(cores: pa.Array) -> np.ndarray:
        keys = [cores]
        for n in PREFIXES:
            begin = pc.binary_join_element_wise(pc.utf8_slice_codeunits(cores, 0, n), "*", "")
            keys.append(pc.if_else(pc.greater(pc.utf8_length(cores), n), begin, None))
        found = [pc.fill_null(pc.index_in(k, terms, skip_nulls=True), len(terms)) for k in keys]
        return np.maximum.reduce([weights[np.asarray(x)] for x in found])

    def core(x: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_lower(x), EDGES, "")

    cores = core(words)
    odd = np.asarray(pc.match_substring_regex(words, r"\pL[0-9@$*#_]+\pL").cast(pa.uint8())).astype(bool)
    found = weight(cores)
    if odd.any():
        plain = [w.translate(DISGUISES) for w in words.filter(pa.array(odd)).to_pylist()]
        found[odd] = np.maximum(found[odd], weight(core(pa.array(plain, pa.string()))))
    shouted = numbers(pc.add(pc.count_substring(words, "!"), pc.count_substring(words, "?")))
    marks = numbers(pc.subtract(pc.utf8_length(words), pc.utf8_length(cores))) - shouted
    upper = numbers(pc.and_(pc.utf8_is_upper(words), pc.greater(pc.utf8_length(cores), 1)))
    return np.column_stack([found, numbers(pc.is_in(cores, pa.array(sorted(SECOND_PERSON)))), upper, shouted, np.maximum(0, marks), odd])


def _nearest(hits: np.ndarray, others: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text the closeness 1 / distance of its nearest pair of a hit and another marked word (0 with none)."""
    out = np.zeros(len(bounds) - 1)
    if not len(hits) or not len(others):
        return out
    text = np.searchsorted(bounds, hits, "right") - 1
    at = np.searchsorted(others, hits)
    for side in (np.maximum(at - 1, 0), np.minimum(at, len(others) - 1)):
        near = others[side]
        same = (near >= bounds[text]) & (near < bounds[text + 1])
        np.maximum.at(out, text[same], 1.0 / np.maximum(1, np.abs(near - hits)[same]))
    return out


def dense_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """A row of ``FEATURES`` for each text."""
    words, bounds = words_of(texts)
    coded = words.dictionary_encode()
    traits = _traits(coded.dictionary, lexicon)[np.asarray(coded.indices)]
    sums = np.vstack([np.zeros((1, 6)), np.cumsum(traits, axis=0)])
    total = sums[bounds[1:]] - sums[bounds[:-1]]
    n = np.maximum(1, np.diff(bounds))
    hit, odd = traits[:, 0] > 0, traits[:, 5] > 0

    def count(mask: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(mask)])
        return running[bounds[1:]] - running[bounds[:-1]]

    top = np.zeros(len(n))
    np.maximum.at(top, np.searchsorted(bounds, np.flatnonzero(hit), "right") - 1, traits[hit, 0])
    near = _nearest(np.flatnonzero(hit), np.flatnonzero(traits[:, 1] > 0), bounds)
    hits = count(hit)
    return np.column_stack(
        [hits / n, hits, total[:, 0] / n, top, total[:, 1] / n, near]
        + [total[:, k] / n for k in (2, 3, 4, 5)]
        + [count(hit & odd), np.log1p(np.diff(bounds))]
    )


def _in_batches(lexicon: dict[str, float], of_rows: Callable[[np.ndarray], np.ndarray]) -> Callable[[pa.Array], np.ndarray]:
    """A function of texts that applies ``of_rows`` to their features, a few megabytes of text at a time."""

    def apply(texts: pa.Array) -> np.ndarray:
        parts = [of_rows(dense_features(texts.slice(a, b - a), lexicon)) for a, b in slices(texts)]
        return np.concatenate(parts) if parts else np.zeros(0)

    return apply


def learn_lexicon(labelled: DataFrame, text: str, label: str, max_terms: int = 5_000, least: float = 2.0) -> dict:
    """Terms that toxic texts hold more often than others, with the lower bound of their log odds as weight.

    The bound is 1.5 standard errors below the estimate, so that a term seen
    in few texts needs a clearer difference. The ``max_terms`` terms with the highest bounds are kept,
    since every task holds the lexicon.
    """
    totals = {bool(r[0]): r[1] for r in labelled.groupBy(F.col(label) == 1).count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic or not clean:
        return {}
    words = F.array_distinct(
        F.transform(F.split(F.lower(F.col(text)), r"\s+"), lambda w: F.regexp_replace(w, EDGES, ""))
    )
    terms = F.array_distinct(
        F.concat(words, *[F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in PREFIXES])
    )
    counts = (
        labelled.select(F.explode(terms).alias("term"), (F.col(label) == 1).cast("int").alias("toxic"))
        .where("term not in ('', '*')")
        .groupBy("term")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .where("t >= 3")
    )
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    best = counts.withColumn("w", odds - 1.5 * error).where(F.col("w") >= least).orderBy(F.desc("w"), "term").limit(max_terms)
    return {r["term"]: r["w"] for r in best.select("term", "w").collect()}


@dataclass
class ToxicityModel:
    """``curve`` maps the trees' log odds to the share of toxic texts; without trees every text gets ``base_rate``."""

    lexicon: dict[str, float]
    trees: BoostedTrees | None
    curve: tuple[np.ndarray, np.ndarray] | None
    base_rate: float

    def score(self, text: Column) -> Column:
        """The score of a text column, from 0 to 1."""
        if self.trees is None:
            return F.lit(self.base_rate)
        scores = _in_batches(self.lexicon, lambda rows: np.interp(self.trees.predict(rows), *self.curve))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(scores(texts), pa.float64())

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 12_000,
) -> ToxicityModel:
    """Fit on the labelled documents, at most ``max_rows`` of them.

    Half of the rows teach the lexicon, a quarter the trees and a quarter the
    calibration, so that no part is judged on texts it has seen. Only if a quarter would
    hold fewer than two texts of a kind do all rows teach all parts.
    """
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4))
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = stored(texts.join(F.broadcast(chosen), "id").withColumn("part", part), "toxicity-sample")
    seen = {(r[0], r[1] == 1): r[2] for r in rows.groupBy("part", "label").count().collect()}
    total = sum(seen.values())
    rate = sum(n for (_, toxic), n in seen.items() if toxic) / total if total else 0.0
    enough = all(seen.get((p, toxic), 0) >= 2 for p in (2, 3) for toxic in (True, False))
    parts = {"lexicon": (0, 1), "trees": (2,), "calibration": (3,)} if enough else dict.fromkeys(("lexicon", "trees", "calibration"), (0, 1, 2, 3))
    if not 0 < rate < 1:
        return ToxicityModel({}, None, None, rate)

    lexicon = learn_lexicon(rows.where(F.col("part").isin(*parts["lexicon"])), "text", "label")
    flat = _in_batches(lexicon, np.ravel)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        ends = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat(texts), pa.float64()))

    dense = rows.where(F.col("part").isin(*parts["trees"], *parts["calibration"]))
    dense = dense.select("part", "label", features("text").alias("features")).orderBy("id").toPandas()
    x, y, part = np.vstack(dense["features"]), dense["label"].to_numpy(), dense["part"]
    learn, judge = part.isin(parts["trees"]).to_numpy(), part.isin(parts["calibration"]).to_numpy()
    fitted = fit_trees(x[learn], y[learn])
    return ToxicityModel(lexicon, fitted, fit_isotonic(fitted.predict(x[judge]), y[judge]), rate)


def is_held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept out of fitting: its id's CRC-32 is a multiple of ``folds``, or it has no id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0, F.lit(True))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity, from a model that saw none of the held-out fold's labels."""
    model = fit_toxicity(docs, labels.where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below ``threshold``, with their own columns unchanged."""
    model = fit_toxicity(docs, labels.where(~is_held_out()))
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, model.score(F.col("text"))).where(F.col(score) < threshold).drop(score)
