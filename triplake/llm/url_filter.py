"""Judge URLs by host rules, and by two character models where no rule fits.

A rule allows or blocks a host with its subdomains, below a path. URLs that a
rule decides teach two Markov models of characters, one for accepted and one
for rejected URLs. Each mixes contexts of up to ``ORDER`` characters, trusting
a context by how often and with how many different successors it was seen
(Witten-Bell smoothing). The difference of the two log-likelihoods, divided
by the URL's length, decides the rest. It is calibrated on a sample of URLs, by models
that have not counted them. Digits count as one character, since page numbers carry no meaning.

Every distinct URL that a rule decides is counted once, however many pages have it.
The tasks count, and the driver gets the sums, one for each distinct run of
``ORDER`` + 1 characters, so the models grow with the variety of the URLs.

Null URLs and those without ``://`` have an empty host and path, fit no rule
and are blocked. If rules decide no URL of one kind, there is nothing to compare with, and all others
are allowed. One URL of each kind is enough for the models; with fewer than five of a kind none is left
for calibration, and the plain difference decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.frames import slices, stored

ORDER = 5
HELD = 1 << 20
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in small ASCII letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...], field: str) -> Column:
    """The ``field`` of the longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.lit(getattr(rule, field))).otherwise(out)
    return out


def _contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each character the number its last ``ORDER`` + 1 bytes make (fewer at the start), and each URL's length."""
    plain = pc.replace_substring_regex(pc.fill_null(urls, ""), "[0-9]", "0")
    padded = pc.binary_join_element_wise("\0" * ORDER, plain, "")
    sizes = np.asarray(pc.binary_length(padded)).astype(np.int64)
    data = np.frombuffer("".join(padded.to_pylist()).encode(), np.uint8).astype(np.int64)
    keys = sum(np.concatenate([np.zeros(k, np.int64), data])[: len(data)] << 8 * k for k in range(ORDER + 1))
    ends = np.cumsum(sizes)
    real = np.arange(len(data)) - np.repeat(ends - sizes, sizes) >= ORDER
    return keys[real], sizes - ORDER


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of ``times`` for each; keys that sum to zero are left out."""
    found, at = np.unique(keys, return_inverse=True)
    counts = np.bincount(at, times, len(found)).astype(np.int64)
    return found[counts > 0], counts[counts > 0]


class CharacterModel:
    """Counts of characters after each context of 0 to ``ORDER`` characters, from those of the longest contexts."""

    def __init__(self, keys: np.ndarray, times: np.ndarray):
        self.levels = []
        for k in range(ORDER + 1):
            grams, counts = _summed(keys & ((1 << 8 * (k + 1)) - 1), times)
            contexts, first = np.unique(grams >> 8, return_index=True)
            seen = np.add.reduceat(counts, first) if len(first) else counts
            self.levels.append((grams, counts, contexts, seen, np.diff(np.append(first, len(grams)))))

    def log_likelihood(self, keys: np.ndarray) -> np.ndarray:
        """The log probability of each character after the characters before it."""

        def found(known: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
            if not len(known):
                return [np.zeros(len(wanted), np.int64) for _ in values]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            return [np.where(known[at] == wanted, v[at], 0) for v in values]

        chance = np.full(len(keys), 1 / 256)
        for k, (grams, counts, contexts, seen, kinds) in enumerate(self.levels):
            gram = keys & ((1 << 8 * (k + 1)) - 1)
            (count,), (total, different) = found(grams, gram, counts), found(contexts, gram >> 8, seen, kinds)
            chance = np.where(total > 0, (count + different * chance) / np.maximum(1, total + different), chance)
        return np.log(chance)


@dataclass
class UrlModel:
    accepted: CharacterModel
    rejected: CharacterModel
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, urls: pa.Array) -> np.ndarray:
        """How much likelier each URL is among the accepted ones, per character, in log odds; 0 for empty URLs."""
        keys, sizes = _contexts(urls)
        gain = np.concatenate([[0.0], np.cumsum(self.accepted.log_likelihood(keys) - self.rejected.log_likelihood(keys))])
        ends = np.cumsum(sizes)
        return (gain[ends] - gain[ends - sizes]) / np.maximum(1, sizes)

    def calibrate(self, urls: pa.Array, accepted: np.ndarray) -> None:
        """Fit log odds = slope * margin + shift, by Newton steps with a little shrinkage."""
        x, w = np.column_stack([self.margin(urls), np.ones(len(accepted))]), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            w = w + np.linalg.solve(curve, x.T @ (accepted - p) - 1e-2 * w)
        self.slope, self.shift = w.tolist()


def context_counts(urls: DataFrame) -> DataFrame:
    """How often each character follows each longest context, for each verdict: (verdict, key, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        held = {"allow": (none, none), "block": (none, none)}

        def counted(verdict: str) -> pa.RecordBatch:
            keys, times = held[verdict]
            held[verdict] = none, none
            return pa.RecordBatch.from_arrays([pa.array([verdict] * len(keys), pa.string()), pa.array(keys), pa.array(times)], ["verdict", "key", "n"])

        for batch in batches:
            for a, b in slices(batch.column("url")):
                part = batch.slice(a, b - a)
                for verdict, (keys, times) in held.items():
                    new, _ = _contexts(part.filter(pc.equal(part.column("verdict"), verdict)).column("url"))
                    held[verdict] = _summed(np.concatenate([keys, new]), np.concatenate([times, np.ones(len(new), np.int64)]))
                    if len(held[verdict][0]) > HELD:
                        yield counted(verdict)
        yield from map(counted, held)

    return urls.select("url", "verdict").mapInArrow(count, "verdict string, key long, n long").groupBy("verdict", "key").agg(F.sum("n").alias("n"))


def fit_url_model(urls: DataFrame, max_sample: int = 1_600) -> UrlModel | None:
    """Fit on all accepted and rejected URLs (columns ``url`` and ``verdict``).

    At most ``max_sample`` distinct URLs of each kind, picked by hash and no more than a fifth of them, calibrate.
    """
    urls = stored(urls.where("verdict is not null").distinct(), "decided-urls")
    samples = []
    for verdict in ("allow", "block"):
        rows = urls.where(F.col("verdict") == verdict).orderBy(F.xxhash64("url"), "url").limit(5 * max_sample).select("url").toPandas()["url"]
        if not len(rows):
            return None
        samples.append(pa.array(rows.to_numpy()[::5][: len(rows) // 5], pa.string()))
    counts = context_counts(urls).toArrow()
    whole, rest = [], []
    for verdict, sample in zip(("allow", "block"), samples):
        found = counts.filter(pc.equal(counts["verdict"], verdict))
        keys, times = found["key"].to_numpy(), found["n"].to_numpy()
        own, _ = _contexts(sample)
        whole.append(CharacterModel(keys, times))
        rest.append(CharacterModel(np.concatenate([keys, own]), np.concatenate([times, np.full(len(own), -1)])))
    calibrated = UrlModel(*rest)
    if all(map(len, samples)):
        calibrated.calibrate(pa.concat_arrays(samples), np.repeat([1.0, 0.0], [len(x) for x in samples]))
    return UrlModel(*whole, calibrated.slope, calibrated.shift)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Each page's host, path, fitting rule and verdict; ``accepted_odds`` is the models' log odds for every URL."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules, "name"))
    ruled = fitting_rule(F.col("host"), F.col("path"), rules, "verdict")
    model = fit_url_model(rows.select("url", ruled.alias("verdict")))

    @F.arrow_udf("double")
    def odds(urls: pa.Array) -> pa.Array:
        return pa.array(model.slope * model.margin(urls) + model.shift)

    judged = odds(F.col("url")) if model else F.lit(0.0)
    enough = F.col("accepted_odds") >= float(np.log(threshold / (1 - threshold)))
    guess = F.when((F.col("host") != "") & enough, "allow").otherwise("block")
    return rows.withColumn("accepted_odds", judged).select("page_id", "host", "path", "rule", F.coalesce(ruled, guess).alias("verdict"), "accepted_odds")
