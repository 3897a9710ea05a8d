"""Remove passages that occur earlier in the corpus, word for word.

A window is ``WINDOW`` consecutive words of a document. A word goes if any
window over it also starts earlier: in a document with a smaller id, or
earlier in the same one. Windows are judged on the input.

Comparing every window with every other would move the corpus many times
over. Instead, each text is recompressed: runs of one word get a name, then, in
rounds, pairs of neighbours do. Which pairs join depends on their names
alone, and a name is a hash of what it stands for, so equal passages get equal
symbols in their interior wherever they lie, without a shared dictionary. Each symbol
knows the words that its making depended on. A window is represented by the least of
the highest symbols that depend on nothing outside it: equal windows have
equal representatives. Neighbouring windows mostly share one, so there are few to compare.

Only symbols that occur more than once matter. Where the words around two
occurrences agree as far as the windows reach, all windows of the later one are repeats. Where they differ,
at the edges of passages, the windows themselves are compared. Passages count as equal if two independent
hashes of 64 bits agree, so that chance matches are not to be expected in any corpus.

Null and empty texts have no words. Texts shorter than a window lose nothing.
Rows that repeat an id are one document: a word goes if it goes in any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.frames import free_name, slices, stored, words_of

WINDOW = 20
ROUNDS = 5
BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0x9E3779B97F4A7C15)
FAR = np.int64(1) << 60


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def exact_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts without empty ones, and each text's bounds in them."""
    words, bounds = words_of(texts)
    real = np.asarray(pc.binary_length(words)) > 0
    return (words, bounds) if real.all() else (words.filter(pa.array(real)), np.concatenate([[0], np.cumsum(real)])[bounds])


class Spans:
    """Hashes of any run of words in a batch of texts; another ``seed`` gives independent ones."""

    def __init__(self, texts: pa.Array, seed: int = 0):
        words, self.bounds = exact_words(texts)
        coded = words.dictionary_encode()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), hash_key=f"{seed:016d}", categorize=False)
        self.words = _mixed(hashes)[np.asarray(coded.indices)] if len(hashes) else np.zeros(0, np.uint64)
        # Sums of word * BASE ** position; dividing by BASE ** start makes a span's sum independent of its place.
        powers, self.inverses = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(self.words), x)]), dtype=np.uint64) for x in (BASE, INVERSE))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.words * powers[:-1], dtype=np.uint64)])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        scaled = (self.sums[end] - self.sums[start]) * self.inverses[start]
        return _mixed(scaled + (end - start).astype(np.uint64))


def _symbols(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each round the symbols' names, and the first and last word (exclusive) that each depends on, lowest round first."""
    at = np.arange(len(words))
    yield words, at, at + 1
    new = np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(words)))
    names, texts = _mixed(words[first] + size.astype(np.uint64) * BASE), text[first]
    # That a run ends is known from the word before it and the word after it.
    edge = np.concatenate([[True], texts[1:] != texts[:-1], [True]])
    low, high = np.where(edge[:-1], -FAR, first - 1), np.where(edge[1:], FAR, first + size + 1)
    for turn in range(ROUNDS):
        yield names, low, high
        left = (_mixed(names ^ np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        inner = texts[1:] == texts[:-1]
        joins = np.append(left[:-1] & ~left[1:] & inner, False)
        second = np.concatenate([[False], joins[:-1]])
        after = np.where(np.append(inner, False), np.append(high[1:], FAR), FAR)
        before = np.where(np.concatenate([[False], inner]), np.concatenate([[-FAR], low[:-1]]), -FAR)
        # A left symbol depends on the one after it, whether they join or not; a lone right symbol on the one before.
        high, low = np.where(left, after, high), np.where(left, low, before)
        names = np.where(joins, _mixed(names * BASE + np.append(names[1:], np.uint64(0))), names)
        names, low, high, texts = names[~second], low[~second], high[~second], texts[~second]
    yield names, low, high


def representatives(spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one representative: its hash, the first window's start, and the number of windows."""
    bounds, words = spans.bounds, spans.words
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.maximum(0, np.diff(bounds) - WINDOW + 1)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[:-1], counts)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    low_of, high_of, name_of = (np.zeros(len(starts), t) for t in (np.int64, np.int64, np.uint64))
    open_ = np.arange(len(starts))
    for names, low, high in reversed(list(_symbols(words, text))):
        known = (low > -FAR) & (high < FAR)
        names, low, high = names[known], low[known], high[known]
        a, b = np.searchsorted(low, starts[open_]), np.searchsorted(high, starts[open_] + WINDOW, "right")
        has = b > a
        mine, a, b = open_[has], a[has], b[has]
        best = a.copy()
        for k in range(1, int((b - a).max()) if len(a) else 0):
            other = np.minimum(a + k, b - 1)
            best = np.where(names[other] < names[best], other, best)
        low_of[mine], high_of[mine], name_of[mine] = low[best], high[best], names[best]
        open_ = open_[~has]
        if not len(open_):
            break
    new = np.concatenate([[True], (low_of[1:] != low_of[:-1]) | (high_of[1:] != high_of[:-1]) | (name_of[1:] != name_of[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first = np.flatnonzero(new)
    keys = _mixed(spans.hash(low_of[first], high_of[first]) ^ name_of[first])
    return keys, starts[first], np.diff(np.append(first, len(starts)))


def _later(keys: np.ndarray, checks: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which entries have an earlier entry of the same key and check."""
    order = np.lexsort((starts, ids, checks, keys))
    out = np.zeros(len(keys), bool)
    out[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    return out


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def _represented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows per document; repeats within the batch are marked, as their first occurrence speaks for them."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            spans = Spans(part.column("text"))
            keys, starts, counts = representatives(spans)
            text = np.searchsorted(spans.bounds, starts, "right") - 1
            ids, own = part.column("doc_id").to_numpy()[text], starts - spans.bounds[text]
            around = spans.hash(starts, starts + counts + WINDOW - 1)
            repeated = _later(keys, around, ids, own)
            yield _batch({"symbol": keys, "around": around, "doc_id": ids, "start": own.astype(np.int32), "windows": counts.astype(np.int32), "repeated": repeated})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window in the given runs of each document."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            spans, other, runs = Spans(part.column("text")), Spans(part.column("text"), seed=1), part.column("runs")
            values, per_text = runs.flatten(), np.asarray(pc.list_value_length(runs))
            first, counts = (values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            text = np.repeat(np.repeat(np.arange(b - a), per_text), counts)
            own = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
            start = own + spans.bounds[:-1][text]
            keys, checks = (s.hash(start, start + WINDOW) for s in (spans, other))
            ids = part.column("doc_id").to_numpy()[text]
            yield _batch({"window": keys, "check": checks, "doc_id": ids, "start": own.astype(np.int32), "repeated": _later(keys, checks, ids, own)})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows, as (doc_id, runs), with the word each run starts at and its number of windows."""
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    shape = "symbol long, around long, doc_id long, start int, windows int, repeated boolean"
    runs = texts.mapInArrow(_represented, shape)
    # Only first occurrences within a batch need to meet those of other batches. The others, which may be very
    # many of one symbol, stay in any case, so they are dealt to groups of their own.
    apart = F.when(F.col("repeated"), F.xxhash64("doc_id", "start")).otherwise(0)
    seen = F.count(F.when(~F.col("repeated"), 1)).over(Window.partitionBy("symbol", apart))
    runs = stored(runs.withColumn("seen", seen).where("repeated or seen > 1").drop("seen"), "repeated-symbols")

    place = F.struct("doc_id", "start")
    first = runs.where("not repeated").groupBy("symbol", "around").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    first = stored(first, "first-places")
    later = runs.where("not repeated").join(first, ["symbol", "around"]).where(place != F.struct("first.doc_id", "first.start"))
    several = first.groupBy("symbol").agg(F.count("*").alias("n")).where("n > 1").select("symbol")
    edges = first.join(several, "symbol").groupBy("first.doc_id").agg(F.collect_list(F.struct("first.start", "first.windows")).alias("runs"))

    windows = stored(texts.join(edges, "doc_id").mapInArrow(_windows, "window long, check long, doc_id long, start int, repeated boolean"), "edge-windows")
    earliest = windows.where("not repeated").groupBy("window", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    late = windows.where("not repeated").join(earliest, ["window", "check"]).where(place != F.col("first"))

    one = F.lit(1).alias("windows")
    found = runs.where("repeated").select("doc_id", "start", "windows").unionByName(later.select("doc_id", "start", "windows"))
    found = found.unionByName(windows.where("repeated").select("doc_id", "start", one)).unionByName(late.select("doc_id", "start", one))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _kept(texts: pa.Array, runs: pa.Array) -> Iterator[tuple[list[str], int]]:
    """For each text the words that stay, and how many it had."""
    for a, b in slices(texts):
        words, bounds = exact_words(texts.slice(a, b - a))
        change = np.zeros(len(words) + 1, np.int64)
        part = runs.slice(a, b - a)
        values, per_text = part.flatten(), np.asarray(pc.fill_null(pc.list_value_length(part), 0))
        start, counts = (values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
        start = start + np.repeat(bounds[:-1], per_text)
        np.add.at(change, start, 1)
        np.add.at(change, np.minimum(start + counts + WINDOW - 1, np.repeat(bounds[1:], per_text)), -1)
        keep = np.cumsum(change)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(keep)])[bounds]
        left = words.filter(pa.array(keep)).to_pylist()
        for k in range(b - a):
            yield left[ends[k] : ends[k + 1]], int(bounds[k + 1] - bounds[k])


def kept_text(text: Column, runs: Column) -> Column:
    """The words that stay, joined by single spaces; a text that loses nothing is unchanged."""

    @F.arrow_udf("string")
    def joined(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([" ".join(words) for words, _ in _kept(texts, lists)], pa.string())

    return F.when(runs.isNull(), text).otherwise(joined(text, runs))


def kept_digest(text: Column, runs: Column) -> Column:
    """The number of words, the number removed, and the SHA-256 of the kept words joined by single spaces."""

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_sha256: string>")
    def digest(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = [(n, n - len(words), hashlib.sha256(" ".join(words).encode()).hexdigest()) for words, n in _kept(texts, lists)]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_sha256"])

    return digest(F.coalesce(text, F.lit("")), runs)


def _with_runs(docs: DataFrame) -> tuple[DataFrame, str, str]:
    key, runs = free_name(docs, "document"), free_name(docs, "runs")
    found = repeated_windows(docs).select(F.col("doc_id").alias(key), F.col("runs").alias(runs))
    return docs.join(found, F.col("doc_id") == F.col(key), "left"), key, runs


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated words of ``text``; all rows and other columns stay as they are."""
    joined, key, runs = _with_runs(docs)
    return joined.withColumn("text", kept_text(F.col("text"), F.col(runs))).drop(key, runs)


def passage_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of words, of removed words, and a digest of the kept ones."""
    joined, _, runs = _with_runs(docs.select("doc_id", "text"))
    return joined.select("doc_id", kept_digest(F.col("text"), F.col(runs)).alias("kept")).select("doc_id", "kept.*")
