"""Group near-duplicate documents by consistent weighted sampling.

A document is a weighted set of five-word shingles. A shingle weighs its count
in the document times the mean inverse document frequency of its words.
Each of ``SAMPLES`` samples picks one shingle of the set; two documents pick
the same with a chance equal to their weighted Jaccard similarity (improved consistent weighted
sampling). Runs of ``ROWS`` samples form bands, and documents that agree on a
band share a bucket.

Exact copies are grouped first and stand for one document. In a bucket,
members are not compared pair by pair: first the most central member, the
likely original, is compared with all others, and whoever is similar joins its
group. Of buckets that still hold several groups, those of up to ``SMALL`` members have
all pairs compared, and larger ones get a few more leaders. What lies outside the main
group of a large bucket after that is compared with everything around that group,
block by block, so no link is missed for a bucket's size. Only the links that join groups
are written, never the pairs. Every link is verified on the whole texts.

Word frequencies are kept for ``SLOTS`` hashed words; words that share a slot
share their frequency. Null and empty texts count as copies of each other. A text shorter than
a shingle is one shingle. Rows that repeat an id are one document if their texts agree, else the id belongs to the least of its groups.
Rows without an id belong to no group: each is returned with a null class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.frames import free_name, slices, stored, words_of

SHINGLE = 5
ROWS, BANDS = 3, 9
SAMPLES = ROWS * BANDS
SLOTS = 1 << 18
SMALL, LEADERS = 16, 2
BLOCK, BLOCK_BYTES = 256, 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, without case, and each text's bounds in them; edges of white space are left out."""
    words, bounds = words_of(texts)
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(pc.utf8_lower(coded.dictionary).to_numpy(zero_copy_only=False), categorize=False)
    at, real = np.asarray(coded.indices), np.asarray(pc.binary_length(coded.dictionary)) > 0
    if real.all():
        return hashes[at], bounds
    keep = real[at]
    return hashes[at[keep]], np.concatenate([[0], np.cumsum(keep)])[bounds]


def weighted_shingles(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as sorted keys (text number above 48 bits of hash), and their weights."""
    words, bounds = word_hashes(texts)
    sizes = np.diff(bounds)
    rarity = weights[(words % np.uint64(SLOTS)).astype(np.int64)]
    # Words past the end of the last text are zeros, and short texts end their only shingle early.
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    total = np.concatenate([[0.0], np.cumsum(rarity)])
    counts = np.where(sizes > 0, np.maximum(1, sizes - SHINGLE + 1), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[:-1], counts)
    end = np.minimum(start + SHINGLE, bounds[1:][text])
    mixed = np.zeros(len(start), np.uint64)
    for k in range(SHINGLE):
        word = padded[start + k]
        mixed = (mixed ^ (word if k == 0 else np.where(start + k < end, word, 0))) * MIX
        mixed ^= mixed >> np.uint64(29)
    keys = (text.astype(np.uint64) << np.uint64(48)) | (mixed >> np.uint64(16))
    keys, first, times = np.unique(keys, return_index=True, return_counts=True)
    return keys, times * (total[end[first]] - total[start[first]]) / (end[first] - start[first])


def _gamma_tables(size: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the gamma distribution with shape 2, and their logarithms."""
    x = np.linspace(0, 30, 400_001)
    quantiles = np.interp((np.arange(size) + 0.5) / size, 1 - (1 + x) * np.exp(-x), x)
    return quantiles.astype(np.float32), np.log(quantiles).astype(np.float32)


def samples(keys: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """A row of ``SAMPLES`` picked shingles, as 32-bit hashes, for each text; zeros for a text without words."""
    out = np.zeros((texts, SAMPLES), np.int32)
    if not len(keys):
        return out
    text = (keys >> np.uint64(48)).astype(np.int64)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    sizes, logs = np.diff(np.append(starts, len(keys))), np.log(weights).astype(np.float32)
    gamma, gamma_log = _gamma_tables()
    hashes = (keys << np.uint64(16)) * MIX
    for k, odd in enumerate(np.random.default_rng(17).integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)):
        mixed = (hashes ^ (hashes >> np.uint64(31))) * odd
        r = gamma[(mixed >> np.uint64(52)).astype(np.int64)]
        c = gamma_log[((mixed >> np.uint64(40)) & np.uint64(4095)).astype(np.int64)]
        shift = ((mixed >> np.uint64(16)) & np.uint64((1 << 24) - 1)).astype(np.float32) * np.float32(2**-24)
        level = np.floor(logs / r + shift)
        rank = c - r * (level - shift) - r
        best = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
        best = best[np.searchsorted(best, starts)]
        picked = (hashes[best] ^ (level[best].astype(np.int64).astype(np.uint64) * MIX)) * odd
        out[text[starts], k] = (picked >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The inverse document frequency of each word slot, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for a, b in slices(batch.column(0)):
                words, bounds = word_hashes(batch.column(0).slice(a, b - a))
                pairs = np.repeat(np.arange(b - a), np.diff(bounds)) * SLOTS + (words % np.uint64(SLOTS)).astype(np.int64)
                held += np.bincount(np.unique(pairs) % SLOTS, minlength=SLOTS)
                rows += b - a
        slot = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slot, -1)), pa.array(np.append(held[slot], rows))], ["slot", "n"])

    found = docs.select(F.col(text)).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS + 1)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


def sketch(text: Column, weights: np.ndarray) -> Column:
    @F.arrow_udf("array<int>")
    def picked(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, SAMPLES), np.int32)]
        for a, b in slices(texts):
            parts.append(samples(*weighted_shingles(texts.slice(a, b - a), weights), b - a))
        flat = np.concatenate(parts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * SAMPLES), pa.array(flat.ravel()))

    return picked(text)


def similarity(left: Column, right: Column, weights: np.ndarray) -> Column:
    """Weighted Jaccard similarity of two texts."""

    @F.arrow_udf("double")
    def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for start, end in slices(a, 4 << 20):
            n = end - start
            (x, wx), (y, wy) = (weighted_shingles(t.slice(start, n), weights) for t in (a, b))
            common, at, to = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            shared = np.bincount((common >> np.uint64(48)).astype(np.int64), np.minimum(wx[at], wy[to]), n)
            total = sum(np.bincount((k >> np.uint64(48)).astype(np.int64), w, n) for k, w in ((x, wx), (y, wy)))
            out.append(shared / np.maximum(total - shared, 1e-12))
        return pa.array(np.concatenate(out))

    return jaccard(left, right)


def block_similarity(left: pa.Array, right: pa.Array, weights: np.ndarray, width: int = 1024) -> np.ndarray:
    """Weighted Jaccard similarity of every text on the left with every one on the right."""
    sides, totals = [], []
    for texts in (left, right):
        keys, held = weighted_shingles(texts, weights)
        text = (keys >> np.uint64(48)).astype(np.int64)
        totals.append(np.bincount(text, held, len(texts)))
        sides.append((keys & np.uint64((1 << 48) - 1), text, held))
    common = np.intersect1d(sides[0][0], sides[1][0])
    columns = []
    for shingles, text, held in sides:
        known = np.isin(shingles, common)
        at = np.searchsorted(common, shingles[known])
        order = np.argsort(at, kind="stable")
        columns.append((at[order], text[known][order], held[known][order]))
    shared = np.zeros((len(left), len(right)))
    for start in range(0, len(common), width):
        tables = []
        for (at, text, held), texts in zip(columns, (left, right)):
            a, b = np.searchsorted(at, [start, start + width])
            table = np.zeros((len(texts), width))
            table[text[a:b], at[a:b] - start] = held[a:b]
            tables.append(table)
        for k, row in enumerate(tables[1]):
            shared[:, k] += np.minimum(tables[0], row).sum(axis=1)
    return shared / np.maximum(totals[0][:, None] + totals[1][None, :] - shared, 1e-12)


def links_across_groups(members: DataFrame, groups: DataFrame, texts: DataFrame, weights: np.ndarray, least: float, enough: int) -> DataFrame:
    """Links (a, b) between groups that share a bucket, from all pairs of documents that lie across groups.

    ``members`` holds (id, bucket, component), ``groups`` (id, component) and ``texts``
    (id, text, sketch). Buckets with the same main group are worked on together, so a
    pair that shares many buckets is compared once. Each task holds two blocks of bounded size.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    held = members.select("id", "bucket", "component").join(sizes, "component")
    main = held.groupBy("bucket").agg(F.max_by("component", F.struct("size", -F.col("component"))).alias("main"))
    around = held.join(main, "bucket").select("main", "id", "component", (F.col("component") != F.col("main")).alias("apart")).distinct()
    around = stored(around.join(texts.select("id", F.octet_length("text").cast("long").alias("bytes")), "id"), "around-groups")

    def blocks(rows: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(rows) / BLOCK, F.sum(F.when(rows, F.col("bytes")).otherwise(0)) / BLOCK_BYTES))

    placed = around.join(around.groupBy("main").agg(blocks(F.col("apart")).alias("rows"), blocks(F.lit(True)).alias("columns")).where("rows > 0"), "main")
    row, column = (F.pmod(F.xxhash64("id"), F.greatest(F.col(c), F.lit(1))) for c in ("rows", "columns"))
    asking = placed.where("apart").select("main", "id", "component", F.lit(True).alias("asks"), row.alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("j"))
    asked = placed.select("main", "id", "component", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("i"), column.alias("j"))

    def compare(block: pa.Table) -> pa.Table:
        sides = [block.filter(pc.equal(block["asks"], side)).combine_chunks() for side in (True, False)]
        group_a, group_b = (np.asarray(side["component"]).astype(np.int64) for side in sides)
        picks = [np.array(side["sketch"].to_pylist(), np.int32).reshape(-1, SAMPLES) for side in sides]
        same = np.zeros((len(group_a), len(group_b)), np.int16)
        for k in range(SAMPLES):
            same += picks[0][:, k, None] == picks[1][None, :, k]
        likely = (same >= enough) & (group_a[:, None] != group_b[None, :])
        rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
        if not len(rows):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        left, right = (pa.concat_arrays(side["text"].take(pa.array(at)).chunks) for side, at in zip(sides, (rows, columns)))
        i, j = np.nonzero((block_similarity(left, right, weights) >= least) & likely[np.ix_(rows, columns)])
        joined = np.unique(np.column_stack([group_a[rows[i]], group_b[columns[j]]]), axis=0)
        return pa.table({"a": joined[:, 0], "b": joined[:, 1]})

    return asking.unionByName(asked).join(texts, "id").groupBy("main", "i", "j").applyInArrow(compare, "a long, b long")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) after joining the components that ``links`` (a, b) connect."""
    merged = connected_components(links).select(F.col("id").alias("component"), F.col("component").alias("into"))
    return stored(groups.join(merged, "component", "left").select("id", F.coalesce("into", "component").alias("component")), "groups")


def _agree(left: Column, right: Column) -> Column:
    """In how many samples two documents agree."""
    same = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x)


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every document: the smallest id among the documents linked to it, itself included.

    Each row without an id gives a row of two nulls.
    Pairs that agree in so few samples that a similarity of ``least`` has a
    chance below one in ten thousand are not verified.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    weights = word_weights(rows)
    sketches = stored(rows.select("doc_id", F.md5("text").alias("copy"), sketch(F.col("text"), weights).alias("sketch")), "sketches")
    first = sketches.groupBy("copy").agg(F.min(F.struct("doc_id", "sketch")).alias("first")).select("copy", F.col("first.doc_id").alias("id"), "first.sketch")
    first = stored(first, "distinct-texts")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice("sketch", b * ROWS + 1, ROWS)))
    held = first.where(F.exists("sketch", lambda x: x != 0)).select("id", F.explode(bands).alias("bucket"))
    buckets = held.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = held.join(buckets, "bucket")
    # What a group of copies was made from is in the largest buckets of all bands, and is nearest to the others.
    central = members.groupBy("id").agg(F.sum(F.log("n")).cast("decimal(20,6)").alias("weight"))
    members = members.join(central, "id")
    lead = members.groupBy("bucket").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("lead"))
    members = stored(members.drop("weight").join(lead, "bucket").withColumn("draw", F.pmod(F.xxhash64("id", "bucket"), F.lit(1 << 30)) / (1 << 30)), "bucket-members")
    # These ids grow with the corpus, so they are never broadcast.
    texts = stored(rows.join(members.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "bucket-texts")
    looks = first.select("id", "sketch")

    deviation = (SAMPLES * least * (1 - least)) ** 0.5
    enough = int(SAMPLES * least - 4 * deviation)
    is_lead = F.col("id") == F.col("lead")
    groups = members.select("id").distinct().withColumn("component", F.col("id"))
    members = members.withColumn("component", F.col("id"))
    # First the most central member of each bucket leads, then all of a small bucket and a few, by draw, of a large one.
    for leads in (is_lead, ~is_lead & ((F.col("n") <= SMALL) | (F.col("draw") * F.col("n") < LEADERS))):
        chosen = members.where(leads).select("bucket", F.struct("id", "component").alias("leader"))
        one, other = F.col("leader"), F.struct("id", "component")
        pairs = members.join(chosen, "bucket").where("component != leader.component").select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
        pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.component").alias("group_a"), F.col("b.component").alias("group_b"))
        pairs = pairs.join(looks.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        pairs = pairs.join(looks.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        pairs = stored(pairs.where(_agree(F.col("sketch_a"), F.col("sketch_b")) >= enough).drop("sketch_a", "sketch_b"), "pairs")
        both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        found = both.where(similarity(F.col("text_a"), F.col("text_b"), weights) >= least)
        groups = _merged(groups, found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
        # Only buckets with several groups, and with members that have not led, go on.
        members = members.where("n > 2").drop("component").join(groups, "id")
        several = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        members = stored(members.join(several.select("bucket"), "bucket", "left_semi"), "bucket-members")
    large = members.where(F.col("n") > SMALL)
    if not large.isEmpty():
        groups = _merged(groups, links_across_groups(large, groups, texts.join(looks, "id"), weights, least, enough))

    classes = first.select("copy", "id").join(groups, "id", "left").select("copy", F.coalesce("component", "id").alias("class_id"))
    found = sketches.select("doc_id", "copy").join(classes, "copy").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return found.unionByName(docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id; rows without an id stay."""
    key, group = free_name(docs, "document"), free_name(docs, "class")
    classes = near_duplicate_classes(docs, least).select(F.col("doc_id").alias(key), F.col("class_id").alias(group))
    lost = classes.where(F.col(key) != F.col(group))
    return docs.join(lost, F.col("doc_id") == F.col(key), "left_anti")
