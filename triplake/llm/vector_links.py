"""Find near-identical vectors with spherical-cap filters.

Filters are directions on the sphere. A vector belongs to every filter whose
direction it exceeds a threshold on; two near vectors share some filter almost
surely, two ordinary ones rarely. The directions form a product code: the rotated
space is cut into ``PARTS`` blocks, each with a few random code words, and every
combination of code words is a direction. A vector's filters are thus found by
extending partial sums that can still reach the threshold, not by trying all directions.
Directions that differ in their last code words only are near each other, and a vector that
exceeds one often exceeds several. Up to ``JOINED`` of them therefore make one filter, which gets the vector once.

Vectors of a filter are compared by matrix products, in blocks, so that a
filter with very many vectors is spread over many tasks. A pair that shares
several filters counts in the first. Identical vectors are compared once and counted with their number.

Only vectors of one dimension are compared, with filters of their own for each dimension.
Vectors that are null, zero, or hold null or non-finite components link with
nothing, as do vectors without a label. Every row counts as a vector of its own, also if
its id is missing or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.frames import stored

PARTS = 4
JOINED = 16
BLOCK = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components that are all present and finite, and not all zero."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled first, so that no square over- or underflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CapFilters:
    def __init__(self, dimension: int, words: int, filters_each: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.size = -(-dimension // PARTS) * PARTS
        self.turn = np.linalg.qr(rng.standard_normal((self.size, self.size)))[0][:dimension]
        codes = rng.standard_normal((PARTS, words, self.size // PARTS))
        self.codes = codes / np.linalg.norm(codes, axis=2, keepdims=True)
        share = min(0.5, filters_each / words**PARTS)
        self.threshold = np.quantile(directions(rng.standard_normal((50_000, self.size)))[:, 0], 1 - share)

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows and filter numbers of all pairs of a vector and a filter with a direction that it exceeds."""
        blocks = (units @ self.turn).reshape(len(units), PARTS, -1)
        gains = np.einsum("npk,pwk->pnw", blocks, self.codes)
        best_rest = np.cumsum(gains.max(axis=2)[::-1], axis=0)[::-1]
        rows, names, sums = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        # The code words have length one, so a direction has the length sqrt(PARTS).
        least = self.threshold * PARTS**0.5
        for p in range(PARTS):
            total = sums[:, None] + gains[p][rows]
            reach = total + (best_rest[p + 1][rows][:, None] if p + 1 < PARTS else 0) >= least
            at, word = np.nonzero(reach)
            rows, names, sums = rows[at], names[at] * gains.shape[2] + word, total[at, word]
        # Both come sorted, by row and then by direction.
        names //= JOINED
        new = np.append(True, (np.diff(rows) != 0) | (np.diff(names) != 0))[: len(rows)]
        return rows[new], names[new]


class CapTables:
    """Several independent sets of filters: as many as it takes to find nearly all pairs at the cosine bound.

    That number is measured on random pairs whose cosine is exactly the bound; nearer pairs are found more often.
    """

    def __init__(self, dimension: int, words: int, cosine: float, recall: float, filters_each: float = 2.0, samples: int = 2000):
        rng = np.random.default_rng(5)
        a, b = (directions(rng.standard_normal((samples, dimension))) for _ in range(2))
        b = cosine * a + (1 - cosine**2) ** 0.5 * directions(b - (a * b).sum(axis=1, keepdims=True) * a) if dimension > 1 else a
        self.tables, self.filters, found = [], -(-(words**PARTS) // JOINED), np.zeros(samples, bool)
        while found.mean() < recall:
            table = CapFilters(dimension, words, filters_each, seed=len(self.tables))
            (rows, names), (others, theirs) = table.decode(a), table.decode(b)
            found[np.intersect1d(rows * self.filters + names, others * self.filters + theirs) // self.filters] = True
            self.tables.append(table)

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [t.decode(units) for t in self.tables]
        return np.concatenate([r for r, _ in parts]), np.concatenate([n + k * self.filters for k, (_, n) in enumerate(parts)])


def _linked(a: dict, b: dict, same: bool, cosine: float) -> np.ndarray:
    """Which rows of two blocks are linked and share no earlier filter."""
    near = a["unit"] @ b["unit"].T >= cosine
    if same:
        near &= np.tri(len(near), k=-1, dtype=bool)
    if not near.any():
        return near
    earlier = [x["earlier"] for x in (a, b)]
    known = np.unique(np.concatenate([y for x in earlier for y in x]))
    marks = []
    for lists in earlier:
        mark = np.zeros((len(lists), len(known)), np.float32)
        mark[np.repeat(np.arange(len(lists)), [len(y) for y in lists]), np.searchsorted(known, np.concatenate(lists))] = 1
        marks.append(mark)
    return near & (marks[0] @ marks[1].T == 0)


def _trees(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same ids as the whole matrix ``near``, at most one for each id."""
    left, right = np.unique(np.nonzero(near)[0]), np.unique(np.nonzero(near)[1])
    part = near[np.ix_(left, right)]
    high = np.iinfo(np.int64).max
    x, y = a[left], b[right]
    while True:
        new_y = np.minimum(y, np.where(part, x[:, None], high).min(axis=0))
        new_x = np.minimum(x, np.where(part, new_y[None, :], high).min(axis=1))
        if (new_x == x).all() and (new_y == y).all():
            return [*zip(a[left].tolist(), x.tolist()), *zip(b[right].tolist(), y.tolist())]
        x, y = new_x, new_y


def _compare(cosine: float):
    """Compare the rows of each (label, filter, block pair), which come sorted and complete in a partition."""

    def group(rows: pa.Table) -> list[tuple[int, int, int]]:
        side = rows["side"].to_numpy()
        data = {
            "id": rows["id"].to_numpy(), "n": rows["n"].to_numpy(),
            "unit": directions(matrix(rows["vector"].combine_chunks())),
            "earlier": rows["earlier"].combine_chunks(),
        }
        same = rows["i"][0].as_py() == rows["j"][0].as_py()
        parts = []
        for s in (0, 0 if same else 1):
            at = np.flatnonzero(side == s)
            lists = data["earlier"].take(pa.array(at))
            values, ends = lists.flatten().to_numpy(), np.asarray(lists.offsets)
            parts.append({"id": data["id"][at], "n": data["n"][at], "unit": data["unit"][at], "earlier": np.split(values, ends[1:-1] - ends[0])})
        a, b = parts
        if not len(a["id"]) or not len(b["id"]):
            return []
        near = _linked(a, b, same, cosine)
        if not near.any():
            return []
        out = [(int(i), int(c), int(i)) for x, counts in ((a, near @ b["n"]), (b, a["n"] @ near)) for i, c in zip(x["id"], counts) if c]
        return out + [(i, 0, t) for i, t in _trees(near, a["id"], b["id"]) if i != t]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def done(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = group(pa.Table.from_batches(parts)) if sum(p.num_rows for p in parts) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["id", "links", "other"])

        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("label", "filter", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                key = tuple(keys[start].tolist()) if end > start else last
                if key != last and held:
                    yield done(held)
                    held = []
                last = key
                held.append(batch.slice(start, end - start))
        if held:
            yield done(held)

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.998) -> DataFrame:
    """One row per vector (``vec_id``, ``embedding``, ``label``) with its links among vectors of its label.

    ``n_links`` counts the other vectors with at least ``cosine``, ``component_id``
    is the smallest id reachable over links, and ``kept`` marks the vector that stands for its component.
    ``component_id`` is null only where no vector of the component has an id; then all of them are kept.
    ``recall`` is the chance to find a link at exactly that cosine. Filters grow in number with the vectors, so that each
    holds about as many of them at any size.
    """
    linkable = usable(F.col("embedding")) & F.col("label").isNotNull()
    good = vectors.where(linkable).select("vec_id", "label", "embedding")
    sizes = good.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("rows")).where("rows > 1").orderBy("size").collect()
    copies = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    # Ids may repeat, so each distinct vector gets a number, which the stored table keeps.
    copies = stored(copies.withColumn("id", F.monotonically_increasing_id()), "vectors")

    # Filters of different dimensions have different numbers, so their vectors never meet.
    caps, used = {}, 0
    for size, rows in sizes:
        caps[size] = CapTables(size, max(4, round((rows / 200) ** (1 / PARTS))), cosine, recall), used
        used += len(caps[size][0].tables) * caps[size][0].filters

    @F.arrow_udf("array<long>")
    def filters(column: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(column), 2048):
            part = column.slice(start, 2048)
            lengths, found = np.asarray(pc.list_value_length(part)), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for size in np.intersect1d(lengths, list(caps)).tolist():
                rows, (tables, first) = np.flatnonzero(lengths == size), caps[size]
                at, names = tables.decode(directions(matrix(part.take(pa.array(rows)))))
                found.append((rows[at], names + first))
            at, names = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((names, at))
            ends = np.searchsorted(at[order], np.arange(len(part) + 1)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(names[order])))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    coded = stored(copies.withColumn("filters", filters("embedding")), "vector-filters")
    entries = coded.select("id", "n", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), "filters", F.posexplode("filters").alias("place", "filter"))
    entries = entries.withColumn("earlier", F.slice("filters", 1, F.col("place"))).drop("filters", "place")
    sizes = entries.groupBy("label", "filter").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    sizes = stored(sizes.drop("members"), "filter-sizes")
    mine, last = F.pmod(F.xxhash64("id"), "blocks"), F.col("blocks") - 1
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), last),
        lambda k: F.struct(F.least(k, mine).alias("i"), F.greatest(k, mine).alias("j"), (k < mine).cast("int").alias("side")),
    )
    placed = entries.join(sizes, ["label", "filter"]).select("*", F.inline(pairs)).drop("blocks")
    keys = ["label", "filter", "i", "j"]
    found = placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(cosine), "id long, links long, other long")
    found = stored(found, "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    names = copies.select("id", "first").join(groups, "id").groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(names, "component").select("id", "component_id")
    classes = copies.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    linked = good.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~linkable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
