"""Nearest vectors by inner product, found by counting collisions on single projections.

Vectors are indexed in blocks. A block keeps its vectors sorted by each of
``PROJECTIONS`` random projections. A query opens a window around its own value
in every sorted array and widens all windows together, by a common
radius (virtual rehashing). A vector that lies in enough windows becomes a candidate.
Widening starts at the radius that a few queries need, and stops when the candidates make up the wanted share of
the block. Their inner products decide: single precision leaves those that may be among the best, and
double precision ranks them.

Inner products order like distances once every indexed vector gets one more
component that brings it to the length of the longest. So that this adds little, vectors are
indexed apart by length, in steps of a quarter.

Every block answers every query, blocks of queries against blocks of vectors,
and a query's best answers of all blocks are merged. A block holds vectors of one
dimension, and only queries of that dimension meet it. Vectors that are null,
zero, or hold null or non-finite components take no part, nor do those without an id. Of rows of one
dimension that repeat an id, the one with the least vector counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.vector_approximation import distinct_rows
from triplake.llm.vector_links import matrix, usable

PROJECTIONS = 96
BLOCK = 8192
QUERY_BLOCK = 2048
TRIALS = 8


class CollisionIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 3):
        self.ids, self.vectors = ids, vectors
        rng = np.random.default_rng(seed)
        self.axes = rng.standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        longest = np.linalg.norm(vectors, axis=1).max()
        self.rough = (vectors / longest).astype(np.float32)
        rest = np.sqrt(np.maximum(0.0, 1.0 - ((vectors / longest) ** 2).sum(axis=1)))
        values = np.column_stack([vectors / longest, rest]) @ self.axes
        order = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, order, axis=0).T.copy()
        # Where each vector lies in each sorted array: it is in a window if this lies between the window's ends.
        self.place = np.argsort(order, axis=0).T.astype(np.uint16 if len(ids) < 1 << 16 else np.uint32)

    def windows(self, centres: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of every query's window (rows) in every sorted array (columns)."""
        first = np.column_stack([np.searchsorted(line, c - radius) for line, c in zip(self.sorted, centres.T)])
        last = np.column_stack([np.searchsorted(line, c + radius, "right") for line, c in zip(self.sorted, centres.T)])
        return first.astype(self.place.dtype), (last - first).astype(self.place.dtype)

    def radius(self, centre: np.ndarray, wanted: int, needed: int) -> float:
        """How wide a query's windows must be for ``wanted`` vectors to lie in ``needed`` of them."""
        gaps = np.abs(np.take_along_axis(self.sorted, self.place.astype(np.int64), axis=1) - centre[:, None])
        return np.partition(np.partition(gaps, needed - 1, axis=0)[needed - 1], wanted - 1)[wanted - 1]

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, share: float, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and inner products of the ``k`` best candidates, nearest first, ties to the smaller id."""
        # Only a query's direction matters for the order.
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centres, rough_units = units @ self.axes[:-1], units.astype(np.float32)
        wanted, needed = min(len(self.ids), max(8 * k, int(share * len(self.ids)))), max(1, round(threshold * PROJECTIONS))
        # Above what single precision can be off by, for two products.
        slack = (queries.shape[1] + 2) * 2.0**-21
        open_ = np.arange(len(queries))
        radius = max([0.1, *(self.radius(c, wanted, needed) for c in centres[:: -(-len(centres) // TRIALS)])])
        out: list = [None] * len(queries)
        while len(open_):
            starts, widths = self.windows(centres[open_], radius)
            left = []
            for q, start, width in zip(open_.tolist(), starts, widths):
                # Unsigned: what lies before a window wraps round to a large number.
                inside = self.place - start[:, None] < width[:, None]
                counts = inside.view(np.uint8).sum(axis=0, dtype=np.uint8)
                at = np.flatnonzero(counts >= needed)
                if len(at) < wanted:
                    left.append(q)
                    continue
                if len(at) > 2 * wanted:  # too wide a step: the most collisions first
                    at = np.flatnonzero(counts >= np.partition(counts, -wanted)[-wanted])
                at = at[self.ids[at] != own[q]]
                if len(at) > k:
                    rough = self.rough[at] @ rough_units[q]
                    at = at[rough >= np.partition(rough, -k)[-k] - slack]
                scores = (self.vectors[at] * queries[q]).sum(axis=1)
                best = np.lexsort((self.ids[at], -scores))[:k]
                out[q] = self.ids[at][best], scores[best]
            open_, radius = np.array(left, np.int64), 1.25 * radius
        return out


def search_vectors(vectors: DataFrame, every: int = 20, k: int = 20, share: float = 0.35, threshold: float = 0.5) -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose id is divisible by ``every``: (query_id, rank, vec_id, score).

    ``share`` is the part of a block that is verified exactly; more of it finds more of the true neighbours.
    """
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding", F.size("embedding").alias("size"))
    counts = {r["size"]: r["rows"] for r in good.groupBy("size").agg(F.count("*").alias("rows")).collect()}

    def parts(rows: int) -> Column:
        """In how many parts of at most about ``rows`` vectors those of a row's dimension are cut."""
        known = F.create_map(*(F.lit(x) for size, count in counts.items() for x in (size, -(-count // rows)))) if counts else None
        return F.lit(1) if known is None else known[F.col("size")]

    blocks, query_blocks = parts(BLOCK), parts(every * QUERY_BLOCK)

    def copied(rows: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_blocks))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), other_blocks.cast("long") - 1)))

    indexed = copied(good, "block", blocks, "part", query_blocks)
    queries = copied(good.where(F.col("vec_id") % every == 0), "part", query_blocks, "block", blocks)

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and asked.num_rows:
            (ids, indexed), (own, queries) = (distinct_rows(t["vec_id"].to_numpy(), matrix(t["embedding"].combine_chunks())) for t in (rows, asked))
            step = np.floor(np.log(np.linalg.norm(indexed, axis=1)) / np.log(1.25) + 0.5)
            for length in np.unique(step):
                index = CollisionIndex(ids[step == length], indexed[step == length])
                found = index.nearest(queries, own, k, share, threshold)
                out += [(np.full(len(near), q), near, scores) for q, (near, scores) in zip(own, found)]
        columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, kinds)})

    grouped = indexed.groupBy("size", "block", "part").cogroup(queries.groupBy("size", "block", "part"))
    found = grouped.applyInArrow(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
