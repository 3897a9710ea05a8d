"""Exact nearest vectors by inner product, with vector-approximation files.

Components are whole steps of 1/``SCALE``. A block of vectors keeps, besides the
vectors, an approximation of each: the number of the cell that each component lies in. A query
scans the approximations first. Cells bound the inner product from both sides, and the
``k``-th best lower bound rules out every vector whose upper bound is below it. The
others' exact vectors are read in the order of their bounds, best first, until the ``k``-th
result so far beats every bound that is left. Nothing is missed at any setting; coarser cells only
let more exact vectors be read.

Blocks of queries meet blocks of vectors, and a query's best results of all blocks are merged. The
vectors of one length form blocks of their own and meet only queries of that length. Vectors that are null,
empty, or hold null or non-finite components take no part, nor do those without an id. Of rows that repeat an
id, the one with the least vector counts. Equal scores go to the smaller id. An empty table has no results,
and extra columns are ignored. Scores are exact while components stay below ten thousand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.vector_links import matrix
from triplake.llm.whitening import finite

SCALE = 64
CELLS = 32
BLOCK = 8192
QUERY_BLOCK = 2048


def steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole steps, rounded down."""
    return np.floor(SCALE * vectors)


def distinct_rows(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One vector for each id, by id: the least one in the order of its components."""
    if len(np.unique(ids)) == len(ids):
        order = np.argsort(ids)
    else:
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], vectors[order]


class ApproximationFile:
    """A block of vectors in whole steps, with the cells of their components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = distinct_rows(ids, vectors)
        low = self.vectors.min(axis=0)
        self.width = np.ceil((self.vectors.max(axis=0) - low + 1) / CELLS)
        self.cells = ((self.vectors - low) // self.width).astype(np.uint8)
        # A cell holds ``width`` whole steps, so its middle is at most this far from any of them.
        self.reach = (self.width - 1) / 2
        self.first = low + self.reach

    def nearest(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of the ``k`` best other vectors for each query."""
        middle = queries @ (self.first + self.cells * self.width).T
        # All terms are multiples of a half and exact in doubles, so no bound is off by rounding.
        reach = np.abs(queries) @ self.reach
        at = np.searchsorted(self.ids, own)
        itself = self.ids[np.minimum(at, len(self.ids) - 1)] == own
        middle[itself, at[itself]] = -np.inf
        found = []
        for q, (bounds, query) in enumerate(zip(middle, queries)):
            least = np.partition(bounds, -k)[-k] if len(bounds) > k else -np.inf
            # Upper bound at least the k-th best lower bound; both are this far from the middle.
            open_ = np.flatnonzero((bounds >= least - 2 * reach[q]) & (bounds > -np.inf))
            open_ = open_[np.argsort(-bounds[open_], kind="stable")]
            best, scores = open_[:0], np.zeros(0)
            for start in range(0, len(open_), 4 * k):
                if len(best) == k and scores[-1] > bounds[open_[start]] + reach[q]:
                    break
                part = open_[start : start + 4 * k]
                best, scores = np.append(best, part), np.append(scores, self.vectors[part] @ query)
                first = np.lexsort((best, -scores))[:k]
                best, scores = best[first], scores[first]
            found.append((np.full(len(best), own[q]), self.ids[best], scores))
        return tuple(np.concatenate(x) for x in zip(*found))


def search_exactly(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` best other vectors of every vector whose id is divisible by ``every``: (query_id, rank, vec_id, score)."""
    good = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding", F.size("embedding").alias("size"))
    counts = {r["size"]: r["rows"] for r in good.groupBy("size").agg(F.count("*").alias("rows")).collect()}

    def parts(rows: int) -> Column:
        """In how many parts of about ``rows`` vectors those of a row's length are cut."""
        known = [F.lit(x) for size, count in counts.items() for x in (size, -(-count // rows))]
        return F.create_map(*known)[F.col("size")].cast("long") if known else F.lit(1).cast("long")

    def placed(rows: DataFrame, own: str, own_rows: int, other: str, other_rows: int) -> DataFrame:
        """Rows dealt to parts of their own kind by id, with a copy for each part of the other kind."""
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), parts(own_rows)))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), parts(other_rows) - 1)))

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0)] * 3
        if rows.num_rows and asked.num_rows:
            ids, held = (t["vec_id"].to_numpy() for t in (asked, rows))
            own, queries = distinct_rows(ids, steps(matrix(asked["embedding"].combine_chunks())))
            block = ApproximationFile(held, steps(matrix(rows["embedding"].combine_chunks())))
            parts = [block.nearest(own[s : s + 256], queries[s : s + 256], k) for s in range(0, len(own), 256)]
            found = [np.concatenate(x) for x in zip(*parts)]
        return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(("query_id", "vec_id", "score"), found)})

    indexed = placed(good, "block", BLOCK, "part", every * QUERY_BLOCK)
    queries = placed(good.where(F.col("vec_id") % every == 0), "part", every * QUERY_BLOCK, "block", BLOCK)
    grouped = indexed.groupBy("size", "block", "part").cogroup(queries.groupBy("size", "block", "part"))
    best = grouped.applyInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
