"""A Merkle manifest of a table: one digest for all of it, and for each row a proof that it belongs to it.

Every row is a leaf, the digest of its fields. The rows of a group (a language,
say) form a tree in key order: runs of ``arity`` neighbours are hashed to their
parent until one digest is left. The groups' digests form a tree in the same way,
and its top stands for the table. A row's proof is its siblings on every level: together
with the row they give the top again, so a copy of one row is checked without the others.

A tree is built with windows. On each level a node is held by the first row below
it, so its siblings lie at fixed distances before and after. ``LEVELS`` levels are built
within blocks of rows, and the tops of the blocks are the rows of the next step. No task
thus needs more than one block of a group at a time, however large the group is.

Nulls have a mark of their own in a leaf and differ from empty text. A null group comes
first, as does a null key. Rows with one key are ordered by their leaf, and repeated rows
are leaves of their own. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.frames import stored
from triplake.operators.ranking import row_numbers

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10
SIBLINGS = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row: each field as its length in bytes and its text, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The top that a leaf and its siblings on every level lead to."""
    return F.aggregate(siblings, leaf, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def _climbed(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the siblings on the first ``LEVELS`` levels, and in the first row of each block its top (``node``)."""
    block = Window.partitionBy("tree", "block").orderBy("at")
    rows = nodes.withColumns({"block": F.floor(F.col("at") / arity**LEVELS), "node": F.col("digest")})
    for level in range(LEVELS):
        step = arity**level
        # A tree of one node is complete; a row further down holds a node only if it is the first below it.
        holds = (F.col("rows") > step) & (F.col("at") % step == 0)
        slot = F.floor(F.col("at") / step) % arity
        before = [F.when(slot >= k, F.lag("node", k * step).over(block)) for k in range(arity - 1, 0, -1)]
        inside = [(slot + k < arity) & (F.col("at") + k * step < F.col("rows")) for k in range(1, arity)]
        after = [F.when(x, F.lead("node", k * step).over(block)) for k, x in enumerate(inside, start=1)]
        left, right = (F.concat(*[F.coalesce(c, F.lit("")) for c in side]) for side in (before, after))
        rows = rows.withColumn(f"level{level}", F.when(holds, F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(slot == 0, F.sha2(F.concat("node", f"level{level}.right"), 256))
        rows = rows.withColumn("node", F.when(holds, parent).otherwise(F.col("node")))
    # The row that holds a row's ancestor is the last one up to it that holds any node of that level.
    above = [F.last(f"level{level}", ignorenulls=True).over(block) for level in range(LEVELS)]
    siblings = F.filter(F.array(*above), lambda x: x.isNotNull())
    return rows.withColumn("siblings", siblings).drop(*(f"level{level}" for level in range(LEVELS)))


def _proven(nodes: DataFrame, arity: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, at, rows, digest) with their siblings up to the root, their tree's top and the root.

    ``finish`` gives these for the trees' tops, once every tree has a single node left.
    """
    climbed, span = stored(_climbed(nodes, arity), "manifest-nodes"), arity**LEVELS
    tops = climbed.where(F.col("at") % span == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("rows") / span).alias("rows"), F.col("node").alias("digest")
    )
    complete = tops.where("rows > 1").isEmpty()
    upper = (finish(tops) if complete else _proven(tops, arity, finish)).select("tree", F.col("at").alias("block"), F.col("siblings").alias("upper"), "subroot", "root")
    return climbed.join(upper, ["tree", "block"]).withColumn("siblings", F.concat("siblings", "upper")).drop("upper", "block", "node")


def _positions(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    return row_numbers(leaves, ["tree"], order, "at", total="rows").withColumn("at", F.col("at") - 1)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    key: str = "doc_id",
    received: Mapping[str, str] | None = None,
    arity: int = 2,
) -> DataFrame:
    """One row per row of ``docs``: its key, ``leaf``, ``subroot`` of its group, ``root`` and ``siblings``.

    ``received`` names, for some fields, the columns that hold their values as they arrived elsewhere.
    ``folded_root`` is the root that these values lead to with the siblings of the row, and ``verified`` tells
    whether it is the table's.
    """
    got = {f: (received or {}).get(f, f) for f in fields}
    leaves = docs.select(
        F.col(key).alias("key"),
        # Distinct from every text, and before it in byte order.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest([F.col(f) for f in got.values()]).alias("received"),
    )

    def forest(tops: DataFrame) -> DataFrame:
        """The proofs of the trees' tops in the tree of all groups."""
        ordered = _positions(tops.select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest"), ["own"])
        top = F.col("digest")
        proven = _proven(ordered, arity, lambda last: last.select("*", F.array().cast(SIBLINGS).alias("siblings"), top.alias("subroot"), top.alias("root")))
        return proven.select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings", F.col("digest").alias("subroot"), "root")

    proven = _proven(_positions(leaves, ["key", "digest"]), arity, forest)
    top = folded(F.col("received"), F.col("siblings"))
    return proven.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "siblings", top.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def siblings_digest(siblings: Column) -> Column:
    """One digest for a whole proof: its siblings from the leaf's level up, left to right."""
    texts = F.transform(siblings, lambda x: F.concat(x["left"], x["right"]))
    return F.sha2(F.array_join(texts, ""), 256)
