"""Row numbers within groups without sorting a whole group in one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` puts every row of a group
in one task; one group holding a third of the rows then runs alone. Here the
rows are range-partitioned on (group, order) so a large group spans many
partitions, numbered inside each partition, and shifted by the rows of the
same group in earlier partitions. The offsets come from a table with one row
per (group, partition) pair, at most groups + partitions rows, because range
partitions hold contiguous key ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplake.session import checkpoint_dir


def row_numbers(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "row_number",
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row in its group, by ``order`` (ties arbitrary).

    The order columns should make a total order within a group for a stable result. Rows whose
    group columns are NULL are a group too. ``total`` names a further column for the rows of the group.
    """
    spark = df.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(parts, *[F.col(g) for g in group], *order_cols).withColumn("_pid", F.spark_partition_id())
    # The bounds of the ranges come from a sample, so they may differ whenever the rows are partitioned
    # again. The checkpoint fixes them for both uses below.
    checkpoint_dir(spark)
    # NULLs inside a struct are equal to each other, so that no group is lost in the join.
    ranged = ranged.checkpoint().withColumn("_group", F.struct(*group) if group else F.lit(0))
    counts = ranged.groupBy("_group", "_pid").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy("_group")
    offsets = counts.select(
        "_group",
        "_pid",
        (F.sum("_c").over(by_group.orderBy("_pid")) - F.col("_c")).alias("_off"),
        *([F.sum("_c").over(by_group).alias(total)] if total else []),
    )
    local = Window.partitionBy("_pid", "_group").orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    joined = numbered.join(offsets, ["_group", "_pid"])
    return joined.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_group", "_pid", "_local", "_off")
