"""Exact quantiles without gathering a column's values in one task.

The quantile q of n ascending values sits at position (n - 1) * q and is
interpolated linearly between the neighbours at floor and ceil of that
position. To find those ranks for many columns at once:

1. count each distinct (column, value), a partial-then-final aggregation;
2. range-partition the distinct values and sort them inside each partition;
3. total each partition, turn the small table of totals into offsets, and
   add a partition's offset to the running count inside it, giving for every
   distinct value the ranks [start, end) it covers;
4. look up the wanted ranks (a few per column) with a broadcast range join.

Only distinct values move, every step is spread over many tasks, and the one
single-task step works on one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplake.session import checkpoint_dir


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-NULL, non-NaN value of the given columns, as double."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
                for c in columns
            ]
        )
    )
    out = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(
    values: DataFrame, quantiles: Sequence[float], partitions: int | None = None
) -> DataFrame:
    """Exact interpolated quantiles per column of a (column_name, value) table.

    Returns one row per column that has values, with ``n`` and one column
    ``q<i>`` per requested quantile (in the given order).
    """
    spark = values.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = counts.repartitionByRange(parts, "column_name", "value").withColumn("_pid", F.spark_partition_id())
    # Range bounds come from a sample and may differ from one use to the next; the checkpoint fixes them.
    checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    totals = ranged.groupBy("column_name", "_pid").agg(F.sum("cnt").alias("_tot"))
    # One row per (column, partition): cheap to order in a single window.
    offsets = totals.select(
        "column_name",
        "_pid",
        (F.sum("_tot").over(Window.partitionBy("column_name").orderBy("_pid")) - F.col("_tot")).alias("_off"),
    )
    n_per_column = totals.groupBy("column_name").agg(F.sum("_tot").alias("n"))
    within = Window.partitionBy("_pid", "column_name").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = (
        ranged.withColumn("_run", F.sum("cnt").over(within))
        .join(F.broadcast(offsets), ["column_name", "_pid"])
        .select(
            "column_name",
            "value",
            (F.col("_off") + F.col("_run") - F.col("cnt")).alias("_start"),
            (F.col("_off") + F.col("_run")).alias("_end"),
        )
    )
    targets = n_per_column.select(
        "column_name",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.floor((F.col("n") - 1) * F.lit(float(q))).alias("r_lo"),
                        F.ceil((F.col("n") - 1) * F.lit(float(q))).alias("r_hi"),
                        ((F.col("n") - 1) * F.lit(float(q)) - F.floor((F.col("n") - 1) * F.lit(float(q)))).alias(
                            "frac"
                        ),
                    )
                    for i, q in enumerate(quantiles)
                ]
            )
        ).alias("t"),
    ).select("column_name", "n", "t.qi", "t.r_lo", "t.r_hi", "t.frac")
    ranks = (
        targets.select(F.col("column_name").alias("_rc"), "qi", F.col("r_lo").alias("r"))
        .union(targets.select(F.col("column_name").alias("_rc"), "qi", F.col("r_hi").alias("r")))
        .distinct()
    )
    # A handful of ranks per column: the broadcast side is bounded by columns x quantiles x 2.
    hit = spans.join(
        F.broadcast(ranks),
        (F.col("column_name") == F.col("_rc")) & (F.col("r") >= F.col("_start")) & (F.col("r") < F.col("_end")),
    ).select("column_name", "qi", "r", "value")
    lo = hit.select("column_name", "qi", F.col("r").alias("r_lo"), F.col("value").alias("v_lo"))
    hi = hit.select("column_name", "qi", F.col("r").alias("r_hi"), F.col("value").alias("v_hi"))
    picked = (
        targets.join(lo, ["column_name", "qi", "r_lo"])
        .join(hi, ["column_name", "qi", "r_hi"])
        .select(
            "column_name",
            "n",
            "qi",
            (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("q"),
        )
    )
    wide = picked.groupBy("column_name", "n").pivot("qi", list(range(len(quantiles)))).agg(F.first("q"))
    return wide.select("column_name", "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))])
