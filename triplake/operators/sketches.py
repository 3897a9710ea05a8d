"""Approximate and sampled summaries with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
the Greenwald-Khanna sketch behind ``percentile_approx``, and the review
sample keeps at most ``n`` rows per salted sub-group before a final
per-reason pick, so a reason holding a third of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplake.schemas import BATCH_COLUMNS


def approx_distinct_per_batch(stg: DataFrame, column: str = "trip_id", rsd: float = 0.01) -> DataFrame:
    """Exact rows and an HLL++ estimate of distinct ``column`` values per batch (rsd 1% by default)."""
    return stg.groupBy(*BATCH_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).alias(f"distinct_{column}s_est"),
    )


def approx_quantiles_by(
    df: DataFrame,
    group: str,
    column: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
    names: Sequence[str] = ("p50", "p90", "p99"),
) -> DataFrame:
    """Exact row count and approximate quantiles of ``column`` per ``group`` (rank error 1/accuracy)."""
    qs = F.percentile_approx(F.col(column), list(quantiles), accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("trips"), qs.alias("_q"))
    return agg.select(group, "trips", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, keys: Sequence[str], min_share: float = 0.005) -> DataFrame:
    """Key combinations carrying at least ``min_share`` of all rows, with their counts and shares.

    The per-key counts are a partial-then-final aggregation, so each task sends
    at most one row per key; the counts reported are exact.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips_est"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(total)
        .filter(F.col("trips_est") >= F.lit(min_share) * F.col("_n"))
        .select(*keys, "trips_est", (F.col("trips_est") / F.col("_n")).alias("share_est"))
    )


def sample_per_group(
    df: DataFrame, group: str, n: int = 20, seed: int = 0, salts: int = 64, columns: Sequence[str] | None = None
) -> DataFrame:
    """Exactly min(n, group size) rows per group, drawn without replacement, repeatable by seed.

    Each row gets a pseudo-random rank from a seeded hash of its values and, for
    repeated rows, its copy number, so the sample does not depend on how the rows are stored.
    The lowest ``n`` ranks are kept first per (group, salt) and then per group,
    so no single task ever holds a whole large group.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    # Grouped as text: as a grouping key, a double of -0.0 would become 0.0.
    keys = {f"_k{i}": F.col(c).cast("string") for i, c in enumerate(dict.fromkeys([group, *columns]))}
    held = df.groupBy(*[text.alias(k) for k, text in keys.items()]).agg(
        F.count(F.lit(1)).alias("_copies"), F.first(F.struct(*dict.fromkeys([group, *columns]))).alias("_row")
    )
    copies = held.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    ranked = copies.select("_row.*", F.xxhash64(F.lit(seed), "_copy", *keys).alias("_r")).withColumn("_salt", F.pmod(F.col("_r"), F.lit(salts)))
    first = ranked.withColumn(
        "_i", F.row_number().over(Window.partitionBy(group, "_salt").orderBy("_r"))
    ).filter(F.col("_i") <= n)
    final = first.withColumn("_j", F.row_number().over(Window.partitionBy(group).orderBy("_r", "_salt"))).filter(
        F.col("_j") <= n
    )
    return final.select(*columns)
