"""Summaries stored per month, from which reports over any span of months are put together.

A month's summary is made from its staged trips alone and replaced as a whole when
the month is loaded again. So after one reload only that month is read, and reports still equal a
full rebuild. Two summaries are kept:

* ``trip_totals``: sums and counts per day, hour, pickup zone and payment type. Sums merge by adding.
* ``measure_sketches``: for each measure its count, extremes and a KLL sketch. Sketches merge into one that
  gives quantiles of all their values, each a value that occurs, within a bounded error in rank.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.plans import jobs
from triplake.plans.backfill import landed, redeliver
from triplake.schemas import BATCH_COLUMNS
from triplake.session import lake_root
from triplake.sources import lake as lake_io
from triplake.sources import trips as trip_sources
from triplake.sources.lake import Lake

Batch = tuple[int, int]
GRAIN = ("pickup_date", "pickup_hour", "pickup_zone_id", "payment_type")
#: Columns whose sums and counts of values are kept.
SUMMED = {"revenue": "total_amount", "fare": "fare_amount", "tip": "tip_amount", "distance": "trip_distance", "duration": "trip_duration_minutes"}
MEASURES = ("fare_amount", "total_amount", "trip_distance", "trip_duration_minutes")
#: Size of a sketch. With 1,000 the rank of a quantile is off by less than 0.4 % of all values, 99 times in 100.
SKETCH_SIZE = 1000


def trip_totals(staging: DataFrame) -> DataFrame:
    """Trips, and sums and counts of the amounts, per batch, day, hour, pickup zone and payment type."""
    rows = staging.withColumnRenamed("PULocationID", "pickup_zone_id")
    sums = [f(c).alias(f"{n}_{f.__name__}") for n, c in SUMMED.items() for f in (F.sum, F.count)]
    return rows.groupBy(*BATCH_COLUMNS, *GRAIN).agg(F.count("*").alias("trips"), *sums)


def measure_sketches(staging: DataFrame) -> DataFrame:
    """Count, extremes and sketch of each measure's values per batch, without NULLs."""
    # The measures become rows of their own only after they are summed up, so that trips are not multiplied.
    found = [
        F.struct(
            F.lit(m).alias("measure"),
            F.count(m).alias("value_count"),
            F.min(m).alias("min"),
            F.max(m).alias("max"),
            F.kll_sketch_agg_double(m, SKETCH_SIZE).alias("sketch"),
        )
        for m in MEASURES
    ]
    return staging.groupBy(*BATCH_COLUMNS).agg(F.array(*found).alias("found")).select(*BATCH_COLUMNS, F.inline("found"))


SUMMARIES = {"trip_totals": trip_totals, "measure_sketches": measure_sketches}


def refresh(spark: SparkSession, lake: Lake, batches: Iterable[Batch] | None = None) -> None:
    """Make the summaries of the given batches anew (of every staged batch when None); others stay as they are."""
    wanted = set(lake_io.list_batches(spark, lake.staging) if batches is None else batches)
    staging = jobs.read_staging(spark, lake, wanted)
    present = {tuple(r) for r in staging.select(*BATCH_COLUMNS).distinct().collect()}
    for name, summary in SUMMARIES.items():
        lake_io.replace_batches(summary(staging), lake.summary(name), empty_batches=sorted(wanted - present))


def totals(spark: SparkSession, lake: Lake, by: Sequence[str] = (), batches: Iterable[Batch] | None = None) -> DataFrame:
    """Trips, revenue, mean fare, distance and duration, and tip rate, by any of the grain's columns or expressions of them."""
    rows = lake_io.read_batches(spark, lake.summary("trip_totals"), batches)
    mean = {n: (F.sum(f"{n}_sum") / F.sum(f"{n}_count")).alias(f"mean_{n}") for n in ("fare", "distance", "duration")}
    return rows.groupBy(*[F.expr(b) for b in by]).agg(
        F.sum("trips").alias("trips"),
        F.coalesce(F.sum("revenue_sum"), F.lit(0.0)).alias("revenue"),
        *mean.values(),
        F.try_divide(F.sum("tip_sum"), F.sum("fare_sum")).alias("tip_rate"),
    )


def spans(sketches: DataFrame, batches: Iterable[Batch], months: int = 12) -> DataFrame:
    """Quantiles of each measure over the ``months`` calendar months up to each of ``batches``, from monthly sketches."""
    month = F.col("batch_year") * 12 + F.col("batch_month")
    ends = sketches.sparkSession.createDataFrame(sorted(batches), "batch_year int, batch_month int")
    reach = ends.withColumns({"measure": F.explode(F.array(*map(F.lit, MEASURES))), "month": F.sequence(month - months + 1, month)})
    reach = reach.withColumn("month", F.explode("month"))
    held = sketches.withColumn("month", month).drop(*BATCH_COLUMNS)
    merged = reach.join(held, ["month", "measure"], "left").groupBy(*BATCH_COLUMNS, "measure").agg(
        F.coalesce(F.sum("value_count"), F.lit(0)).alias("value_count"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    value = {f"p{round(100 * q)}": F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))) for q in (0.25, 0.5, 0.75)}
    return merged.select(*BATCH_COLUMNS, "measure", "value_count", "min", *[c.alias(n) for n, c in value.items()], "max")


def _history(spark: SparkSession, root: str, lake: Lake) -> list[Batch]:
    """Clean, stage and summarise every batch of the landed trip tables, and list them."""
    batches = jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    jobs.load_staging(spark, lake)
    refresh(spark, lake)
    return list(batches)


def rolling_year_profile(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Quartiles of fare, total, distance and duration over the twelve months up to each batch, from stored summaries."""
    lake = lake if lake is not None else Lake(lake_root(spark))
    batches = _history(spark, root, lake)
    return spans(lake_io.read_batches(spark, lake.summary("measure_sketches")), batches)


def restate_months(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Replace months by their redelivered files and report each day's trips and revenue before and after.

    Only the redelivered months are cleaned, staged and summarised again. The report before the redelivery is stored
    once, so a run that was stopped gives the same answer when it is started again on the same lake.
    """
    lake = lake if lake is not None else Lake(lake_root(spark))
    before = lake.summary("days_before_restatement")
    if not lake_io.exists(spark, f"{before}/_SUCCESS"):
        _history(spark, root, lake)
        lake_io.replace_table(totals(spark, lake, ["pickup_date"]), before)
    refresh(spark, lake, redeliver(spark, lake, landed(spark, root, lake)))
    old, new = spark.read.parquet(before), totals(spark, lake, ["pickup_date"])
    columns = [F.coalesce(f"{side}.{c}", F.lit(0)).alias(f"{c}_{name}") for side, name in (("old", "before"), ("new", "after")) for c in ("trips", "revenue")]
    return old.alias("old").join(new.alias("new"), "pickup_date", "full").select("pickup_date", *columns)
