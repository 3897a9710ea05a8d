"""Move trips that were only landed under the wrong month from quarantine to the month of their pickup.

A quarantined trip moves if its pickup outside the month's window is all that is wrong with it, its pickup lies
in a month that was landed too, and the cleaning rules accept it there. Moved trips are kept beside
the valid trips of their new month, in a folder for each month that they came from, and every reader of Silver sees
both. So only the moved trips are written, and cleaning the new month again does not lose them.

The quarantine of the months concerned is first stored as a plan, with each trip's new place. The plan is then
carried out and emptied. A run that was stopped leaves its plan, and the next run carries it out again: every folder
is replaced whole, so no trip moves twice and none is lost. Finish a stopped run before cleaning months again.
When a month has been cleaned again, its quarantine holds the misfiled trips anew: run this job afterwards, and they replace
those that it moved before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import cleaning
from triplake.plans import jobs
from triplake.schemas import BATCH_COLUMNS, RULE_LABELS, silver_columns
from triplake.session import lake_root
from triplake.sources import lake as lake_io
from triplake.sources import trips as trip_sources
from triplake.sources.lake import Lake

Batch = tuple[int, int]
ORIGIN = {"from_batch_year": "batch_year", "from_batch_month": "batch_month"}
WRONG_MONTH = dict(RULE_LABELS)[4]


def judge_in_pickup_month(quarantined: DataFrame, landed: Iterable[Batch]) -> DataFrame:
    """Quarantined trips with ``moves``, and the month that they came from.

    Those that move carry the batch of their pickup and are flagged like valid trips there. The others are unchanged.
    """
    pickup = F.col("tpep_pickup_datetime")
    known = (F.year(pickup) * 12 + F.month(pickup)).isin([12 * y + m for y, m in landed])
    rows = quarantined.withColumns(
        {
            **{origin: F.col(batch) for origin, batch in ORIGIN.items()},
            "misfiled": F.coalesce((F.col("rejection_reason") == WRONG_MONTH) & known, F.lit(False)),
            "first_reason": F.col("rejection_reason"),
        }
    )
    there = {"batch_year": F.year(pickup), "batch_month": F.month(pickup)}
    judged = cleaning.classify(rows.withColumns({b: F.when(F.col("misfiled"), c).otherwise(F.col(b)) for b, c in there.items()}))
    judged = judged.withColumn("moves", F.col("misfiled") & ~F.col(cleaning.INVALID_FLAG))
    moves = F.col("moves")
    return judged.withColumns(
        {
            **{batch: F.when(moves, F.col(batch)).otherwise(F.col(origin)) for origin, batch in ORIGIN.items()},
            "is_suspicious": F.when(moves, F.col("is_suspicious")),
            "rejection_reason": F.when(~moves, F.col("first_reason")),
            "pipeline_timestamp": F.when(~moves, F.col("pipeline_timestamp")),
        }
    ).select(*dict.fromkeys([*quarantined.columns, "is_suspicious", *ORIGIN, "moves"]))


def _plan(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """The plan of a run that has not finished, if there is one."""
    if not lake_io.exists(spark, f"{lake.refiling_plan}/_SUCCESS"):
        return None
    plan = spark.read.parquet(lake.refiling_plan)
    return None if plan.isEmpty() else plan


def _new_plan(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """Store where the trips in quarantine belong, for all months that some trip leaves."""
    held = lake_io.list_batches(spark, lake.quarantine)
    if not held:
        return None
    # Files of different runs may hold further columns, such as the landed file's name.
    quarantined = spark.read.option("mergeSchema", True).parquet(lake.quarantine).drop(*lake_io.PARTITION_COLUMNS)
    landed = {*held, *lake_io.list_batches(spark, lake.silver)}
    judged = judge_in_pickup_month(quarantined, landed)
    left = {tuple(r) for r in judged.where("moves").select(*ORIGIN).distinct().collect()}
    if not left:
        return None
    lake_io.replace_table(judge_in_pickup_month(lake_io.only_batches(quarantined, left), landed), lake.refiling_plan)
    return _plan(spark, lake)


def _carry_out(spark: SparkSession, lake: Lake, plan: DataFrame) -> None:
    moved = plan.where("moves").withColumn("origin", F.format_string("%04d-%02d", *ORIGIN))
    lake_io.replace_batches(moved.drop("moves"), lake.refiled, inner=("origin",))
    staying = plan.where("not moves").drop("moves", *ORIGIN)
    months, kept = ({tuple(r) for r in rows.distinct().collect()} for rows in (plan.select(*ORIGIN), staying.select(*BATCH_COLUMNS)))
    lake_io.replace_batches(staying, lake.quarantine, empty_batches=sorted(months - kept))
    lake_io.replace_table(spark.createDataFrame([], plan.schema), lake.refiling_plan)


def refile_trips(spark: SparkSession, lake: Lake) -> set[Batch]:
    """Move all misfiled trips in quarantine to the Silver of their pickup's month; returns the months that gained trips.

    Load these months into staging afterwards, as after cleaning.
    """
    gained: set[Batch] = set()
    # First what a stopped run has left, then what has come since.
    for plan_of in (_plan, _new_plan):
        plan = plan_of(spark, lake)
        if plan is not None:
            gained |= {tuple(r) for r in plan.where("moves").select(*BATCH_COLUMNS).distinct().collect()}
            _carry_out(spark, lake, plan)
    return gained


def refiled_trips(spark: SparkSession, lake: Lake) -> DataFrame:
    """All trips that were moved to another month, as valid trips there, with the month they were landed under."""
    if lake_io.list_batches(spark, lake.refiled):
        return lake_io.read_batches(spark, lake.refiled).select(*silver_columns(), *ORIGIN)
    return jobs.read_silver(spark, lake).limit(0).withColumns({origin: F.col(batch) for origin, batch in ORIGIN.items()})


def refile_quarantined_trips(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Clean every landed month, move the misfiled trips to the month of their pickup, and return these."""
    lake = lake if lake is not None else Lake(lake_root(spark))
    jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    refile_trips(spark, lake)
    return refiled_trips(spark, lake)
