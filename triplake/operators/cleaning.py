"""Bronze to Silver: derive trip columns, judge every row, split and count.

One classifying projection computes every rule once. Valid and quarantined
rows are two filters over it, and the counts come from the same columns, so
any number of batches is cleaned in one plan: each row is judged against the
window of its own batch (``batch_year``, ``batch_month``), never against a
constant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.calendar import pickup_calendar, trip_duration_minutes
from triplake.functions.rules import invalid, rejection_reason, rule_columns, suspicion_columns
from triplake.schemas import (
    BATCH_COLUMNS,
    FLEX_FARE_CODE,
    PLAUSIBLE_MARGIN_DAYS,
    SUSPICIOUS_DISTANCE_MILES,
    SUSPICIOUS_FARE_AMOUNT,
    quarantine_columns,
    silver_columns,
)

RULE_FLAG = "_rule{}"
INVALID_FLAG = "_invalid"


def derive_columns(trips: DataFrame) -> DataFrame:
    """Add trip duration and the pickup calendar columns to conformed trips."""
    derived: dict[str, Column] = {
        "trip_duration_minutes": trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    }
    derived.update(pickup_calendar("tpep_pickup_datetime"))
    return trips.withColumns(derived)


def classify(
    trips: DataFrame,
    margin_days: int = PLAUSIBLE_MARGIN_DAYS,
    distance_miles: float = SUSPICIOUS_DISTANCE_MILES,
    fare_amount: float = SUSPICIOUS_FARE_AMOUNT,
) -> DataFrame:
    """Conformed trips with derived columns, one flag per rule, the verdict and the reason.

    Adds ``_rule0`` .. ``_rule5``, ``_invalid``, ``is_suspicious`` (meaningful on valid
    rows) and ``rejection_reason`` (meaningful on invalid rows). Suspicion condition
    flags ``long_distance``, ``high_fare`` and ``zero_passengers`` are added too.
    """
    rules = rule_columns(margin_days)
    flagged = derive_columns(trips).withColumns({RULE_FLAG.format(i): r for i, r in rules.items()})
    flags = {i: F.col(RULE_FLAG.format(i)) for i in rules}
    susp = suspicion_columns(distance_miles, fare_amount)
    return flagged.withColumns(
        {
            INVALID_FLAG: invalid(flags),
            "rejection_reason": rejection_reason(flags),
            **susp,
            "is_suspicious": susp["long_distance"] | susp["high_fare"] | susp["zero_passengers"],
        }
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Silver rows: every valid row, repeats kept, flex-fare NULLs untouched."""
    return classified.filter(~F.col(INVALID_FLAG)).select(*silver_columns())


def quarantine_rows(classified: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Quarantined rows with their reason and the run's instant."""
    stamp = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    return (
        classified.filter(F.col(INVALID_FLAG))
        .withColumn("pipeline_timestamp", stamp)
        .select(*quarantine_columns())
    )


def outside_batch_month(year: str = "batch_year", month: str = "batch_month") -> Column:
    """Pickup year or month differs from the batch (NULL-safe, NULL pickups count as false)."""
    p = F.col("tpep_pickup_datetime")
    return F.coalesce((F.year(p) != F.col(year)) | (F.month(p) != F.col(month)), F.lit(False))


def cleaning_metrics(classified: DataFrame, *further: str) -> DataFrame:
    """Per-batch counts: input, valid, quarantined, suspicious, valid flex fare, valid outside month.

    ``further`` columns split a batch into smaller groups.

    A single partial-then-final aggregation; each task pre-aggregates before the
    shuffle, so a batch holding a third of all rows costs one row per task.
    """
    valid = ~F.col(INVALID_FLAG)
    return classified.groupBy(*BATCH_COLUMNS, *further).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(F.col(INVALID_FLAG)).alias("quarantined_rows"),
        F.count_if(valid & F.col("is_suspicious")).alias("suspicious_rows"),
        F.count_if(valid & (F.col("payment_type") == FLEX_FARE_CODE)).alias("flex_valid_rows"),
        F.count_if(valid & outside_batch_month()).alias("outside_month_valid_rows"),
    )


def observed_counts() -> dict[str, Column]:
    """Aggregates for ``DataFrame.observe`` over classified rows, counted while writing."""
    valid = ~F.col(INVALID_FLAG)
    return {
        "input_rows": F.count(F.lit(1)),
        "valid_rows": F.count_if(valid),
        "quarantined_rows": F.count_if(F.col(INVALID_FLAG)),
        "suspicious_rows": F.count_if(valid & F.col("is_suspicious")),
    }

