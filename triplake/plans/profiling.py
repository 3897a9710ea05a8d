"""Profiles of the landed trip table and of valid trips.

Every profile is a distributed aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import profiling, quantiles, sketches
from triplake.plans.warehouse import Warehouse
from triplake.sources import trips as trip_sources

OUTLIER_COLUMNS = ("trip_distance", "fare_amount", "total_amount", "trip_duration_minutes")


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return trip_sources.read_current_trips(spark, root)


def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count and each column's position, name and type of the landed trip table."""
    return profiling.shape(_landed(spark, root))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the landed trip table."""
    return profiling.nulls(_landed(spark, root))


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary statistics per numeric column."""
    return profiling.describe(_landed(spark, root), exact=True)


def profile_describe_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Summary statistics with approximate quartiles (rank error 1/accuracy)."""
    return profiling.describe(_landed(spark, root), exact=False, accuracy=accuracy)


def profile_head(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first."""
    return profiling.head(_landed(spark, root), n)


def profile_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking the exploratory rules."""
    return profiling.exploratory_rule_counts(_landed(spark, root))


def profile_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of payment type, rate code and vendor, NULL its own value."""
    return profiling.value_counts(_landed(spark, root), ["payment_type", "RatecodeID", "VendorID"])


def profile_null_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Payment type and vendor frequencies inside and outside the NULL passenger-count cluster."""
    return profiling.null_cluster(_landed(spark, root), "passenger_count", ["payment_type", "VendorID"])


def profile_null_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patterns of NULL columns with their row counts."""
    return profiling.null_patterns(_landed(spark, root))


def request_source_profile(spark: SparkSession, root: str) -> DataFrame:
    """The undocumented request-source column after trimming and case folding."""
    return profiling.text_profile(_landed(spark, root), "request_source")


def iqr_outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences per column over valid trips and the rows beyond them.

    Exact quartiles come from the distributed exact quantiles; the rows beyond
    the fences from one more pass that looks each value's column up in the
    four-row fence table (broadcast).
    """
    values = quantiles.long_values(Warehouse(spark, root).silver, OUTLIER_COLUMNS)
    q = quantiles.exact_quantiles(values, [0.25, 0.75]).select(
        "column_name", F.col("n").alias("values"), F.col("q0").alias("q1"), F.col("q1").alias("q3")
    )
    fences = q.select(
        "*",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    beyond = (
        values.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")), "column_name")
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("value") < F.col("lower_fence")).alias("below"),
            F.count_if(F.col("value") > F.col("upper_fence")).alias("above"),
        )
    )
    return fences.join(beyond, "column_name").select(
        "column_name", "values", "q1", "q3", "iqr", "lower_fence", "upper_fence", "below", "above"
    )


def approx_duration_quantiles_by_hour(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 trip duration per pickup hour over valid trips."""
    valid = Warehouse(spark, root).silver
    return sketches.approx_quantiles_by(valid, "pickup_hour", "trip_duration_minutes", accuracy=accuracy)


SAMPLE_COLUMNS = (
    "rejection_reason",
    "batch_year",
    "batch_month",
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "request_source",
)


def quarantine_review_sample(spark: SparkSession, root: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable random sample of min(n, rows) quarantined rows per rejection reason."""
    quarantined = Warehouse(spark, root).quarantine
    return sketches.sample_per_group(quarantined, "rejection_reason", n=n, seed=seed, columns=SAMPLE_COLUMNS)


def profile_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest pickup and dropoff per batch of each trip layout."""
    current = profiling.time_range(trip_sources.read_table(spark, root, trip_sources.CURRENT_TRIPS), "current")
    legacy = profiling.time_range(trip_sources.read_table(spark, root, trip_sources.LEGACY_TRIPS), "legacy")
    return current.unionByName(legacy)
