"""Data-quality check queries over the models of a folder of landed tables.

Each returns the offending rows of one declared check (empty when it
passes) or a report of the data's own oddities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import checks, models, quality, sketches
from triplake.operators.joins import literal_broadcast
from triplake.plans import jobs
from triplake.plans.warehouse import Warehouse
from triplake.schemas import FLEX_FARE_NULL_COLUMNS
from triplake.session import lake_root
from triplake.sources import trips as trip_sources
from triplake.sources.key_register import KeyRegister
from triplake.sources.lake import Lake

FACT_KEYS = ("trip_id", "vendor_id", "pickup_date_key", "pickup_zone_id", "dropoff_zone_id", "payment_type_id")


def check_not_null_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a NULL trip key or foreign key, one row per (row, column)."""
    fact = Warehouse(spark, root).fact_trips
    return checks.not_null_rows(fact, FACT_KEYS, ["trip_id", "batch_year", "batch_month"])


def check_unique_trip_id(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys held by more than one fact row across all batches."""
    return checks.unique_failures(Warehouse(spark, root).fact_trips, "trip_id", hex_key=True)


def check_accepted_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Payment codes outside 0-6 in staged trips."""
    return checks.accepted_values_failures(Warehouse(spark, root).stg_trips, "payment_type", range(7))


def check_fact_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose vendor, date, zone or payment key has no dimension row."""
    w = Warehouse(spark, root)
    # Spark takes a table of literals for a huge one, and would move all trips by their vendor to join it.
    codes = {"dim_vendor": literal_broadcast(w.dim_vendor), "dim_payment": literal_broadcast(w.dim_payment)}
    dims = {**codes, "dim_date": w.dim_date, "dim_zone": w.dim_zone}
    return checks.fact_relationship_rows(w.fact_trips, dims)


def check_conditional_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Non-flex-fare trips with NULLs among the five flex-fare columns, by pattern."""
    return checks.conditional_nulls(Warehouse(spark, root).raw, FLEX_FARE_NULL_COLUMNS)


def check_positive_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a negative total amount."""
    return checks.negative_values(Warehouse(spark, root).fact_trips, "total_amount")


def check_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a negative trip duration."""
    return checks.negative_values(Warehouse(spark, root).fact_trips, "trip_duration_minutes")


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Collisions under the 5-, 7- and 8-column candidate trip keys."""
    return quality.key_collisions(Warehouse(spark, root).stg_trips)


def cross_batch_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys occurring in more than one batch."""
    return quality.cross_batch_key_collisions(Warehouse(spark, root).stg_trips)


def approx_distinct_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and estimated distinct trip keys per batch."""
    return sketches.approx_distinct_per_batch(Warehouse(spark, root).stg_trips, "trip_id")


def heavy_hitter_od_pairs(spark: SparkSession, root: str, min_share: float = 0.005) -> DataFrame:
    """Zone pairs carrying at least ``min_share`` of all trips."""
    return sketches.heavy_hitters(Warehouse(spark, root).fact_trips, ["pickup_zone_id", "dropoff_zone_id"], min_share)


def keep_key_register(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Check the trip keys of each arriving month against all earlier months through a stored register of keys.

    Months arrive in order. Each reads its own staged trips and meets the register bucket by bucket; earlier trips
    are not read. Returns the counts of every month, and the keys in the register after it.
    """
    lake = lake if lake is not None else Lake(lake_root(spark))
    months = sorted(jobs.clean_batches(trip_sources.read_trips(spark, root), lake))
    jobs.load_staging(spark, lake)
    register = KeyRegister(spark, lake.key_register)
    rows, held = [], 0
    for year, month in months:
        staged = models.stg_trips(jobs.read_staging(spark, lake, [(year, month)]))
        counts = register.add(staged.select(F.unhex("trip_id").alias("key")), 100 * year + month)
        held += counts["distinct_keys"] - counts["known_keys"]
        rows.append((year, month, *counts.values(), held))
    names = ["trips", "distinct_keys", "repeated_keys", "known_keys", "register_keys"]
    return spark.createDataFrame(rows, ", ".join(["batch_year int", "batch_month int", *(f"{n} bigint" for n in names)]))
