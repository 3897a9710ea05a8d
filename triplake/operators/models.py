"""Staging models, dimensions, the enriched trips and the trip fact.

Every model is a function from DataFrames to a DataFrame, so a chain of them
stays one lazy plan and Catalyst prunes what a consumer does not read (the
MD5 key, for instance, is never computed for a report that ignores it).
Dimensions are small and bounded; the fact never shuffles for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.calendar import date_key, padded_day_name, padded_month_name
from triplake.functions.keys import trip_key
from triplake.operators.joins import literal_broadcast
from triplake.schemas import CONFORMED_TRIP_SCHEMA, MONEY_COLUMNS, PAYMENT_TYPES, VENDORS

STG_RENAMES: dict[str, str] = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "RatecodeID": "ratecode_id",
}

STG_TRIPS_COLUMNS: tuple[str, ...] = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "ratecode_id",
    "payment_type",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    *MONEY_COLUMNS,
    "pickup_date",
    "pickup_hour",
    "pickup_weekday",
    "pickup_month",
    "is_suspicious",
    "batch_year",
    "batch_month",
)

FACT_COLUMNS: tuple[str, ...] = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date_key",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_type_id",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    *MONEY_COLUMNS,
    "is_suspicious",
    "batch_year",
    "batch_month",
)

ZONE_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("borough", "borough"),
    ("zone", "zone_name"),
    ("service_zone", "service_zone"),
)


def staging_rows(silver: DataFrame) -> DataFrame:
    """Silver rows cast to the staging types, NaN doubles as NULL, in Silver's column order.

    Columns a landed file carried beyond the contract are not staged.
    """
    cols = []
    for field in CONFORMED_TRIP_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.dataType.typeName() == "double":
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    duration = F.col("trip_duration_minutes").cast("double")
    cols += [
        F.when(~F.isnan(duration), duration).alias("trip_duration_minutes"),
        F.col("pickup_date").cast("date").alias("pickup_date"),
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("pickup_weekday").cast("int").alias("pickup_weekday"),
        F.col("pickup_month").cast("int").alias("pickup_month"),
        F.col("is_suspicious").cast("boolean").alias("is_suspicious"),
        F.col("batch_year").cast("int").alias("batch_year"),
        F.col("batch_month").cast("int").alias("batch_month"),
    ]
    return silver.select(*cols)


def stg_trips(staging: DataFrame) -> DataFrame:
    """Staging trips with the surrogate key, staging names, and flag and source columns dropped."""
    renamed = staging.withColumnsRenamed(STG_RENAMES)
    return renamed.withColumn("trip_id", trip_key()).select(*STG_TRIPS_COLUMNS)


def stg_zones(seed: DataFrame) -> DataFrame:
    """The zone seed under staging names; text copied unchanged."""
    return seed.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def dim_zone(zones: DataFrame) -> DataFrame:
    """The zone dimension: a projection of the staged zones."""
    return zones.select("location_id", "borough", "zone", "service_zone")


def dim_payment(spark: SparkSession) -> DataFrame:
    """Payment codes 0-6 with their names, including codes absent from the data."""
    return spark.createDataFrame(list(PAYMENT_TYPES), "payment_type_id bigint, payment_type_name string")


def dim_vendor(spark: SparkSession) -> DataFrame:
    """Known vendor codes with their names."""
    return spark.createDataFrame(list(VENDORS), "vendor_id int, vendor_name string")


def date_spine(stg: DataFrame, margin_days: int = 3) -> DataFrame:
    """Every day from min(pickup_date) - margin to max(pickup_date) + margin; no rows on empty input."""
    bounds = stg.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(F.date_sub("lo", margin_days), F.date_add("hi", margin_days), F.expr("INTERVAL 1 DAY"))
        ).alias("full_date")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day; month and day names padded to nine characters."""
    d = F.col("full_date")
    return spine.select(
        date_key(d).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        padded_month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        padded_day_name(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def _zone_side(zones: DataFrame, prefix: str) -> DataFrame:
    side = zones.select(
        F.col("location_id").alias(f"{prefix}_location_id"),
        *[F.col(src).alias(f"{prefix}_{dst}") for src, dst in ZONE_ATTRIBUTES],
    )
    return side


def int_trip_enriched(
    stg: DataFrame, zones: DataFrame
) -> DataFrame:
    """Staged trips with pickup and dropoff zone attributes; unknown zones give NULLs.

    Both zone lookups are left joins; while the zone table is small, Spark
    broadcasts it and the trips are not shuffled.
    """
    out = stg
    for prefix in ("pickup", "dropoff"):
        out = out.join(_zone_side(zones, prefix), f"{prefix}_location_id", "left")
    cols = list(STG_TRIPS_COLUMNS) + [
        f"{p}_{dst}" for p in ("pickup", "dropoff") for _, dst in ZONE_ATTRIBUTES
    ]
    return out.select(*cols)


def fact_trips(stg: DataFrame) -> DataFrame:
    """The trip fact: one row per staged trip, with date, zone, payment and vendor keys.

    The date dimension spans every staged pickup date (it runs from the earliest
    to the latest pickup date, with margins), so the lookup of a trip's
    ``date_key`` always succeeds and equals ``yyyymmdd`` of its pickup date. It is
    computed directly instead of joined, which saves a pass over the trips to
    bound the dimension; the relationship check on ``pickup_date_key`` verifies it.
    Zone attributes are not carried, so the zone joins are not needed either.
    """
    return stg.select(
        "trip_id",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        date_key("pickup_date").cast("int").alias("pickup_date_key"),
        F.col("pickup_location_id").alias("pickup_zone_id"),
        F.col("dropoff_location_id").alias("dropoff_zone_id"),
        F.col("payment_type").alias("payment_type_id"),
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        *MONEY_COLUMNS,
        "is_suspicious",
        "batch_year",
        "batch_month",
    )


def star_view(
    fact: DataFrame,
    dates: DataFrame,
    zones: DataFrame,
    payments: DataFrame,
    vendors: DataFrame,
) -> DataFrame:
    """Fact rows with readable attributes for all five keys; missing keys give NULLs."""
    v = literal_broadcast(vendors.select("vendor_id", "vendor_name"))
    p = literal_broadcast(payments.select("payment_type_id", "payment_type_name"))
    d = dates.select(F.col("date_key").alias("pickup_date_key"), "full_date")
    pz = zones.select(
        F.col("location_id").alias("pickup_zone_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    dz = zones.select(
        F.col("location_id").alias("dropoff_zone_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    out = (
        fact.join(v, "vendor_id", "left")
        .join(d, "pickup_date_key", "left")
        .join(pz, "pickup_zone_id", "left")
        .join(dz, "dropoff_zone_id", "left")
        .join(p, "payment_type_id", "left")
    )
    return out.select(
        *FACT_COLUMNS,
        "vendor_name",
        "full_date",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "payment_type_name",
    )
