"""Small trip tables built inside tests: a valid base trip and variations of it.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from triplake.schemas import RAW_TRIP_SCHEMA

BASE = dict(
    VendorID=2,
    tpep_pickup_datetime=dt.datetime(2026, 6, 15, 12, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2026, 6, 15, 12, 10, 0),
    passenger_count=1.0,
    trip_distance=2.0,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=161,
    DOLocationID=236,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=0.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=12.0,
    congestion_surcharge=0.0,
    Airport_fee=0.0,
    cbd_congestion_fee=0.0,
    request_source=None,
    batch_year=2026,
    batch_month=6,
)


def trip(**changes) -> dict:
    """The base trip with some fields changed."""
    return {**BASE, **changes}


def in_batch(year: int, month: int, day: int = 15, minute: int = 0, **changes) -> dict:
    """A valid trip of batch (year, month) picked up on ``day`` at 12:``minute``."""
    pickup = dt.datetime(year, month, day, 12, minute, 0)
    return trip(
        batch_year=year,
        batch_month=month,
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=pickup + dt.timedelta(minutes=10),
        **changes,
    )


def trips_frame(spark: SparkSession, rows: list[dict], schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
