"""Cleaning rules on boundary rows built in the test, one change from a base row at a time.

Batch 2026-06. The base row is picked up at 2026-06-15 12:00:00, lasts ten
minutes, and has fare 10, total 12, distance 2 and one passenger.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.operators import cleaning
from triplake.schemas import RAW_TRIP_SCHEMA
from triplake.sources.trips import conform_trips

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

FLEX = dict(
    payment_type=0,
    passenger_count=None,
    RatecodeID=None,
    store_and_fwd_flag=None,
    congestion_surcharge=None,
    Airport_fee=None,
)

# (case name, changes from the base row, expected reason or None when valid, expected suspicious flag)
CASES = [
    ("base", {}, None, False),
    ("flex fare keeps its nulls", FLEX, None, False),
    ("zero fare and total", dict(fare_amount=0.0, total_amount=0.0), None, False),
    ("zero duration", dict(tpep_dropoff_datetime=dt.datetime(2026, 6, 15, 12, 0, 0)), None, False),
    ("negative distance", dict(trip_distance=-1.0), None, False),
    ("window start edge", dict(tpep_pickup_datetime=dt.datetime(2026, 5, 29, 0, 0, 0),
                              tpep_dropoff_datetime=dt.datetime(2026, 5, 29, 0, 10, 0)), None, False),
    ("window end edge", dict(tpep_pickup_datetime=dt.datetime(2026, 7, 3, 23, 59, 59),
                            tpep_dropoff_datetime=dt.datetime(2026, 7, 4, 0, 9, 59)), None, False),
    ("before window", dict(tpep_pickup_datetime=dt.datetime(2026, 5, 28, 23, 59, 59)),
     "pickup_datetime outside plausible month window", None),
    ("after window", dict(tpep_pickup_datetime=dt.datetime(2026, 7, 4, 0, 0, 0),
                          tpep_dropoff_datetime=dt.datetime(2026, 7, 4, 0, 10, 0)),
     "pickup_datetime outside plausible month window", None),
    ("negative fare and total", dict(fare_amount=-1.0, total_amount=-1.0),
     "negative fare_amount, negative total_amount", None),
    ("negative fare", dict(fare_amount=-1.0), "negative fare_amount", None),
    ("negative total", dict(total_amount=-1.0), "negative total_amount", None),
    ("dropoff before pickup", dict(tpep_dropoff_datetime=dt.datetime(2026, 6, 15, 11, 59, 59)),
     "dropoff before pickup", None),
    ("negative passengers", dict(passenger_count=-1.0), "negative passenger_count", None),
    ("distance at threshold", dict(trip_distance=100.0), None, False),
    ("fare at threshold", dict(fare_amount=500.0), None, False),
    ("distance above threshold", dict(trip_distance=100.01), None, True),
    ("fare above threshold", dict(fare_amount=500.01), None, True),
    ("zero passengers", dict(passenger_count=0.0), None, True),
    ("null fare with negative total", dict(fare_amount=None, total_amount=-1.0), "negative total_amount", None),
    ("null fare", dict(fare_amount=None), "null required field", None),
    ("null pickup", dict(tpep_pickup_datetime=None), "null required field", None),
    ("null distance", dict(trip_distance=None), None, False),
    ("every rule", dict(fare_amount=-1.0, total_amount=-1.0, passenger_count=-3.0,
                        tpep_pickup_datetime=dt.datetime(2026, 8, 1, 0, 0, 0),
                        tpep_dropoff_datetime=dt.datetime(2026, 7, 31, 0, 0, 0)),
     "negative fare_amount, negative total_amount, dropoff before pickup, "
     "pickup_datetime outside plausible month window, negative passenger_count", None),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = []
    for i, (_, change, _, _) in enumerate(CASES):
        row = {**BASE, **change}
        rows.append(tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields) + (i,))
    schema = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("case_id", T.IntegerType())])
    df = spark.createDataFrame(rows, schema)
    # The raw schema already carries conformed types, so rows can be judged as
    # they are while keeping their case id.
    out = cleaning.classify(df)
    return {r["case_id"]: r for r in out.collect()}, conform_trips(df)


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_boundary_row(judged, i):
    rows, _ = judged
    _, _, reason, suspicious = CASES[i]
    r = rows[i]
    if reason is None:
        assert not r[cleaning.INVALID_FLAG]
        assert r["is_suspicious"] is suspicious
    else:
        assert r[cleaning.INVALID_FLAG]
        assert r["rejection_reason"] == reason


def test_input_rows_split_into_valid_and_quarantined(spark, judged):
    _, trips = judged
    classified = cleaning.classify(trips)
    valid = cleaning.valid_rows(classified).count()
    quarantined = cleaning.quarantine_rows(classified).count()
    assert valid + quarantined == trips.count()


def test_flex_fare_nulls_survive_in_silver(spark, judged):
    _, trips = judged
    silver = cleaning.valid_rows(cleaning.classify(trips)).filter(F.col("payment_type") == 0)
    row = silver.first()
    assert row["passenger_count"] is None and row["airport_fee"] is None and row["RatecodeID"] is None


def test_derived_columns(spark, judged):
    _, trips = judged
    r = cleaning.valid_rows(cleaning.classify(trips)).filter(
        (F.col("fare_amount") == 10) & (F.col("total_amount") == 12) & (F.col("trip_distance") == 2)
        & (F.col("payment_type") == 1) & (F.col("passenger_count") == 1)
        & (F.col("tpep_dropoff_datetime") == F.lit("2026-06-15 12:10:00").cast("timestamp_ntz"))
    ).first()
    assert r["trip_duration_minutes"] == 10.0
    assert r["pickup_date"] == dt.date(2026, 6, 15)
    assert r["pickup_hour"] == 12
    assert r["pickup_weekday"] == 2  # 2026-06-15 is a Monday; 1 is Sunday
    assert r["pickup_month"] == 6
