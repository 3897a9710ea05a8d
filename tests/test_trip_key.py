"""The surrogate trip key: its text forms and the published key vector."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import pytest

from tests.conftest import data_dir
from triplake.functions.keys import plain_double_text, trip_key


def python_plain(x: float) -> str:
    """Shortest round-trip decimal in plain notation without a trailing '.0' (the spec, in Python)."""
    if math.isnan(x) or math.isinf(x):
        return {True: "NaN"}.get(math.isnan(x), "Infinity" if x > 0 else "-Infinity")
    r = repr(x)
    if "e" in r or "E" in r:
        mant, exp = r.lower().split("e")
        exp = int(exp)
        sign = "-" if mant.startswith("-") else ""
        digits = mant.lstrip("-").replace(".", "")
        point = len(mant.lstrip("-").split(".")[0]) + exp
        if point <= 0:
            r = sign + "0." + "0" * (-point) + digits
        elif point >= len(digits):
            r = sign + digits + "0" * (point - len(digits))
        else:
            r = sign + digits[:point] + "." + digits[point:]
        r = r.rstrip("0").rstrip(".") if "." in r else r
    return r[:-2] if r.endswith(".0") else r


def test_key_vector(spark):
    df = spark.createDataFrame(
        [(2, dt.datetime(2026, 6, 15, 12, 0), dt.datetime(2026, 6, 15, 12, 10), 161, 236, 10.0, 2.5, 1)],
        "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, "
        "dropoff_location_id int, fare_amount double, trip_distance double, payment_type bigint",
    )
    assert df.select(trip_key().alias("k")).first()["k"] == "2e38c9db11a884aa1eef1de185d40f5d"


def test_null_fields_are_skipped(spark):
    df = spark.createDataFrame(
        [(None, dt.datetime(2026, 6, 15, 12, 0, 0, 500000), dt.datetime(2026, 6, 15, 12, 10), 161, 236, None, 2.5, 1)],
        "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, "
        "dropoff_location_id int, fare_amount double, trip_distance double, payment_type bigint",
    )
    text = "2026-06-15 12:00:00.5|2026-06-15 12:10:00|161|236|2.5|1"
    assert df.select(trip_key().alias("k")).first()["k"] == hashlib.md5(text.encode()).hexdigest()


SPECIAL = [0.0, -0.0, 10.0, 2.5, -1.0, 0.001, 0.0001, 1e-05, 1.5e-07, 1e7, 1.2345678e7, 12345678.9, 320000.0,
           -15050.5, 100.01, 500.01, 1e15, 123456789012.5, 0.30000000000000004]


def test_double_text_special_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(SPECIAL)], "i int, x double")
    got = {r["i"]: r["t"] for r in df.select("i", plain_double_text("x").alias("t")).collect()}
    for i, v in enumerate(SPECIAL):
        expected = "-0" if (v == 0 and math.copysign(1, v) < 0) else python_plain(v)
        assert got[i] == expected, (v, got[i], expected)


def test_double_text_random_money_values(spark):
    rnd = random.Random(7)
    vals = [round(rnd.uniform(-1000, 100000), rnd.choice([0, 1, 2])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for r in df.select("x", plain_double_text("x").alias("t")).collect():
        assert r["t"] == python_plain(r["x"]), (r["x"], r["t"])


@pytest.mark.parametrize("column", ["fare_amount", "trip_distance"])
def test_double_text_of_every_landed_value(spark, column):
    df = spark.read.parquet(f"{data_dir('sf0.1')}/yellow_trips.parquet").select(column).distinct().dropna()
    bad = [(r[column], r["t"]) for r in df.select(column, plain_double_text(column).alias("t")).collect()
           if r["t"] != python_plain(r[column])]
    assert not bad, bad[:10]
