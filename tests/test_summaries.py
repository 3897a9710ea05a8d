"""Stored summaries and the key register against the same answers from all trips."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import in_batch, trips_frame
from tests.conftest import data_dir
from triplake.operators import reports
from triplake.plans import checking, jobs, summaries
from triplake.plans.warehouse import Warehouse
from triplake.sources.key_register import KeyRegister
from triplake.sources.lake import Lake
from triplake.sources.trips import conform_trips


@pytest.fixture()
def lake():
    return Lake(tempfile.mkdtemp(prefix="triplake-summaries-"))


def _month(r) -> int:
    return r.batch_year * 12 + r.batch_month


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_quartiles_are_within_the_rank_error(spark, scale):
    w = Warehouse(spark, data_dir(scale))
    trips = w.staging.select("batch_year", "batch_month", *summaries.MEASURES).collect()
    batches = {tuple(r) for r in w.raw.select("batch_year", "batch_month").distinct().collect()}
    got = summaries.rolling_year_profile(spark, data_dir(scale)).collect()
    assert {(r.batch_year, r.batch_month) for r in got} == batches and len(got) == 4 * len(batches)
    for r in got:
        values = np.sort([t[r.measure] for t in trips if 0 <= _month(r) - _month(t) < 12 and t[r.measure] is not None])
        assert r.value_count == len(values)
        if len(values):
            assert (r.min, r.max) == (values[0], values[-1]) and r.min <= r.p25 <= r.p50 <= r.p75 <= r.max
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)) if len(values) else ():
            first, last = np.searchsorted(values, value) + 1, np.searchsorted(values, value, "right")
            allowed = 0.01 * len(values) + 1
            assert first <= last and first - allowed <= q * len(values) <= last + allowed


def test_a_month_without_valid_trips_has_rows(spark):
    sketches = summaries.measure_sketches(spark.createDataFrame([(2025, 1, 1.0, 2.0, None, 4.0)], "batch_year int, batch_month int, fare_amount double, total_amount double, trip_distance double, trip_duration_minutes double"))
    got = {(r.batch_year, r.measure): (r.value_count, r.p50) for r in summaries.spans(sketches, [(2025, 12), (2026, 1)]).collect()}
    assert got[2025, "fare_amount"] == (1, 1.0) and got[2025, "trip_distance"] == got[2026, "fare_amount"] == (0, None) and len(got) == 8


def test_trips_are_not_multiplied_for_their_measures(spark):
    trips = spark.createDataFrame([(2025, 1, 1.0, 2.0, None, 4.0), (2025, 1, 3.0, 2.0, None, 5.0)], "batch_year int, batch_month int, fare_amount double, total_amount double, trip_distance double, trip_duration_minutes double")
    sketches = summaries.measure_sketches(trips)
    plan = sketches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # the plan's last step comes first
    assert {(r.measure, r.value_count, r.min, r.max) for r in sketches.collect()} == {
        ("fare_amount", 2, 1.0, 3.0), ("total_amount", 2, 2.0, 2.0), ("trip_distance", 0, None, None), ("trip_duration_minutes", 2, 4.0, 5.0)
    }


def _written(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_reports_after_a_reload_read_only_that_month(spark, lake):
    june, july = [in_batch(2026, 6, minute=k, tip_amount=2.0) for k in range(4)], [in_batch(2026, 7, payment_type=2)]
    jobs.clean_batches(conform_trips(trips_frame(spark, june + july)), lake)
    jobs.load_staging(spark, lake)
    summaries.refresh(spark, lake)
    before = _written(f"{lake.summary('trip_totals')}/year=2026/month=06")
    jobs.clean_batches(conform_trips(trips_frame(spark, [in_batch(2026, 7, day=d, total_amount=5.0) for d in (3, 4)])), lake, [(2026, 7)])
    jobs.load_staging(spark, lake, [(2026, 7)])
    summaries.refresh(spark, lake, [(2026, 7)])
    assert before and _written(f"{lake.summary('trip_totals')}/year=2026/month=06") == before
    days = {str(r.pickup_date): (r.trips, r.revenue, r.tip_rate) for r in summaries.totals(spark, lake, ["pickup_date"]).collect()}
    assert days == {"2026-06-15": (4, 48.0, 0.2), "2026-07-03": (1, 5.0, 0.0), "2026-07-04": (1, 5.0, 0.0)}
    jobs.clean_batches(conform_trips(trips_frame(spark, [in_batch(2026, 7, fare_amount=-1.0)])), lake, [(2026, 7)])
    jobs.load_staging(spark, lake, [(2026, 7)])
    summaries.refresh(spark, lake, [(2026, 7)])
    assert summaries.totals(spark, lake).first().trips == 4


def test_totals_equal_the_reports_over_all_trips(spark, lake):
    summaries.rolling_year_profile(spark, data_dir("sf0.01"), lake)
    fact = Warehouse(spark, data_dir("sf0.01")).fact_trips
    want = reports.kpi_overview(fact).first()
    got = summaries.totals(spark, lake).first()
    assert got.trips == want[0] and [got.revenue, got.mean_fare, got.mean_distance, got.mean_duration] == pytest.approx(list(want)[1:5])
    zones = {r.pickup_zone_id: r.trips for r in summaries.totals(spark, lake, ["pickup_zone_id"]).collect()}
    assert zones == {r.pickup_zone_id: r["count"] for r in fact.groupBy("pickup_zone_id").count().collect()}


def test_the_key_register_counts_like_a_full_regroup(spark):
    root, seen = data_dir("sf0.01"), set()
    by_month: dict = {}
    for r in Warehouse(spark, root).stg_trips.select("batch_year", "batch_month", "trip_id").collect():
        by_month.setdefault((r.batch_year, r.batch_month), []).append(r.trip_id)
    for r in checking.keep_key_register(spark, root).orderBy("batch_year", "batch_month").collect():
        keys = by_month.get((r.batch_year, r.batch_month), [])
        repeated, known = {k for k in set(keys) if keys.count(k) > 1}, set(keys) & seen
        seen |= set(keys)
        assert tuple(r)[2:] == (len(keys), len(set(keys)), len(repeated), len(known), len(seen))


def test_register_is_not_moved_and_goes_on(spark, tmp_path):
    keys = lambda *span: spark.range(*span).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("key"))
    assert KeyRegister(spark, str(tmp_path), buckets=6).add(keys(100), 202601)["known_keys"] == 0
    register = KeyRegister(spark, str(tmp_path))
    for _ in range(2):  # checking a month again does not find its own keys
        assert register.add(keys(90, 200), 202602) == {"trips": 110, "distinct_keys": 110, "repeated_keys": 0, "known_keys": 10}
    assert register.buckets == 6 and register.read().count() == 200
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = register._met(keys(50))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_a_stored_register_is_never_sorted(spark, tmp_path):
    keys = spark.range(50).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("key"))
    register = KeyRegister(spark, str(tmp_path), buckets=6)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = register._met(keys)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "BuildLeft" in plan and "Sort " not in plan
