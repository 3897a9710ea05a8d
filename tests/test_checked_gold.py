"""Readers see a new Gold only whole and only after its checks."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from tests.builders import in_batch, trips_frame
from tests.conftest import data_dir, multiset
from triplake.operators import checks
from triplake.plans import jobs, lakehouse
from triplake.plans.warehouse import Warehouse
from triplake.sources.gold import Gold
from triplake.sources.lake import Lake
from triplake.sources.trips import conform_trips

ZONES = [(161, "Manhattan", "Z1", "Yellow Zone"), (236, "Queens", "Z2", "Boro Zone")]


@pytest.fixture()
def lake():
    return Lake(tempfile.mkdtemp(prefix="triplake-gold-"))


def _stage(spark, lake, rows):
    jobs.clean_batches(conform_trips(trips_frame(spark, rows)), lake)
    jobs.load_staging(spark, lake)
    return spark.createDataFrame(ZONES, "LocationID int, Borough string, Zone string, service_zone string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_only_trips_that_pass_are_published(spark, lake, scale):
    root = data_dir(scale)
    got = lakehouse.publish_checked_gold(spark, root, lake)
    warehouse = Warehouse(spark, root)
    candidate = warehouse.fact_trips.collect()
    holders = Counter(r.trip_id for r in candidate)
    zones = {r.location_id for r in warehouse.dim_zone.collect()}
    sound = [
        r for r in candidate
        if holders[r.trip_id] == 1 and {r.pickup_zone_id, r.dropoff_zone_id} <= zones
        and r.vendor_id in (1, 2, 6, 7) and r.payment_type_id in range(7) and r.pickup_date_key is not None
    ]
    assert sorted(map(str, got.collect())) == sorted(map(str, sound)) and 0 < len(sound) < len(candidate)
    aside = jobs.read_gold(spark, lake, "set_aside_trips")
    assert multiset(got.union(aside.drop("failed_checks"))) == multiset(warehouse.fact_trips)
    assert all(("unique(trip_id)" in r.failed_checks) == (holders[r.trip_id] > 1) for r in aside.collect())


def test_a_failing_check_leaves_the_old_gold(spark, lake):
    zones = _stage(spark, lake, [in_batch(2026, 6)])
    jobs.build_gold(spark, lake, zones)
    before = {t: multiset(jobs.read_gold(spark, lake, t)) for t in ("fact_trips", "dim_date", "dim_zone")}
    zones = _stage(spark, lake, [in_batch(2026, 6, PULocationID=999), in_batch(2026, 7)])
    built = jobs.write_gold(spark, lake, zones)
    with pytest.raises(jobs.QualityCheckFailed, match="pickup_zone_id"):
        jobs.publish_if_sound(spark, lake, built)
    assert {t: multiset(jobs.read_gold(spark, lake, t)) for t in before} == before
    assert spark.read.parquet(lake.check_results).where("failures > 0").count() == 1
    jobs.publish_if_sound(spark, lake, built, fail=False)
    assert jobs.read_gold(spark, lake, "fact_trips").count() == 2


def test_a_build_that_stops_is_not_seen(spark, lake, monkeypatch):
    zones = _stage(spark, lake, [in_batch(2026, 6)])
    jobs.build_gold(spark, lake, zones)
    before = Gold(spark, lake).current()
    broken = zones.selectExpr("raise_error('stopped') AS LocationID", "Borough", "Zone", "service_zone")
    with pytest.raises(Exception, match="stopped"):
        jobs.build_gold(spark, lake, broken)
    assert Gold(spark, lake).current() == before and jobs.read_gold(spark, lake, "dim_zone").count() == 2


def test_rows_are_told_every_check_they_fail(spark):
    df = spark.createDataFrame([("a", 1), ("a", 9), (None, None), ("b", 1)], "name string, code int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    rules = [checks.Check("unique", "t", "name"), checks.Check("not_null", "t", "name"),
             checks.Check("relationships", "t", "code", parent="p", parent_column="id")]
    got = {(r.name, r.code): r.failed_checks for r in checks.with_failed_checks(df, {"p": parent}, rules).collect()}
    assert got == {("a", 1): ["unique(name)"], ("a", 9): ["unique(name)", "relationships(code)"], (None, None): ["not_null(name)"], ("b", 1): []}


def test_trips_are_judged_without_being_moved(spark, lake, monkeypatch):
    zones = _stage(spark, lake, [in_batch(2026, 6), in_batch(2026, 6), in_batch(2026, 7)])
    plans, write = [], Gold.write

    def watched(gold, tables, fact=None, parts=None):
        if fact is not None:
            plans.append(fact._jdf.queryExecution().executedPlan().toString())
        return write(gold, tables, fact, parts)

    monkeypatch.setattr(Gold, "write", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        jobs.write_checked_gold(spark, lake, zones)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "hashpartitioning(trip_id" not in plans[0] and "SortMergeJoin" not in plans[0]
