"""Batch replacement: reruns leave one copy, empty reruns clear, other batches stay untouched."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import in_batch, trip, trips_frame
from triplake.operators import models
from triplake.plans import jobs
from triplake.sources.gold import Gold
from triplake.sources import lake as lake_io
from triplake.sources.lake import Lake
from triplake.sources.trips import conform_trips


@pytest.fixture()
def lake():
    return Lake(tempfile.mkdtemp(prefix="triplake-test-lake-"))


def _trips(spark, rows):
    return conform_trips(trips_frame(spark, rows))


def _zones(spark):
    return spark.createDataFrame([(161, "Manhattan", "Z1", "Yellow Zone"), (236, "Queens", "Z2", "Boro Zone")],
                                 "LocationID int, Borough string, Zone string, service_zone string")


def test_clean_counts_and_split(spark, lake):
    rows = [in_batch(2026, 6), in_batch(2026, 6, fare_amount=-1.0), in_batch(2026, 6, passenger_count=0.0)]
    counts = jobs.clean_batches(_trips(spark, rows), lake)
    r = counts[(2026, 6)]
    assert (r.input_rows, r.valid_rows, r.quarantined_rows, r.suspicious_rows) == (3, 2, 1, 1)
    assert jobs.read_silver(spark, lake).count() == 2
    q = jobs.read_quarantine(spark, lake).collect()
    assert [x.rejection_reason for x in q] == ["negative fare_amount"]
    assert list(counts) == [(2026, 6)]


def test_rerun_is_idempotent_and_leaves_other_batches(spark, lake):
    june = [in_batch(2026, 6), in_batch(2026, 6, minute=5), in_batch(2026, 6, total_amount=-1.0)]
    july = [in_batch(2026, 7), in_batch(2026, 7, minute=7)]
    trips = _trips(spark, june + july)
    jobs.clean_batches(trips, lake)
    jobs.clean_batches(trips, lake, [(2026, 6)])
    silver = jobs.read_silver(spark, lake)
    assert silver.count() == 4
    assert silver.filter("batch_month = 7").count() == 2


def test_empty_rerun_clears_old_quarantine(spark, lake):
    jobs.clean_batches(_trips(spark, [in_batch(2026, 6), in_batch(2026, 6, fare_amount=-5.0)]), lake)
    assert jobs.read_quarantine(spark, lake).count() == 1
    jobs.clean_batches(_trips(spark, [in_batch(2026, 6)]), lake, [(2026, 6)])
    assert jobs.read_quarantine(spark, lake).count() == 0
    assert jobs.read_silver(spark, lake).count() == 1


def test_load_june_july_june_keeps_one_copy(spark, lake):
    trips = _trips(spark, [in_batch(2026, 6), in_batch(2026, 6, minute=3), in_batch(2026, 7)])
    jobs.clean_batches(trips, lake)
    jobs.load_staging(spark, lake, [(2026, 6)])
    jobs.load_staging(spark, lake, [(2026, 7)])
    loaded = {(r.batch_year, r.batch_month): r.rows_loaded for r in jobs.load_staging(spark, lake, [(2026, 6)]).collect()}
    assert loaded == {(2026, 6): 2}
    staging = jobs.read_staging(spark, lake)
    assert staging.count() == 3
    assert staging.schema == models.staging_rows(jobs.read_silver(spark, lake)).schema


def test_empty_reload_clears_the_batch(spark, lake):
    jobs.clean_batches(_trips(spark, [in_batch(2026, 6), in_batch(2026, 7)]), lake)
    jobs.load_staging(spark, lake)
    jobs.clean_batches(_trips(spark, [in_batch(2026, 6, fare_amount=-1.0)]), lake, [(2026, 6)])
    loaded = jobs.load_staging(spark, lake, [(2026, 6)]).collect()
    assert [(r.batch_month, r.rows_loaded) for r in loaded] == [(6, 0)]
    assert jobs.read_staging(spark, lake).select("batch_month").collect() == [(7,)]


def test_layouts_reach_staging_with_one_type(spark, lake):
    legacy = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 10, 8), dt.datetime(2024, 1, 10, 8, 20), 2, 3.0, 1, "N", 161, 236, 1,
          10.0, 0.0, 0.5, 1.0, 0.0, 1.0, 13.0, 0.0, 0.0, 2024, 1)],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
        "trip_distance double, RatecodeID bigint, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
        "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
        "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double, "
        "batch_year int, batch_month int",
    )
    trips = conform_trips(legacy).unionByName(_trips(spark, [trip()]))
    jobs.clean_batches(trips, lake)
    jobs.load_staging(spark, lake)
    staging = jobs.read_staging(spark, lake)
    assert dict(staging.dtypes)["passenger_count"] == "double"
    assert dict(staging.dtypes)["RatecodeID"] == "double"
    row = staging.filter("batch_year = 2024").first()
    assert row.passenger_count == 2.0 and row.cbd_congestion_fee is None and row.request_source is None


def test_incremental_refresh_matches_full_rebuild(spark, lake):
    rows = [in_batch(2026, 5), in_batch(2026, 6), in_batch(2026, 6, minute=9), in_batch(2026, 7)]
    jobs.clean_batches(_trips(spark, rows), lake)
    jobs.load_staging(spark, lake)
    jobs.build_gold(spark, lake, _zones(spark))
    assert list(Gold(spark, lake).current().batches["fact_trips"]) == ["2026-05", "2026-06", "2026-07"]
    # June is reloaded with one trip fewer; July with no valid trips at all.
    jobs.clean_batches(_trips(spark, [in_batch(2026, 6), in_batch(2026, 7, fare_amount=-2.0)]), lake,
                       [(2026, 6), (2026, 7)])
    jobs.load_staging(spark, lake, [(2026, 6), (2026, 7)])
    jobs.refresh_gold(spark, lake, _zones(spark), [(2026, 6), (2026, 7)])
    fact = jobs.read_gold(spark, lake, "fact_trips")
    full = models.fact_trips(models.stg_trips(jobs.read_staging(spark, lake)))
    assert sorted(fact.collect()) == sorted(full.collect())
    assert fact.filter("batch_month = 7").count() == 0
    dates = jobs.read_gold(spark, lake, "dim_date")
    lo, hi = dates.agg(F.min("full_date"), F.max("full_date")).first()
    assert (lo, hi) == (dt.date(2026, 5, 12), dt.date(2026, 6, 18))


def test_gold_is_published_with_views(spark, lake):
    jobs.clean_batches(_trips(spark, [in_batch(2026, 6), in_batch(2026, 6, PULocationID=999)]), lake)
    jobs.load_staging(spark, lake)
    jobs.build_gold(spark, lake, _zones(spark))
    assert spark.sql("SELECT count(*) FROM fact_trips").first()[0] == 2
    enriched = spark.sql("SELECT pickup_borough FROM int_trip_enriched ORDER BY pickup_location_id").collect()
    assert [r.pickup_borough for r in enriched] == ["Manhattan", None]
    assert spark.sql("SELECT count(*) FROM dim_payment").first()[0] == 7


def _files(base: str) -> dict[str, float]:
    out = {}
    for dirpath, _, names in os.walk(base):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[p] = os.path.getmtime(p)
    return out


def test_refresh_leaves_other_partitions_untouched(spark, lake):
    rows = [in_batch(2026, 5), in_batch(2026, 6), in_batch(2026, 7)]
    jobs.clean_batches(_trips(spark, rows), lake)
    jobs.load_staging(spark, lake)
    jobs.build_gold(spark, lake, _zones(spark))
    may = f"{lake.root}/{Gold(spark, lake).current().batches['fact_trips']['2026-05']}"
    before = _files(may)
    jobs.clean_batches(_trips(spark, [in_batch(2026, 6, minute=20)]), lake, [(2026, 6)])
    jobs.load_staging(spark, lake, [(2026, 6)])
    jobs.refresh_gold(spark, lake, _zones(spark), [(2026, 6)])
    assert before and _files(may) == before
    assert may == f"{lake.root}/{Gold(spark, lake).current().batches['fact_trips']['2026-05']}"
    june = jobs.read_gold(spark, lake, "fact_trips", [(2026, 6)]).collect()
    assert [r.pickup_datetime.minute for r in june] == [20]


def test_cleaning_moves_only_landed_columns(spark, tmp_path, monkeypatch):
    plans, write = [], lake_io.replace_batches

    def watched(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args, **kwargs)

    monkeypatch.setattr(lake_io, "replace_batches", watched)
    lake = Lake(str(tmp_path))
    jobs.clean_batches(conform_trips(trips_frame(spark, [in_batch(2026, 6), in_batch(2026, 7)])), lake)
    above, moved = plans[0].split("RebalancePartitions")
    assert "trip_duration_minutes" in above and "trip_duration_minutes" not in moved


def test_stored_batches_are_packed_tightly(spark, tmp_path):
    jobs.clean_batches(conform_trips(trips_frame(spark, [in_batch(2026, 6)])), Lake(str(tmp_path)))
    files = [p.name for p in tmp_path.glob("cleaned/outcome=*/*/*/*.parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
