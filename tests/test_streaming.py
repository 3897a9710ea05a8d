"""Streaming cleaning: any split into files and micro-batches, a stop and a restart, equals batch cleaning."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, multiset
from triplake.functions.calendar import hour_start
from triplake.operators import cleaning
from triplake.sources.lake import Lake
from triplake.sources.trips import conform_trips
from triplake.streaming import cleaning as sc


@pytest.fixture(scope="module")
def landing(spark):
    """The sample trips cut into eight files in a landing folder, in shuffled order."""
    folder = tempfile.mkdtemp(prefix="triplake-stream-landing-")
    src = spark.read.parquet(f"{data_dir('sf0.01')}/yellow_trips.parquet")
    parts = src.withColumn("_part", F.abs(F.xxhash64(*src.columns)) % 8)
    for i in range(8):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    staged = tempfile.mkdtemp(prefix="triplake-stream-files-")
    names = []
    for i in range(8):
        sub = os.path.join(folder, f"part{i}")
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                names.append(os.path.join(sub, f))
    return src, names, staged


def _link(names, staged, which):
    for i in which:
        os.link(names[i], os.path.join(staged, f"trips-{i}.parquet"))


def test_stream_with_restart_equals_batch_cleaning(spark, landing):
    src, names, staged = landing
    lake = Lake(tempfile.mkdtemp(prefix="triplake-stream-lake-"))
    paths = sc.StreamPaths.under(lake)
    _link(names, staged, [5, 2, 7])
    stream = sc.trip_stream(spark, staged, max_files_per_trigger=1)
    sc.start_clean_stream(stream, paths).awaitTermination()
    sc.start_metrics_stream(sc.trip_stream(spark, staged, max_files_per_trigger=2), paths).awaitTermination()
    first = sc.read_current(spark, paths.metrics, ["batch_year", "batch_month"]).agg(F.sum("input_rows")).first()[0]
    # Stop, more files land, restart from the checkpoints.
    _link(names, staged, [0, 1, 3, 4, 6])
    sc.start_clean_stream(sc.trip_stream(spark, staged, max_files_per_trigger=2), paths).awaitTermination()
    sc.start_metrics_stream(sc.trip_stream(spark, staged, max_files_per_trigger=3), paths).awaitTermination()

    classified = cleaning.classify(conform_trips(src))
    assert multiset(sc.read_stream_silver(spark, paths)) == multiset(cleaning.valid_rows(classified))
    got_q = sc.read_stream_quarantine(spark, paths).drop("pipeline_timestamp")
    want_q = cleaning.quarantine_rows(classified).drop("pipeline_timestamp")
    assert multiset(got_q) == multiset(want_q)

    metrics = sc.read_current(spark, paths.metrics, ["batch_year", "batch_month"])
    want = cleaning.cleaning_metrics(classified).select(
        "batch_year", "batch_month", "input_rows", "valid_rows", "quarantined_rows", "suspicious_rows")
    assert multiset(metrics.select(*want.columns)) == multiset(want)
    assert first < src.count()


def test_demand_stream_equals_batch_aggregate(spark, landing):
    src, names, _ = landing
    staged = tempfile.mkdtemp(prefix="triplake-stream-files-")
    _link(names, staged, range(8))
    paths = sc.StreamPaths.under(Lake(tempfile.mkdtemp(prefix="triplake-stream-lake-")))
    sc.start_demand_stream(sc.trip_stream(spark, staged, max_files_per_trigger=3), paths).awaitTermination()
    got = sc.read_current(spark, paths.demand, ["window_start", "pickup_zone_id"])
    valid = cleaning.valid_rows(cleaning.classify(conform_trips(src)))
    want = valid.groupBy(hour_start("tpep_pickup_datetime").alias("window_start"),
                         F.col("PULocationID").alias("pickup_zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.round(F.sum("total_amount"), 6).alias("revenue"))
    got = got.select("window_start", "pickup_zone_id", "trips", F.round("revenue", 6).alias("revenue"))
    assert multiset(got) == multiset(want)
