"""Registered write and stream queries over the sample tables equal their batch definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir, multiset
from triplake.functions.calendar import hour_start
from triplake.operators import cleaning
from triplake.plans import lakehouse, streams
from triplake.plans.warehouse import Warehouse
from triplake.sources.trips import conform_trips, read_table

ROOT = "sf0.01"


def test_quarantine_batch_equals_the_quarantined_rows(spark):
    root = data_dir(ROOT)
    got = lakehouse.quarantine_batch(spark, root).drop("pipeline_timestamp")
    want = Warehouse(spark, root).quarantine.drop("pipeline_timestamp")
    assert multiset(got) == multiset(want)


def test_incremental_refresh_equals_the_fact(spark):
    root = data_dir(ROOT)
    got = lakehouse.incremental_gold_refresh(spark, root)
    assert multiset(got) == multiset(Warehouse(spark, root).fact_trips)


def _current_classified(spark, root):
    return cleaning.classify(conform_trips(read_table(spark, root, "yellow_trips")))


def test_stream_metrics_equal_batch_metrics(spark):
    root = data_dir(ROOT)
    got = streams.stream_cleaning_metrics(spark, root)
    want = cleaning.cleaning_metrics(_current_classified(spark, root)).select(*got.columns)
    assert multiset(got) == multiset(want)


def test_stream_demand_equals_batch_demand(spark):
    root = data_dir(ROOT)
    got = streams.stream_hourly_zone_demand(spark, root)
    valid = cleaning.valid_rows(_current_classified(spark, root))
    want = valid.groupBy(hour_start("tpep_pickup_datetime").alias("window_start"),
                         F.col("PULocationID").alias("pickup_zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))

    def rounded(df):
        return df.select("window_start", "pickup_zone_id", "trips", F.round("revenue", 6).alias("revenue"))

    assert multiset(rounded(got)) == multiset(rounded(want))


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet")
    trips.repartition(3).write.parquet(str(tmp_path / "yellow_trips.parquet"))
    from_folder = multiset(streams.stream_cleaning_metrics(spark, str(tmp_path)))
    assert from_folder and from_folder == multiset(streams.stream_cleaning_metrics(spark, data_dir("sf0.001")))
