"""Streaming queries over the landed trip table of a folder.

Each query streams the ``yellow_trips`` files of the folder to completion
(``availableNow``), then returns the state its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.session import lake_root
from triplake.sources.lake import Lake
from triplake.sources.trips import CURRENT_TRIPS, table_path
from triplake.streaming import cleaning as stream_cleaning


def _paths(spark: SparkSession, lake: Lake | None) -> stream_cleaning.StreamPaths:
    return stream_cleaning.StreamPaths.under(lake if lake is not None else Lake(lake_root(spark)))


def _stream(spark: SparkSession, root: str) -> DataFrame:
    # As a pattern, the path may name one file as well as a folder of files; a plain path must be a folder.
    path = table_path(root, CURRENT_TRIPS)
    return stream_cleaning.trip_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_clean_trips(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Silver as kept current by the cleaning stream, after every landed row is processed."""
    paths = _paths(spark, lake)
    stream_cleaning.start_clean_stream(_stream(spark, root), paths).awaitTermination()
    return stream_cleaning.read_stream_silver(spark, paths)


def stream_cleaning_metrics(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Running per-batch cleaning counts, in their final state."""
    paths = _paths(spark, lake)
    stream_cleaning.start_metrics_stream(_stream(spark, root), paths).awaitTermination()
    return stream_cleaning.read_current(spark, paths.metrics, ["batch_year", "batch_month"]).select(
        "batch_year", "batch_month", "input_rows", "valid_rows", "quarantined_rows", "suspicious_rows"
    )


def stream_hourly_zone_demand(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Running trips and revenue per pickup hour and zone, in their final state."""
    paths = _paths(spark, lake)
    stream_cleaning.start_demand_stream(_stream(spark, root), paths).awaitTermination()
    return stream_cleaning.read_current(spark, paths.demand, ["window_start", "pickup_zone_id"]).select(
        "window_start", "pickup_zone_id", "trips", "revenue"
    )
