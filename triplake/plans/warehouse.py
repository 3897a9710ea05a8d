"""The lazy warehouse: every layer of the lakehouse as one DataFrame plan over landed tables.

``Warehouse(spark, root)`` reads the landed trip tables and the zone seed
under ``root`` and exposes Silver, quarantine, staging, the staging models,
the dimensions and the fact as lazy DataFrames. Nothing is computed until a
consumer acts, and Catalyst prunes every column and layer the consumer does
not read. The write jobs in :mod:`triplake.plans.jobs` publish the same
DataFrames to the lake.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import cleaning, models
from triplake.sources import trips as trip_sources


class Warehouse:
    """Lazy layers over the landed tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_at: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.run_at = run_at

    @cached_property
    def raw(self) -> DataFrame:
        """Landed trips of both layouts, conformed."""
        return trip_sources.read_trips(self.spark, self.root)

    @cached_property
    def classified(self) -> DataFrame:
        return cleaning.classify(self.raw)

    @cached_property
    def silver(self) -> DataFrame:
        return cleaning.valid_rows(self.classified)

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantine_rows(self.classified, self.run_at)

    @cached_property
    def staging(self) -> DataFrame:
        return models.staging_rows(self.silver)

    @cached_property
    def stg_trips(self) -> DataFrame:
        return models.stg_trips(self.staging)

    @cached_property
    def zone_seed(self) -> DataFrame:
        return trip_sources.read_zones(self.spark, self.root)

    @cached_property
    def stg_zones(self) -> DataFrame:
        return models.stg_zones(self.zone_seed)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return models.dim_zone(self.stg_zones)

    @cached_property
    def dim_date(self) -> DataFrame:
        return models.dim_date(models.date_spine(self.staging))

    @cached_property
    def dim_payment(self) -> DataFrame:
        return models.dim_payment(self.spark)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return models.dim_vendor(self.spark)

    @cached_property
    def int_trip_enriched(self) -> DataFrame:
        return models.int_trip_enriched(self.stg_trips, self.stg_zones)

    @cached_property
    def fact_trips(self) -> DataFrame:
        return models.fact_trips(self.stg_trips)

    @cached_property
    def star(self) -> DataFrame:
        return models.star_view(self.fact_trips, self.dim_date, self.dim_zone, self.dim_payment, self.dim_vendor)
