"""Dashboard reports over the trip fact.

Each function takes a session and the folder holding the landed tables and
returns the report as a lazy DataFrame over the fact of all batches, built
from the landed tables. Given ``lake=`` (a lake with published Gold), the
report reads the published ``fact_trips`` and dimensions instead, which is
what a dashboard over a large lake should do. ``include_suspicious=False``
leaves out trips flagged as suspicious.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import models, reports
from triplake.plans import jobs
from triplake.plans.warehouse import Warehouse
from triplake.sources.lake import Lake


class _Gold:
    """The published star schema of a lake, with the attribute names of :class:`Warehouse`."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.fact_trips = jobs.read_gold(spark, lake, "fact_trips")
        self.dim_zone = jobs.read_gold(spark, lake, "dim_zone")
        self.dim_date = jobs.read_gold(spark, lake, "dim_date")
        self.dim_payment = jobs.read_gold(spark, lake, "dim_payment")
        self.dim_vendor = jobs.read_gold(spark, lake, "dim_vendor")


def _star(spark: SparkSession, root: str, lake: Lake | None):
    return _Gold(spark, lake) if lake is not None else Warehouse(spark, root)


def _fact(w, include_suspicious: bool) -> DataFrame:
    return reports.scope(w.fact_trips, include_suspicious)


def kpi_overview(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Headline trips, revenue and mean fare, distance and duration."""
    w = _star(spark, root, lake)
    return reports.kpi_overview(_fact(w, include_suspicious))


def daily_trip_metrics(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Headline figures per pickup day."""
    w = _star(spark, root, lake)
    return reports.daily_trip_metrics(_fact(w, include_suspicious))


def top_pickup_zones(
    spark: SparkSession, root: str, k: int = 10, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """The ``k`` busiest pickup zones."""
    w = _star(spark, root, lake)
    return reports.top_zones(_fact(w, include_suspicious), w.dim_zone, "pickup_zone_id", k)


def top_dropoff_zones(
    spark: SparkSession, root: str, k: int = 10, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """The ``k`` busiest dropoff zones."""
    w = _star(spark, root, lake)
    return reports.top_zones(_fact(w, include_suspicious), w.dim_zone, "dropoff_zone_id", k)


def od_flows(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Trips and revenue per zone pair, ranked within the origin."""
    w = _star(spark, root, lake)
    return reports.od_flows(_fact(w, include_suspicious))


def hourly_demand(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Trips per pickup hour."""
    w = _star(spark, root, lake)
    return reports.hourly_demand(_fact(w, include_suspicious))


def weekday_demand(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Trips per pickup weekday."""
    w = _star(spark, root, lake)
    return reports.weekday_demand(_fact(w, include_suspicious))


def monthly_demand(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Trips and revenue per calendar month of pickup."""
    w = _star(spark, root, lake)
    return reports.monthly_demand(_fact(w, include_suspicious))


def demand_heatmap(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Weekday by hour grid of trips."""
    w = _star(spark, root, lake)
    return reports.demand_heatmap(_fact(w, include_suspicious))


def zone_metrics(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Trips, revenue and mean fare per pickup zone."""
    w = _star(spark, root, lake)
    return reports.zone_metrics(_fact(w, include_suspicious), w.dim_zone)


def revenue_by_payment(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Trips and revenue per payment type."""
    w = _star(spark, root, lake)
    return reports.revenue_by_payment(_fact(w, include_suspicious), w.dim_payment)


def tip_rate(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Tips over fares per payment type."""
    w = _star(spark, root, lake)
    return reports.tip_rate(_fact(w, include_suspicious))


def borough_payment_revenue(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Trips and revenue per pickup borough and payment name: raw trips to a star-joined answer."""
    w = _star(spark, root, lake)
    return reports.borough_payment_revenue(_fact(w, include_suspicious), w.dim_zone, w.dim_payment)


def borough_zone_rollup(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Zone rows with borough subtotals and a grand total."""
    w = _star(spark, root, lake)
    return reports.borough_zone_rollup(_fact(w, include_suspicious), w.dim_zone)


def revenue_components_by_month(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Revenue broken into its components per calendar month."""
    w = _star(spark, root, lake)
    return reports.revenue_components_by_month(_fact(w, include_suspicious))


def flex_fare_share_by_vendor(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Flex-fare share per vendor and batch."""
    w = _star(spark, root, lake)
    return reports.flex_fare_share_by_vendor(_fact(w, include_suspicious), w.dim_vendor)


def month_over_month_kpis(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Monthly trips and revenue with change against the previous month."""
    w = _star(spark, root, lake)
    return reports.month_over_month_kpis(_fact(w, include_suspicious))


def rolling_daily_trips(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Daily trips with a trailing seven-day total over the date dimension."""
    w = _star(spark, root, lake)
    return reports.rolling_daily_trips(_fact(w, include_suspicious), w.dim_date)


def zone_rank_within_borough(
    spark: SparkSession, root: str, include_suspicious: bool = True, lake: Lake | None = None
) -> DataFrame:
    """Pickup zones ranked by revenue within their borough."""
    w = _star(spark, root, lake)
    return reports.zone_rank_within_borough(_fact(w, include_suspicious), w.dim_zone)


def star_view(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Every fact row with its five keys resolved to readable attributes."""
    w = _star(spark, root, lake)
    return models.star_view(w.fact_trips, w.dim_date, w.dim_zone, w.dim_payment, w.dim_vendor)
