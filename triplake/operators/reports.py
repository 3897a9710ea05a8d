"""Dashboard aggregates over the trip fact.

Every report aggregates the fact first, down to at most one row per zone,
zone pair, day, month, hour or code, and only then joins the small
dimensions to that aggregate. The fact is scanned once per report, never
shuffled for a join, and each grouping is a partial-then-final aggregation,
so a hot zone holding a tenth of the trips costs one partial row per task.

Revenue is ``sum(total_amount)``. Suspicious trips count unless a report is
asked to leave them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplake.functions.calendar import date_from_key, day_name
from triplake.operators.joins import literal_broadcast
from triplake.schemas import FLEX_FARE_CODE, MONEY_COLUMNS


def scope(fact: DataFrame, include_suspicious: bool = True) -> DataFrame:
    """The fact rows a report counts."""
    return fact if include_suspicious else fact.filter(~F.coalesce(F.col("is_suspicious"), F.lit(False)))


def _revenue() -> Column:
    return F.sum("total_amount").alias("revenue")


def _exact_revenue() -> Column:
    """Revenue to rank by: a decimal sum, equal for equal amounts in any order of rows."""
    return F.sum(F.col("total_amount").cast("decimal(24,4)")).alias("_exact")


def _headline() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trips"),
        _revenue(),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    ]


def kpi_overview(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare, distance and duration in one row."""
    return fact.agg(*_headline())


def daily_trip_metrics(fact: DataFrame) -> DataFrame:
    """The headline figures per pickup day that has trips."""
    return (
        fact.groupBy("pickup_date_key")
        .agg(*_headline())
        .select(date_from_key("pickup_date_key").alias("full_date"), "trips", "revenue", "avg_fare",
                "avg_distance", "avg_duration_minutes")
    )


def _zone_lookup(zones: DataFrame, key: str) -> DataFrame:
    return zones.select(F.col("location_id").alias(key), "borough", "zone")


def top_zones(
    fact: DataFrame, zones: DataFrame, key: str, k: int = 10
) -> DataFrame:
    """The ``k`` zones with the most trips on ``key`` (pickup or dropoff zone id); ties by id."""
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("trips"))
    top = counts.orderBy(F.col("trips").desc(), F.col(key).asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col(key).asc_nulls_last()))
    )
    return ranked.join(_zone_lookup(zones, key), key, "left").select(
        F.col("rank").cast("int"), key, "borough", "zone", "trips"
    )


def od_flows(fact: DataFrame) -> DataFrame:
    """Trips and revenue per origin-destination pair, ranked within the origin."""
    pairs = fact.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"), _revenue(), _exact_revenue()
    )
    w = Window.partitionBy("pickup_zone_id").orderBy(
        F.col("trips").desc(), F.col("_exact").desc_nulls_last(), F.col("dropoff_zone_id").asc_nulls_last()
    )
    return pairs.withColumn("rank_in_origin", F.row_number().over(w).cast("int")).drop("_exact")


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips per pickup hour, all 24 hours present."""
    spark = fact.sparkSession
    counts = fact.groupBy(F.hour("pickup_datetime").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trips"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("pickup_hour"))
    return (
        hours.join(counts, "pickup_hour", "left")
        .select("pickup_hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
    )


def _weekdays(spark: SparkSession) -> DataFrame:
    # 2023-01-01 was a Sunday, so the seven days after it cover weekdays 1..7 in order.
    return spark.range(7).select(
        (F.col("id") + 1).cast("int").alias("weekday"),
        day_name(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int"))).alias("day_name"),
    )


def weekday_demand(fact: DataFrame) -> DataFrame:
    """Trips per pickup weekday (1 Sunday .. 7 Saturday), all seven days present."""
    counts = fact.groupBy(F.dayofweek("pickup_datetime").alias("weekday")).agg(F.count(F.lit(1)).alias("trips"))
    return (
        _weekdays(fact.sparkSession)
        .join(counts, "weekday", "left")
        .select("weekday", "day_name", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
    )


def _pickup_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns(
        {"pickup_year": F.year("pickup_datetime"), "pickup_month": F.month("pickup_datetime")}
    )


def monthly_demand(fact: DataFrame) -> DataFrame:
    """Trips and revenue per calendar month of pickup (not per batch)."""
    return _pickup_month(fact).groupBy("pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("trips"), _revenue())


def demand_heatmap(fact: DataFrame) -> DataFrame:
    """A 7 x 24 grid of trips by pickup weekday and hour; empty cells are 0."""
    cells = fact.groupBy(
        F.dayofweek("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    grid = cells.groupBy("weekday").pivot("hour", list(range(24))).agg(F.first("trips"))
    grid = grid.select("weekday", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])
    days = fact.sparkSession.range(7).select((F.col("id") + 1).cast("int").alias("weekday"))
    return days.join(grid, "weekday", "left").select(
        "weekday", *[F.coalesce(f"h{h:02d}", F.lit(0)).cast("long").alias(f"h{h:02d}") for h in range(24)]
    )


def zone_metrics(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup zone id, with the zone's text."""
    agg = fact.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"), _revenue(), F.avg("fare_amount").alias("avg_fare")
    )
    return agg.join(_zone_lookup(zones, "pickup_zone_id"), "pickup_zone_id", "left").select(
        "pickup_zone_id", "borough", "zone", "trips", "revenue", "avg_fare"
    )


def revenue_by_payment(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips and revenue per payment code, with the code's name (NULL for unknown codes)."""
    agg = fact.groupBy("payment_type_id").agg(F.count(F.lit(1)).alias("trips"), _revenue())
    return agg.join(literal_broadcast(payments), "payment_type_id", "left").select(
        "payment_type_id", "payment_type_name", "trips", "revenue"
    )


def tip_rate(fact: DataFrame) -> DataFrame:
    """Total tips over total fares per payment code, never pooled across codes."""
    agg = fact.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("fare_amount").alias("total_fares"),
    )
    return agg.withColumn(
        "tip_rate", F.when(F.col("total_fares") != 0, F.col("total_tips") / F.col("total_fares"))
    )


def borough_payment_revenue(
    fact: DataFrame, zones: DataFrame, payments: DataFrame
) -> DataFrame:
    """Trips and revenue per pickup borough and payment name; NULL borough or name are groups.

    Aggregates to (zone id, payment code) first, then resolves names on that
    small result and rolls up to (borough, payment name).
    """
    partial = fact.groupBy("pickup_zone_id", "payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    z = zones.select(F.col("location_id").alias("pickup_zone_id"), F.col("borough").alias("pickup_borough"))
    named = partial.join(z, "pickup_zone_id", "left").join(literal_broadcast(payments), "payment_type_id", "left")
    return named.groupBy("pickup_borough", "payment_type_name").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("revenue").alias("revenue")
    )


def borough_zone_rollup(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (borough, pickup zone), per borough, and in total.

    ``grouping_id`` tells a subtotal's NULL from a NULL borough (zone ids with no
    zone row), so that NULL borough stays a group of its own.
    """
    per_zone = fact.groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    z = zones.select(F.col("location_id").alias("pickup_zone_id"), "borough")
    named = per_zone.join(z, "pickup_zone_id", "left")
    rolled = named.rollup("borough", "pickup_zone_id").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("revenue").alias("revenue"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 1, "borough").otherwise("total")
    return rolled.select(level.alias("level"), "borough", "pickup_zone_id", "trips", "revenue")


def revenue_components_by_month(fact: DataFrame) -> DataFrame:
    """Trips and the sum of every money column per calendar month of pickup."""
    return _pickup_month(fact).groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(f"sum_{c}") for c in MONEY_COLUMNS]
    )


def flex_fare_share_by_vendor(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Share of flex-fare trips per vendor and batch; NULL vendor is a group."""
    agg = fact.groupBy("vendor_id", "batch_year", "batch_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("payment_type_id") == FLEX_FARE_CODE).alias("flex_trips"),
    )
    return agg.join(literal_broadcast(vendors), "vendor_id", "left").select(
        "vendor_id",
        "vendor_name",
        "batch_year",
        "batch_month",
        "trips",
        "flex_trips",
        (F.col("flex_trips") / F.col("trips")).alias("flex_share"),
    )


def month_over_month_kpis(fact: DataFrame) -> DataFrame:
    """Monthly trips and revenue against the immediately preceding calendar month.

    The previous month is found by an equi-join on a month index, not by a
    window, so missing months give NULLs instead of comparing with an older month.
    """
    monthly = monthly_demand(fact).withColumn("_m", F.col("pickup_year") * 12 + F.col("pickup_month") - 1)
    prev = monthly.select(
        (F.col("_m") + 1).alias("_m"), F.col("trips").alias("prev_trips"), F.col("revenue").alias("prev_revenue")
    )

    def change(cur: str, before: str) -> Column:
        return F.when(F.col(before) != 0, (F.col(cur) - F.col(before)) / F.col(before))

    return monthly.join(prev, "_m", "left").select(
        "pickup_year",
        "pickup_month",
        "trips",
        "revenue",
        "prev_trips",
        "prev_revenue",
        change("trips", "prev_trips").cast("double").alias("trips_change"),
        change("revenue", "prev_revenue").alias("revenue_change"),
    )


def rolling_daily_trips(fact: DataFrame, dates: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips over the date dimension with a trailing ``days``-day total and mean.

    Each day's count is spread to the ``days`` days it contributes to and summed
    per target day, an aggregation that partitions by day instead of sorting
    the whole calendar in one window.
    """
    daily = fact.groupBy("pickup_date_key").agg(F.count(F.lit(1)).alias("trips")).select(
        date_from_key("pickup_date_key").alias("full_date"), "trips"
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "full_date", "trips"
    ).select(F.date_add("full_date", F.col("_k")).alias("full_date"), "trips")
    trailing = spread.groupBy("full_date").agg(F.sum("trips").alias("trips_7d"))
    spine = dates.select("full_date")
    out = spine.join(daily, "full_date", "left").join(trailing, "full_date", "left")
    return out.select(
        "full_date",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("trips_7d", F.lit(0)).cast("long").alias("trips_7d"),
        (F.coalesce("trips_7d", F.lit(0)) / F.lit(float(days))).alias("avg_7d"),
    )


def zone_rank_within_borough(
    fact: DataFrame, zones: DataFrame
) -> DataFrame:
    """Pickup zones ranked by revenue within their borough (NULL borough is one group)."""
    per_zone = fact.groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("trips"), _revenue(), _exact_revenue())
    z = zones.select(F.col("location_id").alias("pickup_zone_id"), "borough")
    named = per_zone.join(z, "pickup_zone_id", "left")
    w = Window.partitionBy("borough").orderBy(F.col("_exact").desc_nulls_last(), F.col("pickup_zone_id").asc())
    return named.select(
        "pickup_zone_id", "borough", "trips", "revenue", F.row_number().over(w).cast("int").alias("rank")
    )
