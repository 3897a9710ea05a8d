"""Cleaning, staging and Gold queries over a folder of landed tables.

Queries that must leave tables behind write them to a lake (by default a
fresh run folder under the session's shared checkpoint dir, see
:func:`triplake.session.lake_root`) and return what they read back, so the
answer is the published table itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplake.operators import cleaning, quality
from triplake.plans import jobs
from triplake.plans.warehouse import Warehouse
from triplake.session import lake_root
from triplake.sources import lake as lake_io
from triplake.sources import trips as trip_sources
from triplake.sources.lake import Lake


def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake if lake is not None else Lake(lake_root(spark))


def _batch(year: int | None, month: int | None) -> list[tuple[int, int]] | None:
    if year is None and month is None:
        return None
    if year is None or month is None:
        raise ValueError("give both year and month, or neither for every batch")
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    return [(int(year), int(month))]


def clean_batch(
    spark: SparkSession,
    root: str,
    year: int | None = None,
    month: int | None = None,
    lake: Lake | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Bronze to Silver for one batch (every batch when none is given); returns the Silver rows.

    Replaces the batch's Silver and quarantine folders; the counts per batch are what
    :func:`jobs.clean_batches` returns.
    """
    lake = _lake(spark, lake)
    batches = _batch(year, month)
    raw = trip_sources.read_trips(spark, root)
    jobs.clean_batches(raw, lake, batches, run_at)
    return jobs.read_silver(spark, lake, batches)


def quarantine_batch(
    spark: SparkSession,
    root: str,
    year: int | None = None,
    month: int | None = None,
    lake: Lake | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """The quarantined rows of one batch (every batch when none is given), as written beside Silver."""
    lake = _lake(spark, lake)
    batches = _batch(year, month)
    jobs.clean_batches(trip_sources.read_trips(spark, root), lake, batches, run_at)
    return jobs.read_quarantine(spark, lake, batches)


def clean_all_batches(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Every batch of both layouts cleaned in one job; the union of valid rows, as written."""
    lake = _lake(spark, lake)
    jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    return jobs.read_silver(spark, lake)


def cleaning_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch input, valid, quarantined, suspicious, valid flex-fare and outside-month counts."""
    return cleaning.cleaning_metrics(Warehouse(spark, root).classified)


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per batch and exact reason."""
    return quality.rejection_reason_counts(Warehouse(spark, root).quarantine)


def rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of invalid rules fires on the same row."""
    return quality.rule_overlap(Warehouse(spark, root).classified)


def suspicious_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious valid trips per batch by condition."""
    return quality.suspicious_breakdown(Warehouse(spark, root).classified)


def batch_month_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each batch against the calendar months of its pickups."""
    return quality.batch_month_drift(Warehouse(spark, root).raw)


def vendor_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: quarantined, suspicious and flex-fare counts."""
    w = Warehouse(spark, root)
    return quality.vendor_quality_scorecard(w.classified, w.dim_vendor)


def zone_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone id: quarantined counts and whether the zone is known."""
    w = Warehouse(spark, root)
    return quality.zone_quality_scorecard(w.classified, w.dim_zone)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated raw rows per batch."""
    return quality.duplicate_row_report(Warehouse(spark, root).raw)


def meter_only_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips with zero distance but a positive fare, per batch."""
    return quality.meter_only_trips(Warehouse(spark, root).silver)


def load_staging(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Clean and load every batch into staging, then reload the first batch to show replacement.

    Returns the staging table as read back: exactly the union of all batches'
    valid rows, one copy per batch.
    """
    lake = _lake(spark, lake)
    result = jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    jobs.load_staging(spark, lake)
    if result:
        jobs.load_staging(spark, lake, list(result)[:1])
    return jobs.read_staging(spark, lake)


def build_stg_trips(spark: SparkSession, root: str) -> DataFrame:
    """The staging trip model with its surrogate key (a view over staging)."""
    return Warehouse(spark, root).stg_trips


def build_dim_zone(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Publish the zone dimension from the seed and return it as published."""
    lake = _lake(spark, lake)
    jobs.publish_dim_zone(spark, lake, trip_sources.read_zones(spark, root))
    return jobs.read_gold(spark, lake, "dim_zone")


def build_dim_date(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Publish the date dimension over all staged pickups and return it as published."""
    lake = _lake(spark, lake)
    jobs.publish_tables(spark, lake, {"dim_date": Warehouse(spark, root).dim_date})
    return jobs.read_gold(spark, lake, "dim_date")


def build_int_trip_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips with pickup and dropoff zone attributes (a view)."""
    return Warehouse(spark, root).int_trip_enriched


def _full_build(spark: SparkSession, root: str, lake: Lake) -> dict[jobs.Batch, Row]:
    result = jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    jobs.load_staging(spark, lake)
    jobs.build_gold(spark, lake, trip_sources.read_zones(spark, root))
    return result


def build_fact_trips(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Clean, stage and publish Gold for all batches; return fact_trips as published."""
    lake = _lake(spark, lake)
    _full_build(spark, root, lake)
    return jobs.read_gold(spark, lake, "fact_trips")


def incremental_gold_refresh(
    spark: SparkSession, root: str, lake: Lake | None = None, reload: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Full build, then reload some batches into staging and rewrite only their fact partitions.

    ``reload`` defaults to every third batch. Returns fact_trips after the
    refresh, which equals a full rebuild over the current staging.
    """
    lake = _lake(spark, lake)
    result = _full_build(spark, root, lake)
    chosen = reload if reload is not None else list(result)[::3]
    jobs.load_staging(spark, lake, chosen)
    jobs.refresh_gold(spark, lake, trip_sources.read_zones(spark, root), chosen)
    return jobs.read_gold(spark, lake, "fact_trips")


def reconcile_layer_counts(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Row counts per batch across raw, Silver, quarantine, staging and fact, as written."""
    lake = _lake(spark, lake)
    _full_build(spark, root, lake)
    return quality.reconcile_layer_counts(
        trip_sources.read_trips(spark, root),
        jobs.read_silver(spark, lake),
        jobs.read_quarantine(spark, lake),
        jobs.read_staging(spark, lake),
        jobs.read_gold(spark, lake, "fact_trips"),
    )


def quality_suite(spark: SparkSession, root: str, lake: Lake | None = None, fail: bool = True) -> DataFrame:
    """The 30 declared checks over staging and a new Gold, which readers see only after them.

    The result is written to the lake's ``check_results``. After that, a check with
    failures raises :class:`jobs.QualityCheckFailed` and leaves Gold as it was, unless ``fail`` is False.
    """
    lake = _lake(spark, lake)
    jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    jobs.load_staging(spark, lake)
    return jobs.publish_if_sound(spark, lake, jobs.write_gold(spark, lake, trip_sources.read_zones(spark, root)), fail=fail)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The result of :func:`quality_suite`, whether or not checks fail."""
    return quality_suite(spark, root, fail=False)


def publish_checked_gold(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Publish Gold from the trips that pass every data check, and return the fact as readers see it.

    The other trips are published beside it as ``set_aside_trips``, each with the checks it fails. The new Gold is
    checked before readers can see it; if a check fails or the run stops, they keep the earlier one.
    """
    lake = _lake(spark, lake)
    jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    jobs.load_staging(spark, lake)
    built = jobs.write_checked_gold(spark, lake, trip_sources.read_zones(spark, root))
    jobs.publish_if_sound(spark, lake, built, only=["fact_trips", "dim_date", "dim_zone", "dim_payment", "dim_vendor"])
    return jobs.read_gold(spark, lake, "fact_trips")


def _batch_input(spark: SparkSession, root: str, lake: Lake, year: int, month: int) -> DataFrame:
    """The batch's rows from Bronze when the ingest promoted them, else from the landed tables."""
    frames = []
    for layout in (trip_sources.CURRENT_TRIPS, trip_sources.LEGACY_TRIPS):
        leaf = lake_io.batch_leaf(lake.bronze_table(layout), year, month)
        if lake_io.exists(spark, leaf):
            frames.append(trip_sources.conform_trips(spark.read.parquet(leaf)))
    if not frames:
        return trip_sources.read_trips(spark, root)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def monthly_run(
    spark: SparkSession,
    root: str,
    year: int | None = None,
    month: int | None = None,
    lake: Lake | None = None,
    fail_on_checks: bool = True,
) -> DataFrame:
    """Ingest, clean, load, seed, build and test one batch in order; one summary row.

    The batch defaults to the latest batch of the current-layout trips. After a
    failed ingest no later stage runs. A failing check raises once its result is written to the lake's
    ``check_results``, and Gold stays as it was, unless ``fail_on_checks`` is False.
    """
    from triplake.plans import ingestion

    lake = _lake(spark, lake)
    if year is None or month is None:
        latest = trip_sources.read_current_trips(spark, root).agg(
            F.max(F.col("batch_year") * 100 + F.col("batch_month")).alias("b")
        ).first()["b"]
        year, month = divmod(int(latest), 100)
    decision = ingestion.ingest_batches(spark, root, lake=lake, batches=[(year, month)]).first()
    status = decision["status"] if decision is not None else "failed"
    schema = (
        "batch_year int, batch_month int, ingest_status string, input_rows bigint, valid_rows bigint, "
        "quarantined_rows bigint, suspicious_rows bigint, staged_rows bigint, fact_rows bigint, failed_checks bigint"
    )
    if status == "failed":
        return spark.createDataFrame([(year, month, status) + (None,) * 7], schema)
    counts = jobs.clean_batches(_batch_input(spark, root, lake, year, month), lake, [(year, month)]).get((year, month))
    jobs.load_staging(spark, lake, [(year, month)])
    built = jobs.write_gold(spark, lake, trip_sources.read_zones(spark, root), [(year, month)])
    suite = jobs.publish_if_sound(spark, lake, built, [(year, month)], fail_on_checks)
    failed_checks = suite.filter(F.col("failures") > 0).count()
    staged = jobs.read_staging(spark, lake, [(year, month)]).count()
    fact = jobs.read_gold(spark, lake, "fact_trips", [(year, month)]).count()
    row = (
        year,
        month,
        status,
        counts["input_rows"] if counts else 0,
        counts["valid_rows"] if counts else 0,
        counts["quarantined_rows"] if counts else 0,
        counts["suspicious_rows"] if counts else 0,
        staged,
        fact,
        failed_checks,
    )
    return spark.createDataFrame([row], schema)


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Summary of :func:`monthly_run` for the latest batch, whether or not checks fail."""
    return monthly_run(spark, root, fail_on_checks=False)


def zone_seed_from_text(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """The zone seed from its CSV text.

    The text is put into the lake as a file first, since only a file may have
    fields with line breaks.
    """
    files = trip_sources.read_table(spark, root, "zone_seed_files").select("content")
    files.write.mode("overwrite").option("maxRecordsPerFile", 1).text(lake.zone_seed)
    return trip_sources.read_zone_seed_csv(spark, lake.zone_seed)


def load_zone_seed(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Publish the zone dimension from the seed's CSV text and return it as published."""
    lake = _lake(spark, lake)
    jobs.publish_dim_zone(spark, lake, zone_seed_from_text(spark, root, lake))
    return jobs.read_gold(spark, lake, "dim_zone")


# Embedded, in-process database used when no warehouse URL is given: it lives
# inside the job's own JVM and opens no port. Each run gets its own database.
EMBEDDED_WAREHOUSE_URL = "jdbc:derby:memory:triplake_warehouse_{run};create=true"
EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def export_warehouse_jdbc(
    spark: SparkSession,
    root: str,
    url: str | None = None,
    table: str = "STG_TAXI_TRIPS",
    properties: dict[str, str] | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Load staging for every batch and export it batch by batch to a relational table; read it back."""
    from triplake.sources import jdbc

    lake = _lake(spark, lake)
    result = jobs.clean_batches(trip_sources.read_trips(spark, root), lake)
    jobs.load_staging(spark, lake)
    staging = jobs.read_staging(spark, lake)
    if url is None:
        url = EMBEDDED_WAREHOUSE_URL.format(run=uuid.uuid4().hex[:12])
        properties = {"driver": EMBEDDED_DRIVER, **(properties or {})}
    jdbc.export_batches(staging, url, table, list(result), properties)
    back = jdbc.read_table(spark, url, table, properties)
    return back.select(*[back[c].cast(staging.schema[c].dataType).alias(c) for c in staging.columns])
