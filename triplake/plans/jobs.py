"""Write jobs: Silver and quarantine, staging, Gold, incremental refresh.

Each job replaces whole batches (``year=YYYY/month=MM`` folders), so a rerun
leaves one copy and other batches untouched. Counts come from a few columns of what was
written, never from metrics of the running job, so a batch is only ever cleared when its
rows are known to be gone. Jobs that read what they wrote read it back from the lake,
which also cuts the lineage a lost executor would otherwise recompute. Gold is built
beside the version that readers see and replaces it in one step (:mod:`triplake.sources.gold`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplake.operators import checks, cleaning, models
from triplake.schemas import BATCH_COLUMNS, quarantine_columns, silver_columns
from triplake.sources import lake as lake_io
from triplake.sources.gold import Gold, Version
from triplake.sources.lake import Lake, only_batches

Batch = tuple[int, int]
#: So many keys take about 100 MB of an executor's memory.
FEW_KEYS = 1_000_000


def clean_batches(
    trips: DataFrame,
    lake: Lake,
    batches: Iterable[Batch] | None = None,
    run_at: dt.datetime | None = None,
    keep: Iterable[str] = (),
) -> dict[Batch, Row]:
    """Clean the given batches (all present when None) of conformed trips into Silver and quarantine.

    Every processed batch's Silver and quarantine folders are replaced, also
    when the batch yields no rows on one side. Returns the counts of
    :func:`~triplake.operators.cleaning.cleaning_metrics` for each batch that has rows, in batch order.
    ``keep`` names further columns of ``trips`` to store with every row, such as the file it came from.
    """
    # The landed columns alone are brought together by batch; what is derived from them never moves.
    classified = cleaning.classify(only_batches(trips, batches).hint("rebalance", *BATCH_COLUMNS))
    invalid = F.col(cleaning.INVALID_FLAG)
    stamp = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    run = uuid.uuid4().hex
    both = classified.select(
        *[c for c in [*silver_columns(), *keep] if c != "is_suspicious"],
        F.when(~invalid, F.col("is_suspicious")).alias("is_suspicious"),
        F.when(invalid, F.col("rejection_reason")).alias("rejection_reason"),
        F.when(invalid, stamp).alias("pipeline_timestamp"),
        F.lit(run).alias("cleaning_run"),
        F.when(invalid, F.lit("quarantined")).otherwise(F.lit("valid")).alias("outcome"),
    )
    # One job writes both outcomes: a single scan of the input, one commit.
    lake_io.replace_batches(both, lake.cleaned, outer=("outcome",), rebalance=False)

    # Folders that this run had no rows for still hold those of an earlier run, which the run's name tells apart.
    wanted = None if batches is None else set(batches)
    found = {(r["cleaning_run"] == run, r["batch_year"], r["batch_month"]): r for r in written_counts(trips.sparkSession, lake, wanted, "cleaning_run")}
    counts = {(y, m): r for (mine, y, m), r in sorted(found.items(), key=lambda x: x[0]) if mine}
    emptied = set(counts) | (wanted or set())
    old = [(y, m, r) for (mine, y, m), r in found.items() if not mine and (y, m) in emptied]
    for count, empty, folder in (
        ("valid_rows", cleaning.valid_rows(classified), lake.silver),
        ("quarantined_rows", cleaning.quarantine_rows(classified, run_at), lake.quarantine),
    ):
        stale = {(y, m) for y, m, r in old if r[count]}
        if wanted:  # so that a requested batch without rows has a folder all the same
            stale |= {b for b in wanted if b not in counts or not counts[b][count]}
        for y, m in sorted(stale):
            lake_io.replace_batch(empty.limit(0), folder, y, m)
    return counts


def written_counts(spark: SparkSession, lake: Lake, batches: set[Batch] | None, by: str) -> list[Row]:
    """Cleaning counts per batch and value of ``by`` (text) of the rows in Silver and quarantine, from a few of their columns."""
    columns = f"batch_year int, batch_month int, tpep_pickup_datetime timestamp_ntz, payment_type bigint, is_suspicious boolean, {by} string"
    frames = []
    for folder, invalid in ((lake.silver, False), (lake.quarantine, True)):
        leaves = [lake_io.batch_leaf(folder, *b) for b in lake_io.list_batches(spark, folder) if batches is None or b in batches]
        if leaves:
            frames.append(spark.read.schema(columns).parquet(*leaves).withColumn(cleaning.INVALID_FLAG, F.lit(invalid)))
    return cleaning.cleaning_metrics(reduce(DataFrame.union, frames), by).collect() if frames else []


def read_silver(spark: SparkSession, lake: Lake, batches: Iterable[Batch] | None = None) -> DataFrame:
    """The valid trips, with those that were moved to their month from another month's quarantine."""
    batches = None if batches is None else set(batches)
    parts = [p for p in (lake.silver, lake.refiled) if p == lake.silver or lake_io.exists(spark, p)]
    return reduce(DataFrame.union, [lake_io.read_batches(spark, p, batches).select(*silver_columns()) for p in parts])


def read_quarantine(spark: SparkSession, lake: Lake, batches: Iterable[Batch] | None = None) -> DataFrame:
    return lake_io.read_batches(spark, lake.quarantine, batches).select(*quarantine_columns())


def read_staging(spark: SparkSession, lake: Lake, batches: Iterable[Batch] | None = None) -> DataFrame:
    return lake_io.read_batches(spark, lake.staging, batches).select(*silver_columns())


def load_staging(spark: SparkSession, lake: Lake, batches: Iterable[Batch] | None = None) -> DataFrame:
    """Replace the staging rows of the given batches (every Silver batch when None) from Silver.

    Creates the staging table when absent. A batch with no Silver rows is
    cleared. Returns the rows now staged per loaded batch.
    """
    wanted = set(batches) if batches is not None else {b for p in (lake.silver, lake.refiled) for b in lake_io.list_batches(spark, p)}
    silver = read_silver(spark, lake, wanted)
    rows = {(r["batch_year"], r["batch_month"]): r["count"] for r in silver.groupBy(*BATCH_COLUMNS).count().collect()}
    staged = models.staging_rows(silver)
    # Silver is batch-partitioned, so each split holds one batch: no reshuffle.
    lake_io.replace_batches(staged, lake.staging, empty_batches=sorted(wanted - set(rows)), rebalance=False)
    loaded = [(*b, rows.get(b, 0)) for b in sorted(wanted)]
    return spark.createDataFrame(loaded, "batch_year int, batch_month int, rows_loaded bigint")


def publish_dim_zone(spark: SparkSession, lake: Lake, zone_seed: DataFrame) -> None:
    """Publish the zone dimension from the seed (read with its explicit schema)."""
    publish_tables(spark, lake, {"dim_zone": models.dim_zone(models.stg_zones(zone_seed))})


def publish_tables(spark: SparkSession, lake: Lake, tables: dict[str, DataFrame]) -> None:
    """Replace single Gold tables; the others stay as they are."""
    gold = Gold(spark, lake)
    gold.publish(gold.write(tables), replaced=())


def dimensions(spark: SparkSession, staging: DataFrame, zone_seed: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions; the days span all of ``staging``."""
    return {
        "dim_date": models.dim_date(models.date_spine(staging)),
        "dim_zone": models.dim_zone(models.stg_zones(zone_seed)),
        "dim_payment": models.dim_payment(spark),
        "dim_vendor": models.dim_vendor(spark),
    }


def write_gold(spark: SparkSession, lake: Lake, zone_seed: DataFrame, batches: Iterable[Batch] | None = None) -> Version:
    """Build fact_trips (only the given batches' when given) and all dimensions, unseen by readers until published."""
    staging = read_staging(spark, lake)
    fact = models.fact_trips(models.stg_trips(staging if batches is None else read_staging(spark, lake, batches)))
    return Gold(spark, lake).write(dimensions(spark, staging, zone_seed), fact)


def build_gold(spark: SparkSession, lake: Lake, zone_seed: DataFrame, batches: Iterable[Batch] | None = None) -> None:
    """Publish fact_trips (only the given batches' partitions are rewritten when given) and all dimensions together.

    ``stg_trips`` and ``int_trip_enriched`` stay views over staging.
    """
    batches = None if batches is None else list(batches)
    Gold(spark, lake).publish(write_gold(spark, lake, zone_seed, batches), batches)
    publish_views(spark, lake)


def write_checked_gold(spark: SparkSession, lake: Lake, zone_seed: DataFrame) -> Version:
    """Build Gold from the staged trips that pass every check on the fact; the others become ``set_aside_trips``.

    Each of these carries the names of all checks that it fails. Trips that share a key are all set aside.
    """
    staging, gold = read_staging(spark, lake), Gold(spark, lake)
    # The dimensions are stored first, so that the trips are judged by the very rows that are published.
    dims = gold.write(dimensions(spark, staging, zone_seed))
    relations = {table: gold.read(table, version=dims) for table in dims.tables}
    fact = models.fact_trips(models.stg_trips(staging))

    def stored(shared: DataFrame) -> DataFrame:
        """Shared keys, counted before the trips meet them: if they are few, they go to the trips and no trip moves."""
        path = lake.checkpoint(f"shared-keys-{uuid.uuid4().hex}")
        shared.write.parquet(path)
        shared = spark.read.parquet(path)
        return F.broadcast(shared) if shared.count() <= FEW_KEYS else shared

    judged = checks.with_failed_checks(fact, relations, [c for c in checks.declared_checks() if c.relation == "fact_trips"], stored)
    part = F.when(F.size("failed_checks") == 0, "fact_trips").otherwise("set_aside_trips")
    columns = {"fact_trips": models.FACT_COLUMNS, "set_aside_trips": [*models.FACT_COLUMNS, "failed_checks"]}
    return dims.with_changes(gold.write({}, judged.withColumn("part", part), columns), None)


def publish_views(spark: SparkSession, lake: Lake) -> None:
    """Register the published tables and the staging and enriched models as session views.

    ``stg_trips`` and ``int_trip_enriched`` are views, not tables: a query over
    them reads staging and computes the key and zone attributes it needs.
    """
    staging = read_staging(spark, lake)
    stg = models.stg_trips(staging)
    zones = read_gold(spark, lake, "dim_zone")
    staging.createOrReplaceTempView("stg_taxi_trips")
    stg.createOrReplaceTempView("stg_trips")
    zones.createOrReplaceTempView("stg_zones")
    models.int_trip_enriched(stg, zones).createOrReplaceTempView("int_trip_enriched")
    for table in ("fact_trips", "dim_date", "dim_zone", "dim_payment", "dim_vendor"):
        read_gold(spark, lake, table).createOrReplaceTempView(table)


def read_gold(
    spark: SparkSession, lake: Lake, table: str, batches: Iterable[Batch] | None = None, version: Version | None = None
) -> DataFrame:
    """A Gold table as readers see it, or as it is in a ``version`` that is not published."""
    return Gold(spark, lake).read(table, batches, version)


def refresh_gold(spark: SparkSession, lake: Lake, zone_seed: DataFrame, reloaded: Iterable[Batch]) -> None:
    """After reloading ``reloaded`` batches into staging, rewrite only their fact partitions.

    dim_date is rebuilt from all of staging, so it matches a full rebuild.
    """
    build_gold(spark, lake, zone_seed, batches=list(reloaded))


def gold_relations(spark: SparkSession, lake: Lake, version: Version | None = None) -> dict[str, DataFrame]:
    """The relations the declared checks run over: staging, and a version of Gold (the published one by default).

    The fact holds every staged trip with its key, so the staged trips' columns are read from
    there: the key is not computed again, and both uniqueness checks share one grouping.
    """
    gold = Gold(spark, lake)
    version = version or gold.current()
    fact = gold.read("fact_trips", version=version)
    return {
        "stg_taxi_trips": read_staging(spark, lake),
        "stg_trips": fact.withColumnRenamed("payment_type_id", "payment_type"),
        "stg_zones": gold.read("dim_zone", version=version),
        "fact_trips": fact,
        **{table: gold.read(table, version=version) for table in ("dim_date", "dim_zone", "dim_payment", "dim_vendor")},
    }


def run_quality_suite(relations: dict[str, DataFrame]) -> DataFrame:
    """The failure counts of the declared checks on ``relations``, one row per check."""
    return checks.run_checks(relations, [c for c in checks.declared_checks() if c.relation in relations])


class QualityCheckFailed(RuntimeError):
    """Raised when any declared check has failures."""


def assert_suite_passes(suite: DataFrame) -> None:
    """Fail the run when any check has failures (the suite result is one row per check)."""
    failing = suite.filter(F.col("failures") > 0).collect()
    if failing:
        names = ", ".join(f"{r['test']}({r['relation']}.{r['column_name']})={r['failures']}" for r in failing)
        raise QualityCheckFailed(f"{len(failing)} data checks failed: {names}")


def publish_if_sound(
    spark: SparkSession,
    lake: Lake,
    built: Version,
    replaced: Iterable[Batch] | None = None,
    fail: bool = True,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Check a built Gold as it would be published, record the result, and publish it.

    With ``fail``, any failing check raises instead, and readers keep the version they have.
    ``only`` names the relations to check, by default all.
    """
    gold = Gold(spark, lake)
    replaced = None if replaced is None else list(replaced)
    candidate = gold.current().with_changes(built, replaced)
    relations = {name: df for name, df in gold_relations(spark, lake, candidate).items() if only is None or name in only}
    lake_io.replace_table(run_quality_suite(relations), lake.check_results)
    suite = spark.read.parquet(lake.check_results)
    if fail:
        assert_suite_passes(suite)
    gold.publish(built, replaced)
    publish_views(spark, lake)
    return suite
