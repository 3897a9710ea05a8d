"""Jobs over a landing folder of trip files: trace trips to their files, and backfill months to Gold.

Files are read from their paths. A month's files are audited, copied to Bronze
unchanged and recorded in the ledger; months that the ledger knows as finished are left alone.
A backfill then cleans, stages and builds the months, a number of them at a time, and records each
finished stage with the ingest it belongs to. A run that starts again goes on after the last finished
stage, and a month that is ingested anew goes through all of them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import ingest
from triplake.plans import jobs, lakehouse
from triplake.plans.ingestion import append_attempts, read_ledger
from triplake.session import lake_root
from triplake.sources import lake as lake_io
from triplake.sources import trips as trip_sources
from triplake.sources.footers import read_footers
from triplake.sources.lake import Lake
from triplake.sources.landing import FILE_COLUMN, copy_files, land_files, read_trip_files

Batch = tuple[int, int]
COUNTS = ("input_rows", "valid_rows", "quarantined_rows", "suspicious_rows")
STAGE_SCHEMA = (
    "batch_year int, batch_month int, stage string, attempt_seq bigint, started_at timestamp, finished_at timestamp, "
    + ", ".join(f"{c} bigint" for c in COUNTS)
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _bronze_file(lake: Lake):
    """The path of a promoted file in Bronze, from its name and batch."""
    leaf = F.format_string("/year=%04d/month=%02d/", "batch_year", "batch_month")
    return F.concat(F.lit(lake.bronze_table("trip_files")), leaf, "file_path")


def ingest_paths(spark: SparkSession, lake: Lake, expected: DataFrame, folder: str, finished: Iterable[str] = ("success",)) -> DataFrame:
    """Audit the ``expected`` files (file_path below ``folder``, batch) and promote months whose files all pass.

    Returns the audit of all files that were looked at. Months whose last attempt is among ``finished`` are
    skipped whole. A broken or absent file fails its month, never the run.
    """
    now = _now()
    run = now.strftime("%Y%m%dT%H%M%S%f")
    done = ingest.ledger_latest(read_ledger(spark, lake.ledger)).where(F.col("last_status").isin(list(finished)))
    pending = expected.join(done.select(F.col("year").alias("batch_year"), F.col("month").alias("batch_month")), ["batch_year", "batch_month"], "left_anti")
    named = pending.withColumn("file_path", F.concat(F.lit(f"{folder}/"), "file_path"))
    facts = read_footers(named, pages=True).withColumn("file_path", F.substring("file_path", len(folder) + 2, 1 << 20))
    facts.write.parquet(lake.checkpoint(f"footers-{run}"))
    facts = spark.read.parquet(lake.checkpoint(f"footers-{run}"))
    rows = facts.select("file_path", F.col("num_rows").alias("file_rows"))
    ingest.audit_files(facts).join(rows, "file_path").write.parquet(f"{lake.file_audit}/run={run}")
    audited = spark.read.parquet(f"{lake.file_audit}/run={run}")

    verdict = ingest.batch_audit(audited).select(
        "year", "month", F.col("audit_status").alias("status"), F.col("audit_rows").alias("row_count"), F.col("audit_error").alias("error")
    )
    passed = verdict.where("status = 'success'").select(F.col("year").alias("batch_year"), F.col("month").alias("batch_month"))
    files = audited.join(passed, ["batch_year", "batch_month"])
    copy_files(files.select(F.concat(F.lit(f"{folder}/"), "file_path").alias("source"), _bronze_file(lake).alias("target")))
    append_attempts(spark, lake, verdict, ["year", "month"], now)
    return audited


def _last_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    """The last verdict on every file."""
    audits = spark.read.option("mergeSchema", True).parquet(lake.file_audit)
    last = F.max_by(F.struct("reason", "file_rows"), F.col("run").cast("string"))
    return audits.groupBy("file_path", "batch_year", "batch_month").agg(last.alias("last")).select(
        "file_path", "batch_year", "batch_month", "last.*"
    )


def _ingested(spark: SparkSession, lake: Lake) -> dict[Batch, int]:
    """The months that count as ingested, with the ledger's number of that attempt."""
    rows = ingest.ledger_latest(read_ledger(spark, lake.ledger)).where("is_ingested").collect()
    return {(r["year"], r["month"]): r["last_attempt_seq"] for r in rows}


def clean_files(spark: SparkSession, lake: Lake, files: DataFrame, months: set[Batch]) -> dict:
    """Clean the trips in the Bronze files of some months; every row keeps the name of its file."""
    mine = lake_io.only_batches(files, months)
    listed = mine.select("file_path", _bronze_file(lake).alias("path"), "batch_year", "batch_month").collect()
    trips = trip_sources.conform_trips(read_trip_files(spark, listed), keep=[FILE_COLUMN])
    return jobs.clean_batches(trips, lake, months, keep=[FILE_COLUMN])


def landed(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """The files of the table ``landed_files``, put into the lake's landing folder."""
    files = trip_sources.read_table(spark, root, "landed_files")
    land_files(files, lake.landing)
    return files.select("file_path", "batch_year", "batch_month")


def trace_landed_files(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Ingest a landing folder by its paths and tell for each file why it failed, or how its trips were judged."""
    lake = lake if lake is not None else Lake(lake_root(spark))
    files = landed(spark, root, lake)
    ingest_paths(spark, lake, files, lake.landing)
    months = set(_ingested(spark, lake))
    if months:
        clean_files(spark, lake, files, months)
    found = [(r[FILE_COLUMN], *(r[c] for c in COUNTS)) for r in jobs.written_counts(spark, lake, months, FILE_COLUMN)] if months else []
    counts = spark.createDataFrame(found, ", ".join(["file_path string", *(f"{c} bigint" for c in COUNTS)]))
    promoted = F.coalesce(F.struct("batch_year", "batch_month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months]), F.lit(False)) if months else F.lit(False)
    judged = [F.when(F.col("promoted"), F.coalesce(c, F.lit(0))).alias(c) for c in COUNTS[1:]]
    return _last_audit(spark, lake).withColumn("promoted", promoted).join(counts, "file_path", "left").select(
        "file_path", "batch_year", "batch_month", F.col("reason").alias("failure"), "promoted", "file_rows", *judged
    )


def redeliver(spark: SparkSession, lake: Lake, files: DataFrame) -> set[Batch]:
    """Replace months by their files in the landing folder, also those ingested before; returns the months that passed.

    Bronze, Silver, quarantine and staging of other months stay as they are.
    """
    verdicts = ingest.batch_audit(ingest_paths(spark, lake, files, lake.landing, finished=()))
    months = {(r["year"], r["month"]) for r in verdicts.where("audit_status = 'success'").collect()}
    if months:
        clean_files(spark, lake, files, months)
        jobs.load_staging(spark, lake, months)
    return months


class Stages:
    """The finished stages of a backfill, kept in the lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.path = spark, lake.finished_stages

    def read(self) -> DataFrame:
        if not lake_io.exists(self.spark, self.path):
            return self.spark.createDataFrame([], STAGE_SCHEMA)
        return self.spark.read.schema(STAGE_SCHEMA).parquet(self.path)

    def pending(self, stage: str, ingested: dict[Batch, int]) -> list[Batch]:
        """The months that have not finished a stage since they were last ingested, in order."""
        done = {(r["batch_year"], r["batch_month"], r["attempt_seq"]) for r in self.read().where(F.col("stage") == stage).collect()}
        return sorted(b for b, seq in ingested.items() if (*b, seq) not in done)

    def record(self, stage: str, ingested: dict[Batch, int], months: Iterable[Batch], started: dt.datetime, counts: dict | None = None) -> None:
        end = _now()
        rows = [(*b, stage, ingested[b], started, end, *((counts[b][c] if b in counts else 0) if counts is not None else None for c in COUNTS)) for b in months]
        self.spark.createDataFrame(rows, STAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def backfill_months(
    spark: SparkSession, root: str, lake: Lake | None = None, months_at_once: int = 12, fail_on_checks: bool = True
) -> DataFrame:
    """Bring every landed month from its files to Gold, and return one row per month with its counts.

    A run that was stopped goes on where it was when it is started again on the same lake. The data checks come
    last: if one fails, the run ends in an error and readers keep the Gold they have, unless ``fail_on_checks`` is False.
    """
    lake = lake if lake is not None else Lake(lake_root(spark))
    files, stages = landed(spark, root, lake), Stages(spark, lake)
    ingest_paths(spark, lake, files, lake.landing)
    ingested = _ingested(spark, lake)

    # A month is staged right after it is cleaned, so that little is lost when a run stops.
    waiting = stages.pending("staged", ingested)
    for k in range(0, len(waiting), months_at_once):
        months = waiting[k : k + months_at_once]
        started, uncleaned = _now(), sorted(set(months) & set(stages.pending("cleaned", ingested)))
        if uncleaned:
            stages.record("cleaned", ingested, uncleaned, started, clean_files(spark, lake, files, set(uncleaned)))
        started = _now()
        jobs.load_staging(spark, lake, months)
        stages.record("staged", ingested, months, started)

    unbuilt = stages.pending("built", ingested)
    if unbuilt:
        started, zones = _now(), lakehouse.zone_seed_from_text(spark, root, lake)
        jobs.publish_if_sound(spark, lake, jobs.write_gold(spark, lake, zones, unbuilt), unbuilt, fail_on_checks)
        stages.record("built", ingested, unbuilt, started)
    return _summary(spark, lake, files, stages, ingested)


def _summary(spark: SparkSession, lake: Lake, files: DataFrame, stages: Stages, ingested: dict[Batch, int]) -> DataFrame:
    key = ["batch_year", "batch_month"]
    seqs = spark.createDataFrame([(*b, seq) for b, seq in ingested.items()], "batch_year int, batch_month int, attempt_seq bigint")
    cleaned = stages.read().where("stage = 'cleaned'").join(seqs, [*key, "attempt_seq"]).select(*key, *COUNTS)
    rows = files.groupBy(*key).agg(F.count("*").alias("files")).join(cleaned, key, "left")
    layers = {"staged_rows": jobs.read_staging, "fact_rows": lambda *at: jobs.read_gold(at[0], at[1], "fact_trips")}
    for name, read in layers.items():
        counted = read(spark, lake).groupBy(*key).agg(F.count("*").alias(name)) if ingested else seqs.select(*key, F.lit(0).alias(name))
        rows = rows.join(counted, key, "left")
    passed = F.col("input_rows").isNotNull()
    layered = [F.when(passed, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in layers]
    return rows.select(*key, F.when(passed, "success").otherwise("failed").alias("ingest_status"), "files", *COUNTS, *layered)


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """The result of :func:`backfill_months`, whether or not checks fail."""
    return backfill_months(spark, root, fail_on_checks=False)
