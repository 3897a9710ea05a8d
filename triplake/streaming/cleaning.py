"""Cleaning and running counts over a stream of landed trip files.

Trip files are read with the file stream source, so progress (which files
were read in which micro-batch) lives in the query's checkpoint. Every
micro-batch writes valid and quarantined rows in one job, under
``outcome=.../year=YYYY/month=MM/epoch=<id>`` folders with dynamic partition
overwrite: if a micro-batch is replayed after a failure it replaces exactly
what its first attempt wrote, so a restart neither loses nor repeats rows.

Rows are judged against their own batch's window, carried in the data; the
arrival time plays no part, so nothing is dropped as late and no watermark
is needed for cleaning. The running aggregates keep their groups in the
state store (update mode) and write the changed groups of each micro-batch;
the current value of a group is the one from its latest micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.calendar import hour_start
from triplake.operators import cleaning
from triplake.schemas import BATCH_COLUMNS, RAW_TRIP_SCHEMA, quarantine_columns, silver_columns
from triplake.sources.lake import Lake, exists
from triplake.sources.trips import conform_trips

EPOCH = "epoch"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    cleaned: str
    metrics: str
    demand: str
    checkpoint_root: str

    @classmethod
    def under(cls, lake: Lake) -> StreamPaths:
        return cls(
            cleaned=f"{lake.root}/stream/cleaned",
            metrics=f"{lake.root}/stream/cleaning_metrics",
            demand=f"{lake.root}/stream/hourly_zone_demand",
            checkpoint_root=f"{lake.root}/_checkpoints/stream",
        )


def trip_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    schema: T.StructType = RAW_TRIP_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed trip files under ``path`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _clean_micro_batch(paths: StreamPaths):
    def process(batch: DataFrame, epoch_id: int) -> None:
        classified = cleaning.classify(conform_trips(batch))
        invalid = F.col(cleaning.INVALID_FLAG)
        both = classified.select(
            *[c for c in silver_columns() if c != "is_suspicious"],
            F.when(~invalid, F.col("is_suspicious")).alias("is_suspicious"),
            F.when(invalid, F.col("rejection_reason")).alias("rejection_reason"),
            F.when(invalid, F.current_timestamp()).alias("pipeline_timestamp"),
            F.when(invalid, F.lit("quarantined")).otherwise(F.lit("valid")).alias("outcome"),
            F.lpad(F.col("batch_year").cast("string"), 4, "0").alias("year"),
            F.lpad(F.col("batch_month").cast("string"), 2, "0").alias("month"),
            F.lit(int(epoch_id)).alias(EPOCH),
        )
        # Both outcomes in one write; a replayed epoch replaces exactly its own folders.
        # Rebalancing on the folders keeps each micro-batch to a few files per batch.
        (
            both.hint("rebalance", "outcome", "year", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("outcome", "year", "month", EPOCH)
            .parquet(paths.cleaned)
        )

    return process


def start_clean_stream(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Clean a trip stream into Silver and quarantine, appending per micro-batch, exactly once."""
    writer = stream.writeStream.foreachBatch(_clean_micro_batch(paths)).option(
        "checkpointLocation", f"{paths.checkpoint_root}/clean"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _upsert_epoch(base: str):
    def process(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn(EPOCH, F.lit(int(epoch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(base)
        )

    return process


def start_metrics_stream(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running per-batch input, valid, quarantined and suspicious counts (update mode)."""
    classified = cleaning.classify(conform_trips(stream))
    counts = classified.groupBy(*BATCH_COLUMNS).agg(
        *[v.alias(k) for k, v in cleaning.observed_counts().items()]
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_upsert_epoch(paths.metrics))
        .option("checkpointLocation", f"{paths.checkpoint_root}/metrics")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_demand_stream(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running trips and revenue per wall-clock pickup hour and pickup zone over valid rows.

    No watermark: a row is never dropped as late, so the state keeps every
    (hour, zone) group it has seen; its size is bounded by hours times zones.
    """
    valid = cleaning.valid_rows(cleaning.classify(conform_trips(stream)))
    demand = valid.groupBy(
        hour_start("tpep_pickup_datetime").alias("window_start"), F.col("PULocationID").alias("pickup_zone_id")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    writer = (
        demand.writeStream.outputMode("update")
        .foreachBatch(_upsert_epoch(paths.demand))
        .option("checkpointLocation", f"{paths.checkpoint_root}/demand")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_appended(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Rows appended under ``base`` by the clean stream, without the folder columns."""
    return spark.read.option("basePath", base).parquet(base).select(*columns)


def read_current(spark: SparkSession, base: str, keys: list[str]) -> DataFrame:
    """The current value of each group: its row from the latest micro-batch that changed it."""
    df = spark.read.parquet(base)
    rest = [c for c in df.columns if c not in (*keys, EPOCH)]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), EPOCH).alias("latest"))
    return latest.select(*keys, "latest.*")


def _no_rows(spark: SparkSession) -> DataFrame:
    return cleaning.classify(conform_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA)))


def read_stream_silver(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Valid rows the clean stream has written (none yet reads as empty)."""
    base = f"{paths.cleaned}/outcome=valid"
    if not exists(spark, base):
        return cleaning.valid_rows(_no_rows(spark))
    return read_appended(spark, base, silver_columns())


def read_stream_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Quarantined rows the clean stream has written (none yet reads as empty)."""
    base = f"{paths.cleaned}/outcome=quarantined"
    if not exists(spark, base):
        return cleaning.quarantine_rows(_no_rows(spark))
    return read_appended(spark, base, quarantine_columns())
