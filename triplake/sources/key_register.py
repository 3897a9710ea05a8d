"""A register of all keys seen so far, stored in buckets.

Each key is stored once, with the first batch that brought it. The register is a bucketed
table: the keys of a new batch are dealt to the same buckets and meet the stored ones there, so the
register itself is never moved, however long it gets. The number of buckets is set when the register
begins (by default the session's shuffle partitions) and kept with it.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.sources.commits import CommitLog


class KeyRegister:
    """The register under ``path``. Batches are numbers that grow with time, such as 202606."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        settings = CommitLog(spark, f"{path}/_buckets")
        if not settings.numbers():
            settings.add(0, str(buckets or spark.conf.get("spark.sql.shuffle.partitions")))
        self.buckets = int(settings.read(0))
        # The session's catalog only holds how the files are laid out, under a name made from their place.
        self.table = f"key_register_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (key BINARY, first_batch INT) USING parquet "
            f"CLUSTERED BY (key) INTO {self.buckets} BUCKETS LOCATION '{path}/keys'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def _met(self, keys: DataFrame) -> DataFrame:
        """Each key of a batch with its number of rows and the batch that first brought it, if any has."""
        own = keys.repartition(self.buckets, "key").groupBy("key").agg(F.count("*").alias("rows"))
        # The batch's keys are hashed and the stored ones pass by them, so the register is never sorted.
        return own.hint("shuffle_hash").join(self.read(), "key", "left")

    def add(self, keys: DataFrame, batch: int) -> dict[str, int]:
        """Register a batch's keys (column ``key``, repeats allowed) and count how they meet earlier ones.

        Adding a batch again adds nothing, and its own keys do not count as known.
        """
        met = self._met(keys).persist(StorageLevel.DISK_ONLY)  # read twice: to count, and to store the new keys
        try:
            counts = met.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("trips"),
                F.count("*").alias("distinct_keys"),
                F.count_if(F.col("rows") > 1).alias("repeated_keys"),
                F.count_if(F.col("first_batch") < batch).alias("known_keys"),
            ).first()
            new = met.where("first_batch IS NULL").select("key", F.lit(batch).alias("first_batch"))
            new.write.insertInto(self.table)
        finally:
            met.unpersist()
        self.spark.catalog.refreshTable(self.table)
        return counts.asDict()
