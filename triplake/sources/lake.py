"""Lake layout and batch-replacing writes.

Layer tables live under one lake root::

    <root>/bronze/<layout>/year=YYYY/month=MM/               landed trips, unchanged
    <root>/cleaned/outcome=valid/year=YYYY/month=MM/         Silver: valid trips
    <root>/cleaned/outcome=quarantined/year=YYYY/month=MM/   quarantine: invalid trips with reasons
    <root>/cleaned/outcome=refiled/year=YYYY/month=MM/       Silver too: trips moved here from other months' quarantine
    <root>/staging/year=YYYY/month=MM/     staged trips (warehouse input)
    <root>/gold/build-<id>/                the Gold tables that one build has written
    <root>/gold/_versions/                 which of these folders are current
    <root>/ledger/                         ingest attempts, append-only

Silver and quarantine are the two outcome folders of one cleaned table, so
one job writes both from a single scan of the input. The batch folder names
are zero-padded. Files keep ``batch_year`` and
``batch_month`` as data columns, so a reader does not depend on partition
inference. A batch is replaced by overwriting its leaf folder: this also
clears the batch when the new rows are empty, which dynamic partition
overwrite would not do. Many batches are replaced in one job with dynamic
partition overwrite, and batches that end up with no rows get an empty leaf
overwrite.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("year", "month")


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def bronze_table(self, layout: str) -> str:
        """Bronze folder of one landed layout (each layout keeps its own schema)."""
        return f"{self.bronze}/{layout}"

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def silver(self) -> str:
        return f"{self.cleaned}/outcome=valid"

    @property
    def quarantine(self) -> str:
        return f"{self.cleaned}/outcome=quarantined"

    @property
    def refiled(self) -> str:
        """Valid trips that were landed under another month, by their own month and the one they came from."""
        return f"{self.cleaned}/outcome=refiled"

    @property
    def refiling_plan(self) -> str:
        """Where a run that has not finished moves the trips in quarantine; empty when it has."""
        return f"{self.root}/refiling_plan"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def zone_seed(self) -> str:
        return f"{self.root}/zone_seed"

    @property
    def file_audit(self) -> str:
        """Verdict and reason of every file that an ingest has looked at."""
        return f"{self.root}/file_audit"

    @property
    def refused_runs(self) -> str:
        """Runs whose attempts the ledger did not take, with the status that it does not know."""
        return f"{self.root}/refused_runs"

    @property
    def landing(self) -> str:
        """Files that arrived as bytes, under their own names."""
        return f"{self.root}/landing"

    @property
    def finished_stages(self) -> str:
        """What a backfill has finished for each batch, with its counts and times."""
        return f"{self.root}/finished_stages"

    @property
    def key_register(self) -> str:
        """All trip keys seen so far."""
        return f"{self.root}/key_register"

    def summary(self, name: str) -> str:
        """A table of summaries per batch, or a report made from them."""
        return f"{self.root}/summaries/{name}"

    @property
    def check_results(self) -> str:
        """Failures per data check of the last run, also of one that was not published."""
        return f"{self.root}/check_results"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def batch_leaf(base: str, year: int, month: int) -> str:
    """Folder of one batch under a partitioned table."""
    return f"{base}/year={int(year):04d}/month={int(month):02d}"


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "year": F.lpad(F.col("batch_year").cast("string"), 4, "0"),
            "month": F.lpad(F.col("batch_month").cast("string"), 2, "0"),
        }
    )


def only_batches(df: DataFrame, batches: Iterable[tuple[int, int]] | None) -> DataFrame:
    """Rows of the given batches (all rows when None)."""
    if batches is None:
        return df
    cond = F.lit(False)
    for y, m in sorted(set(batches)):
        cond = cond | ((F.col("batch_year") == y) & (F.col("batch_month") == m))
    return df.filter(cond)


def replace_batch(df: DataFrame, base: str, year: int, month: int) -> None:
    """Replace one batch's folder with ``df`` (which may be empty)."""
    df.write.mode("overwrite").parquet(batch_leaf(base, year, month))


def replace_batches(
    df: DataFrame,
    base: str,
    empty_batches: Iterable[tuple[int, int]] = (),
    outer: Iterable[str] = (),
    inner: Iterable[str] = (),
    rebalance: bool = True,
) -> None:
    """Replace every batch present in ``df`` in one job; clear ``empty_batches``.

    Uses dynamic partition overwrite, so batches absent from ``df`` are untouched.
    ``empty_batches`` are batches the caller processed that produced no rows; their
    old folders are replaced by empty ones. ``outer`` names partition columns
    above the batch folders (such as the cleaning outcome), ``inner`` names those below. The rows are rebalanced on the batch
    columns first: adaptive execution then writes files of the advisory size,
    splitting a batch that holds a third of all rows over many tasks and merging
    small batches, instead of every task writing a small file into every batch.
    With ``rebalance=False`` the rows are written where they are, which suits
    input read from another batch-partitioned table: each of its splits holds
    one batch already, so every task writes a single file and nothing moves.
    """
    out = _with_partition_columns(df)
    if rebalance:
        out = out.hint("rebalance", *outer, *PARTITION_COLUMNS)
    # Trip keys are random hex digits, which zstd halves and the default codec leaves as they are.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    writer.partitionBy(*outer, *PARTITION_COLUMNS, *inner).parquet(base)
    empty = df.limit(0)
    for y, m in empty_batches:
        replace_batch(empty, base, y, m)


def read_batches(
    spark: SparkSession, base: str, batches: Iterable[tuple[int, int]] | None = None
) -> DataFrame:
    """Read a batch-partitioned table, dropping the folder columns (the data carries the batch).

    With ``batches`` only those batches' folders are read (partition pruning by
    path, so no other batch's files are even listed); batches without a folder
    contribute no rows.
    """
    reader = spark.read.option("basePath", base)
    if batches is None:
        df = reader.parquet(base)
    else:
        present = set(list_batches(spark, base))
        leaves = [batch_leaf(base, y, m) for y, m in sorted(set(batches)) if (y, m) in present]
        df = reader.parquet(*leaves) if leaves else reader.parquet(base).limit(0)
    return df.drop(*[c for c in PARTITION_COLUMNS if c in df.columns])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def list_batches(spark: SparkSession, base: str) -> list[tuple[int, int]]:
    """Batches that have a folder under ``base`` (a file-system listing; no data is read)."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/year=*/month=*")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern)
    out = []
    for st in statuses or []:
        if not st.isDirectory():
            continue
        month = st.getPath().getName().split("=", 1)[1]
        year = st.getPath().getParent().getName().split("=", 1)[1]
        out.append((int(year), int(month)))
    return sorted(out)
