"""The ingestion ledger: a table of attempts that many runs append to at the same time.

A run writes its attempts to a folder of its own, numbered from 1. Then it takes the next
free range of ``attempt_seq`` with one numbered entry, which also makes the attempts
visible: readers see all of a run or none of it. A run that another one forestalls takes the range
after it. Rows already in the ledger never change.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.schemas import LEDGER_SCHEMA
from triplake.sources.commits import CommitLog

#: Columns of a run's own files: the ledger's, the place within the run, and what the run wants to keep with it.
RUN_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
RUN_COLUMNS += ", position bigint, run_id bigint, decision_id bigint"
COMMIT_COLUMNS = "run string, first bigint, last bigint"


class Ledger:
    """The ledger under ``path``; without any entry it reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.commits = CommitLog(spark, f"{path}/commits")

    @property
    def runs(self) -> str:
        return f"{self.path}/runs"

    def start(self, attempts: DataFrame | None = None) -> None:
        """Begin the ledger with earlier attempts, which keep their numbers; does nothing if it has begun."""
        if self.commits.numbers():
            return
        run, last = None, 0
        if attempts is not None:
            run = f"start-{uuid.uuid4().hex}"
            kept = attempts.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
            kept.write.parquet(f"{self.runs}/run={run}")
            last = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.runs}/run={run}").agg(F.max("attempt_seq")).first()[0] or 0
        self.commits.add(0, json.dumps({"run": run, "first": None, "last": last}))

    def commit(self, run: str, rows: int) -> int:
        """Give the ``rows`` attempts written for ``run`` the next free numbers and show them; returns the first."""
        self.start()
        taken = self.commits.last()[1]
        while rows:
            first = json.loads(taken)["last"] + 1
            if self.commits.add(first, json.dumps({"run": run, "first": first, "last": first + rows - 1})):
                return first
            taken = self.commits.read(first)  # another writer's, which says where the next range begins
        return 0

    def appended(self) -> DataFrame:
        """All visible attempts, with the columns that their runs kept with them."""
        if not self.commits.numbers():
            return self.spark.createDataFrame([], f"run string, {RUN_COLUMNS}")
        commits = self.spark.read.schema(COMMIT_COLUMNS).json(f"{self.path}/commits").where("run is not null")
        if commits.isEmpty():
            return self.spark.createDataFrame([], f"run string, {RUN_COLUMNS}")
        attempts = self.spark.read.schema(f"{RUN_COLUMNS}, run string").parquet(self.runs)
        number = F.coalesce(F.col("first") + F.col("position") - 1, F.col("attempt_seq"))
        return attempts.join(commits.drop("last"), "run").withColumn("attempt_seq", number).drop("first", "position")

    def read(self) -> DataFrame:
        return self.appended().select(*LEDGER_SCHEMA.fieldNames())
