"""Gold in versions: readers see all tables of one version, and a new one only once it is published.

A build writes its tables to a folder of its own, which nobody reads yet. So they can be checked
first. Publishing adds one numbered entry that names the folder of every table, and of every
batch of the fact; from then on readers take that version. A build that fails
or stops changes nothing for them. A build of some batches carries on the folders of the others, so
their files are neither read nor written.

Old versions stay readable until a retention job outside this library removes their folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.sources import lake as lake_io
from triplake.sources.commits import CommitLog
from triplake.sources.lake import Lake

Batch = tuple[int, int]


@dataclass(frozen=True)
class Version:
    """Where the tables of one version lie, as folders below the lake root, with their schemas."""

    tables: dict[str, str] = field(default_factory=dict)
    #: For tables stored by batch, the folder of each batch ("2026-06") that has rows.
    batches: dict[str, dict[str, str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)

    def with_changes(self, newer: Version, replaced: Iterable[Batch] | None) -> Version:
        """This version with the tables of ``newer``; of tables stored by batch only ``replaced`` ones (None for all)."""
        gone = None if replaced is None else {f"{y:04d}-{m:02d}" for y, m in replaced}
        kept = {t: {b: f for b, f in old.items() if gone is not None and b not in gone} if t in newer.batches else old for t, old in self.batches.items()}
        merged = {t: kept.get(t, {}) | newer.batches.get(t, {}) for t in kept | newer.batches}
        return Version(self.tables | newer.tables, merged, self.schemas | newer.schemas)


class Gold:
    """The Gold tables of a lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake = spark, lake
        self.log = CommitLog(spark, lake.gold("_versions"))

    def current(self) -> Version:
        """The version that readers see; an empty one before the first is published."""
        last = self.log.last()
        return Version(**json.loads(last[1])) if last else Version()

    def write(self, tables: dict[str, DataFrame], fact: DataFrame | None = None, parts: dict[str, Sequence[str]] | None = None) -> Version:
        """Write tables to a new folder, ``fact`` with a folder per batch; nobody sees them yet.

        ``parts`` splits the fact in one job: its column ``part`` names the table that a row goes to, and
        ``parts`` gives each table's columns. Without it, all rows are ``fact_trips``.
        """
        build = f"gold/build-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.parquet(f"{self.lake.root}/{build}/{name}")
        schemas, batches = {name: df.schema for name, df in tables.items()}, {}
        if fact is not None:
            parts = parts or {"fact_trips": fact.columns}
            rows = fact if "part" in fact.columns else fact.withColumn("part", F.lit("fact_trips"))
            # Their input is stored by batch, so each split holds one batch already and nothing moves.
            lake_io.replace_batches(rows, f"{self.lake.root}/{build}/fact", outer=("part",), rebalance=False)
            for name, columns in parts.items():
                base = f"{build}/fact/part={name}"
                found = lake_io.list_batches(self.spark, f"{self.lake.root}/{base}")
                batches[name] = {f"{y:04d}-{m:02d}": lake_io.batch_leaf(base, y, m) for y, m in found}
                schemas[name] = fact.select(*columns).schema
        return Version({name: f"{build}/{name}" for name in tables}, batches, {name: json.loads(x.json()) for name, x in schemas.items()})

    def publish(self, built: Version, replaced: Iterable[Batch] | None = None) -> Version:
        """Make a build current, on top of what is current at that moment."""
        replaced = None if replaced is None else list(replaced)
        while True:
            last = self.log.last()
            number, before = (last[0], Version(**json.loads(last[1]))) if last else (0, Version())
            version = before.with_changes(built, replaced)
            if self.log.add(number + 1, json.dumps(vars(version))):
                return version

    def read(self, table: str, batches: Iterable[Batch] | None = None, version: Version | None = None) -> DataFrame:
        """A table of the current version (or of ``version``), with only the given batches' files."""
        version = version or self.current()
        if table not in version.schemas:
            raise ValueError(f"Gold has no table {table!r} yet")
        reader = self.spark.read.schema(T.StructType.fromJson(version.schemas[table]))
        if table in version.tables:
            return reader.parquet(f"{self.lake.root}/{version.tables[table]}")
        wanted = None if batches is None else {f"{y:04d}-{m:02d}" for y, m in batches}
        folders = [f"{self.lake.root}/{f}" for b, f in sorted(version.batches[table].items()) if wanted is None or b in wanted]
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], T.StructType.fromJson(version.schemas[table]))
