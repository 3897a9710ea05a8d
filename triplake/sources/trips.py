"""Reading landed tables and conforming the two trip layouts.

The current layout stores ``passenger_count`` and ``RatecodeID`` as double and
names the airport fee ``Airport_fee``; the older layout stores the two counts
as bigint, names the fee ``airport_fee`` and lacks ``cbd_congestion_fee`` and
``request_source``. ``mergeSchema`` cannot reconcile bigint with double, so
each layout is read with its own schema, cast to the conformed types, and only
then combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.schemas import BATCH_COLUMNS, CONFORMED_TRIP_SCHEMA, ZONE_SEED_SCHEMA

CURRENT_TRIPS = "yellow_trips"
LEGACY_TRIPS = "yellow_trips_legacy"
ZONES = "taxi_zones"


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _find(columns: Iterable[str], name: str) -> str | None:
    cols = list(columns)
    if name in cols:
        return name
    lowered = [c for c in cols if c.lower() == name.lower()]
    return lowered[0] if lowered else None


def conform_trips(df: DataFrame, keep_batch: bool = True, keep: Iterable[str] = ()) -> DataFrame:
    """Project any trip layout onto the conformed columns and types.

    Columns are matched by name (exact case first, then ignoring case, which is
    how ``Airport_fee`` becomes ``airport_fee``). Missing columns become NULL and
    extra columns are dropped, but for those named by ``keep``.
    """
    out = []
    for field in CONFORMED_TRIP_SCHEMA.fields:
        src = _find(df.columns, field.name)
        if src is None:
            c = F.lit(None).cast(field.dataType)
        else:
            c = F.col(f"`{src}`").cast(field.dataType)
        out.append(c.alias(field.name))
    if keep_batch:
        out += [F.col(b).cast("int").alias(b) for b in BATCH_COLUMNS]
    return df.select(*out, *keep)


def read_trips(spark: SparkSession, root: str, tables: Iterable[str] = (CURRENT_TRIPS, LEGACY_TRIPS)) -> DataFrame:
    """All landed trips of the given tables under ``root``, conformed and combined."""
    frames = [conform_trips(read_table(spark, root, t)) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_current_trips(spark: SparkSession, root: str) -> DataFrame:
    """The current-layout trip table as stored, no conforming."""
    return read_table(spark, root, CURRENT_TRIPS)


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone seed with its declared types; text is kept exactly as stored."""
    df = read_table(spark, root, ZONES)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SEED_SCHEMA.fields])


def read_zone_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone seed from a quoted CSV with a header, read with an explicit schema.

    Quoted fields may hold commas, line breaks and backslashes; two quotes stand
    for one. Text is kept as it is, also ``NA``, ``N/A`` and outer spaces; only an
    empty unquoted field becomes NULL.
    """
    reader = spark.read.schema(ZONE_SEED_SCHEMA).option("header", True).option("multiLine", True).option("escape", '"')
    return reader.csv(path)
