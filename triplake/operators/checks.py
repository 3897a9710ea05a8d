"""Declarative data-quality checks.

A check returns its offending rows and passes when there are none. The
suite counts failures of many checks in a few passes: the ``not_null`` and
``relationships`` checks of one relation share a single scan, and each ``unique``
check is one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.schemas import FLEX_FARE_CODE, FLEX_FARE_NULL_COLUMNS


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str, hex_key: bool = False) -> DataFrame:
    """(unique_field, n_records) for every non-NULL value held by more than one row.

    With ``hex_key`` the column holds lower-case hex digests (the MD5 trip key):
    it is grouped as binary, which halves the bytes every row sends through the
    shuffle, and turned back into hex only for the failing values.
    """
    key = F.unhex(column) if hex_key else F.col(column)
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(key.alias("_k"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )
    value = F.lower(F.hex("_k")) if hex_key else F.col("_k")
    return counts.select(value.alias("unique_field"), "n_records")


def accepted_values_failures(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """(value_field, n_records) for every distinct non-NULL value outside ``values``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def relationship_failures(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti-join on the parent keys)."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


@dataclass(frozen=True)
class Check:
    """One declared check: ``test`` is not_null, unique, accepted_values or relationships."""

    test: str
    relation: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None


def not_null_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (row, column) where a checked column is NULL, in one pass over ``df``."""
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return (
        df.select(nulls.alias("_nulls"), *keep)
        .filter(F.size("_nulls") > 0)
        .select(F.explode("_nulls").alias("column_name"), *keep)
    )


def _row_check_counts(
    rel: str, df: DataFrame, cs: Sequence[Check], relations: dict[str, DataFrame]
) -> DataFrame:
    """not_null and relationships failure counts of one relation, from a single scan.

    Each parent's distinct keys carry a marker column and are joined
    to the needed key columns; an orphan is a non-NULL key whose
    marker stayed NULL. Distinct parent keys mean no child row is multiplied.
    """
    scan = df.select(*sorted({c.column for c in cs}))
    aggs = []
    for i, c in enumerate(cs):
        key = F.col(c.column)
        if c.test == "not_null":
            aggs.append(F.count_if(key.isNull()).alias(f"_f{i}"))
        else:
            parent = relations[c.parent].select(
                F.col(c.parent_column).alias(f"_p{i}"), F.lit(True).alias(f"_m{i}")
            ).distinct()
            scan = scan.join(parent, scan[c.column] == parent[f"_p{i}"], "left")
            aggs.append(F.count_if(key.isNotNull() & F.col(f"_m{i}").isNull()).alias(f"_f{i}"))
    counts = scan.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c.test).alias("test"),
            F.lit(rel).alias("relation"),
            F.lit(c.column).alias("column_name"),
            F.col(f"_f{i}").cast("long").alias("failures"),
        )
        for i, c in enumerate(cs)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def run_checks(
    relations: dict[str, DataFrame],
    checks: Sequence[Check],
    hex_keys: Sequence[str] = ("trip_id",),
) -> DataFrame:
    """Failures per check as (test, relation, column_name, failures, status), in declaration order.

    ``not_null`` and ``relationships`` checks of one relation are fused into a
    single scan; each ``unique`` check is one aggregation (hex keys such as the
    MD5 trip key are shuffled as 16-byte binaries); ``accepted_values`` is one
    aggregation over the checked column. The result is one row per check.
    """
    order = {(c.test, c.relation, c.column): i for i, c in enumerate(checks)}
    parts: list[DataFrame] = []
    row_checks: dict[str, list[Check]] = {}
    for c in checks:
        if c.test in ("not_null", "relationships"):
            row_checks.setdefault(c.relation, []).append(c)
    for rel, cs in row_checks.items():
        parts.append(_row_check_counts(rel, relations[rel], cs, relations))
    for c in checks:
        if c.test in ("not_null", "relationships"):
            continue
        df = relations[c.relation]
        if c.test == "unique":
            failures = unique_failures(df, c.column, hex_key=c.column in hex_keys)
        elif c.test == "accepted_values":
            failures = accepted_values_failures(df, c.column, c.values)
        else:
            raise ValueError(f"unknown test {c.test!r}")
        parts.append(
            failures.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(c.test).alias("test"),
                F.lit(c.relation).alias("relation"),
                F.lit(c.column).alias("column_name"),
                "failures",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.create_map(*[x for k, i in order.items() for x in (F.lit("|".join(k)), F.lit(i))])
    return (
        out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
        .withColumn("_order", rank[F.concat_ws("|", "test", "relation", "column_name")])
        .orderBy("_order")
        .drop("_order")
    )


def declared_checks() -> list[Check]:
    """The 30 checks declared on staging, models and dimensions."""
    nn = [
        ("stg_taxi_trips", "batch_year"),
        ("stg_taxi_trips", "batch_month"),
        ("stg_trips", "trip_id"),
        ("stg_trips", "vendor_id"),
        ("stg_trips", "pickup_datetime"),
        ("stg_trips", "dropoff_datetime"),
        ("stg_zones", "location_id"),
        ("fact_trips", "trip_id"),
        ("fact_trips", "vendor_id"),
        ("fact_trips", "pickup_date_key"),
        ("fact_trips", "pickup_zone_id"),
        ("fact_trips", "dropoff_zone_id"),
        ("fact_trips", "payment_type_id"),
        ("dim_date", "date_key"),
        ("dim_zone", "location_id"),
        ("dim_payment", "payment_type_id"),
        ("dim_vendor", "vendor_id"),
    ]
    un = [
        ("stg_trips", "trip_id"),
        ("stg_zones", "location_id"),
        ("fact_trips", "trip_id"),
        ("dim_date", "date_key"),
        ("dim_zone", "location_id"),
        ("dim_payment", "payment_type_id"),
        ("dim_vendor", "vendor_id"),
    ]
    rel = list(FACT_RELATIONSHIPS)
    return (
        [Check("not_null", r, c) for r, c in nn]
        + [Check("unique", r, c) for r, c in un]
        + [Check("accepted_values", "stg_trips", "payment_type", tuple(range(7)))]
        + [Check("relationships", "fact_trips", c, parent=p, parent_column=pc) for c, p, pc in rel]
    )


FACT_RELATIONSHIPS: tuple[tuple[str, str, str], ...] = (
    ("vendor_id", "dim_vendor", "vendor_id"),
    ("pickup_date_key", "dim_date", "date_key"),
    ("pickup_zone_id", "dim_zone", "location_id"),
    ("dropoff_zone_id", "dim_zone", "location_id"),
    ("payment_type_id", "dim_payment", "payment_type_id"),
)


def fact_relationship_rows(
    fact: DataFrame, dims: dict[str, DataFrame]
) -> DataFrame:
    """(column_name, from_field, trip_id) per fact row and relationship whose key has no parent.

    One scan of the fact: each dimension's distinct keys carry a marker and are
    joined; a row's orphan keys are then unfolded.
    """
    scan = fact.select("trip_id", *sorted({c for c, _, _ in FACT_RELATIONSHIPS}))
    orphans = []
    for i, (col, dim, key) in enumerate(FACT_RELATIONSHIPS):
        parent = dims[dim].select(F.col(key).alias(f"_p{i}"), F.lit(True).alias(f"_m{i}")).distinct()
        scan = scan.join(parent, scan[col] == F.col(f"_p{i}"), "left")
        orphans.append(
            F.when(
                F.col(col).isNotNull() & F.col(f"_m{i}").isNull(),
                F.struct(F.lit(col).alias("column_name"), F.col(col).cast("long").alias("from_field")),
            )
        )
    found = F.filter(F.array(*orphans), lambda x: x.isNotNull())
    return (
        scan.select(found.alias("_o"), "trip_id")
        .filter(F.size("_o") > 0)
        .select(F.explode("_o").alias("o"), "trip_id")
        .select("o.column_name", "o.from_field", "trip_id")
    )


def with_failed_checks(
    df: DataFrame,
    relations: dict[str, DataFrame],
    checks: Sequence[Check],
    stored: Callable[[DataFrame], DataFrame] = lambda shared: shared,
) -> DataFrame:
    """``df`` with ``failed_checks``: the names of all checks that a row fails, such as ``unique(trip_id)``.

    A row fails a uniqueness check if any other row holds its value, so all holders fail. ``stored`` may keep
    the shared values (column ``unique_field``) and return them as read back, so that their size is known to the join.
    """
    failed, out = [], df
    for i, c in enumerate(checks):
        key, mark = F.col(c.column), f"_mark{i}"
        if c.test == "not_null":
            fails = key.isNull()
        elif c.test == "relationships":
            parent = relations[c.parent].select(F.col(c.parent_column).alias(f"_key{i}"), F.lit(True).alias(mark)).distinct()
            out, fails = out.join(parent, key == F.col(f"_key{i}"), "left"), key.isNotNull() & F.col(mark).isNull()
        elif c.test == "unique":
            shared = stored(unique_failures(df, c.column, hex_key=c.column == "trip_id").select("unique_field"))
            shared = shared.select(F.col("unique_field").alias(f"_key{i}"), F.lit(True).alias(mark))
            out, fails = out.join(shared, key == F.col(f"_key{i}"), "left"), F.col(mark).isNotNull()
        else:
            raise ValueError(f"cannot judge rows by {c.test!r}")
        failed.append(F.when(fails, F.lit(f"{c.test}({c.column})")))
    return out.select(*df.columns, F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("failed_checks"))


def conditional_nulls(trips: DataFrame, columns: Sequence[str] = FLEX_FARE_NULL_COLUMNS) -> DataFrame:
    """Counts of non-flex-fare rows with NULLs among the flex-fare columns, by NULL pattern."""
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return (
        trips.filter(F.col("payment_type") != FLEX_FARE_CODE)
        .select("batch_year", "batch_month", "payment_type", nulls.alias("null_columns"))
        .filter(F.size("null_columns") > 0)
        .groupBy("batch_year", "batch_month", "payment_type", "null_columns")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def negative_values(fact: DataFrame, column: str) -> DataFrame:
    """Fact rows with ``column`` < 0 (zero passes)."""
    return fact.filter(F.col(column) < 0).select("trip_id", "batch_year", "batch_month", column)
