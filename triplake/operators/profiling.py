"""Table profiling as distributed aggregates.

Shape, missing values, summary statistics, first rows, rule counts, value
frequencies and NULL patterns of any DataFrame. Each profile is one pass
(one global or grouped aggregate) followed by an unpivot of a single row,
so no profile ever collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from triplake.operators.quantiles import exact_quantiles, long_values

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def _unpivot_rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, exact name, type name, and the table's row count."""
    spark = df.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(cols, "position int, column_name string, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    return meta.crossJoin(rows)


def nulls(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns) and their share of all rows."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_m{len(aggs)}"))
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_m{i + 1}").alias("nulls"),
            (F.col(f"_m{i + 1}") / F.col("_n")).alias("share"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _unpivot_rows(one, structs)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column over non-NULL, non-NaN values.

    ``exact=True`` interpolates at (n - 1) * q with the distributed exact
    quantiles of :mod:`triplake.operators.quantiles`; ``exact=False`` uses
    ``percentile_approx`` (rank error 1/accuracy) and one pass.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, name in enumerate(columns):
        raw = F.col(f"`{name}`").cast("double")
        v = F.when(~F.isnan(raw), raw)
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>").alias(f"q{i}"))
    one = df.agg(*aggs)
    structs = []
    for i, name in enumerate(columns):
        has = F.col(f"c{i}") > 0
        fields = [
            F.lit(name).alias("column_name"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("std"),
            F.col(f"lo{i}").alias("min"),
        ]
        if not exact:
            fields += [F.when(has, F.col(f"q{i}")[k]).alias(p) for k, p in enumerate(("p25", "p50", "p75"))]
        fields.append(F.col(f"hi{i}").alias("max"))
        structs.append(F.struct(*fields))
    stats = _unpivot_rows(one, structs)
    if not exact:
        return stats
    qs = exact_quantiles(long_values(df, columns), [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    return stats.join(F.broadcast(qs), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def head(df: DataFrame, n: int = 10, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated total order (all columns ascending, NULLs first) with a rank."""
    order = list(order) if order is not None else list(df.columns)
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"), *[F.col(f"`{c}`") for c in df.columns])


def exploratory_rule_counts(trips: DataFrame) -> DataFrame:
    """Raw rows breaking the exploratory rules; NULL never counts."""
    return trips.agg(
        F.count_if(F.col("fare_amount") < 0).alias("negative_fare"),
        F.count_if(F.col("trip_distance") < 0).alias("negative_distance"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")).alias("dropoff_before_pickup"),
        F.count_if(F.col("passenger_count") <= 0).alias("nonpositive_passengers"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value as double, rows, share) per column and value, NULL its own group.

    All columns are counted in one pass with grouping sets.
    """
    cols = list(columns)
    gid_cols = [F.grouping(c).alias(f"_g{i}") for i, c in enumerate(cols)]
    grouped = df.groupingSets([[c] for c in cols], *cols).agg(F.count(F.lit(1)).alias("rows"), *gid_cols)
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    parts = []
    n = len(cols)
    for i, c in enumerate(cols):
        only_this = reduce_and([F.col(f"_g{j}") == (0 if j == i else 1) for j in range(n)])
        parts.append(
            grouped.filter(only_this).select(
                F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.crossJoin(total).select(
        "column_name", "value", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def reduce_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def null_cluster(df: DataFrame, null_column: str, by: Sequence[str]) -> DataFrame:
    """Frequencies of each ``by`` column inside and outside the rows where ``null_column`` is NULL."""
    flag = F.col(null_column).isNull().alias(f"{null_column}_is_null")
    parts = []
    for c in by:
        parts.append(
            df.groupBy(flag, F.col(c).cast("long").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(f"{null_column}_is_null", F.lit(c).alias("dimension"), "value", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_patterns(df: DataFrame) -> DataFrame:
    """One row per distinct set of NULL columns (names in column order) with its row count."""
    names = F.filter(
        F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in df.columns]), lambda x: x.isNotNull()
    )
    return df.groupBy(names.alias("null_columns")).agg(F.count(F.lit(1)).alias("rows"))


# Leading and trailing white space, including no-break and other Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"


def normalized_text(c: str | Column) -> Column:
    """Text with Unicode white space trimmed at both ends and lower-cased; accents kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def text_profile(df: DataFrame, column: str) -> DataFrame:
    """Per normalised value: distinct raw spellings, rows and longest raw length.

    Pre-aggregates by raw spelling first, so the second grouping sees one row per spelling.
    """
    spellings = df.groupBy(F.col(column).alias("_raw")).agg(F.count(F.lit(1)).alias("_rows"))
    return spellings.groupBy(normalized_text("_raw").alias("normalized_value")).agg(
        F.count("_raw").alias("variants"),
        F.sum("_rows").alias("rows"),
        F.max(F.length("_raw")).alias("max_length"),
    )


def time_range(trips: DataFrame, layout: str) -> DataFrame:
    """Per batch: rows, earliest and latest pickup and dropoff, and NULL timestamps, tagged with the layout."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return trips.groupBy("batch_year", "batch_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
        F.min(d).alias("min_dropoff"),
        F.max(d).alias("max_dropoff"),
        F.count_if(p.isNull()).alias("null_pickups"),
        F.count_if(d.isNull()).alias("null_dropoffs"),
    ).select(F.lit(layout).alias("layout"), "*")
