"""Cleaning diagnostics: rule counts, key collisions, copies, drift and scorecards.

These operators explain the data rather than transform it. Each is one or
two aggregations over classified or staged trips; wide regroupings are
avoided where a narrow key or a pre-aggregate does the same work.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplake.operators.cleaning import INVALID_FLAG, RULE_FLAG
from triplake.operators.joins import literal_broadcast
from triplake.schemas import BATCH_COLUMNS, FLEX_FARE_CODE


def batch_number() -> Column:
    """The batch as one int, year * 100 + month."""
    return F.col("batch_year") * 100 + F.col("batch_month")


KEY_CANDIDATES: dict[str, tuple[str, ...]] = {
    "k5": ("vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"),
    "k7": (
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "fare_amount",
        "trip_distance",
    ),
    "k8": (
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "fare_amount",
        "trip_distance",
        "payment_type",
    ),
}


def rejection_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per batch and exact reason text."""
    return quarantine.groupBy(*BATCH_COLUMNS, "rejection_reason").agg(F.count(F.lit(1)).alias("rows"))


def rule_overlap(classified: DataFrame, rules: Sequence[int] = range(6)) -> DataFrame:
    """Rows on which each pair of rules fires together (a = b gives the rule's own count).

    All 21 pair counts come from one global aggregate, then are unpivoted.
    """
    rules = list(rules)
    pairs = [(a, b) for i, a in enumerate(rules) for b in rules[i:]]
    flag = {r: F.col(RULE_FLAG.format(r)) for r in rules}
    counts = classified.agg(*[F.count_if(flag[a] & flag[b]).alias(f"p{a}_{b}") for a, b in pairs])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"), F.col(f"p{a}_{b}").alias("rows")
                    )
                    for a, b in pairs
                ]
            )
        ).alias("s")
    ).select("s.rule_a", "s.rule_b", "s.rows")


def suspicious_breakdown(classified: DataFrame) -> DataFrame:
    """Valid and suspicious rows per batch, by suspicion condition."""
    valid = ~F.col(INVALID_FLAG)
    return (
        classified.filter(valid)
        .groupBy(*BATCH_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_if("is_suspicious").alias("suspicious_rows"),
            F.count_if("long_distance").alias("long_distance"),
            F.count_if("high_fare").alias("high_fare"),
            F.count_if("zero_passengers").alias("zero_passengers"),
        )
    )


def batch_month_drift(trips: DataFrame) -> DataFrame:
    """Rows per batch and calendar month of pickup, with share and the dominant month per batch."""
    per_month = (
        trips.filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(
            *BATCH_COLUMNS,
            F.year("tpep_pickup_datetime").alias("pickup_year"),
            F.month("tpep_pickup_datetime").alias("pickup_month"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    batch = Window.partitionBy(*BATCH_COLUMNS)
    ranked = Window.partitionBy(*BATCH_COLUMNS).orderBy(
        F.col("rows").desc(), F.col("pickup_year").asc(), F.col("pickup_month").asc()
    )
    return per_month.select(
        *BATCH_COLUMNS,
        "pickup_year",
        "pickup_month",
        "rows",
        (F.col("rows") / F.sum("rows").over(batch)).alias("share"),
        ((F.col("pickup_year") == F.col("batch_year")) & (F.col("pickup_month") == F.col("batch_month"))).alias(
            "is_batch_month"
        ),
        (F.row_number().over(ranked) == 1).alias("dominant"),
    )


def vendor_quality_scorecard(classified: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor: landed, quarantined, suspicious and flex-fare rows."""
    valid = ~F.col(INVALID_FLAG)
    agg = classified.groupBy(F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col(INVALID_FLAG)).alias("quarantined_rows"),
        F.count_if(valid & F.col("is_suspicious")).alias("suspicious_rows"),
        F.count_if(valid & (F.col("payment_type") == FLEX_FARE_CODE)).alias("flex_rows"),
    )
    return agg.join(literal_broadcast(vendors), "vendor_id", "left").select(
        "vendor_id",
        "vendor_name",
        "input_rows",
        "quarantined_rows",
        (F.col("quarantined_rows") / F.col("input_rows")).alias("quarantine_rate"),
        "suspicious_rows",
        "flex_rows",
    )


def zone_quality_scorecard(
    classified: DataFrame, zones: DataFrame
) -> DataFrame:
    """Per pickup zone id: landed and quarantined rows, and whether the id is a known zone."""
    agg = classified.groupBy(F.col("PULocationID").alias("pickup_zone_id")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col(INVALID_FLAG)).alias("quarantined_rows"),
    )
    known = zones.select(F.col("location_id").alias("pickup_zone_id"), F.lit(True).alias("_known")).distinct()
    return agg.join(known, "pickup_zone_id", "left").select(
        "pickup_zone_id",
        "input_rows",
        "quarantined_rows",
        (F.col("quarantined_rows") / F.col("input_rows")).alias("quarantine_rate"),
        F.coalesce("_known", F.lit(False)).alias("known_zone"),
    )


def duplicate_row_report(trips: DataFrame) -> DataFrame:
    """Exact repeated rows per batch (NULL equals NULL); nothing is removed.

    Rows are told apart by 128 bits of hashes over all columns, so that a task holds a few numbers per
    row and not the row. Copies are combined map-side first, so a row repeated millions of times
    costs one partial row per task.
    """
    values = [c for c in trips.columns if c not in BATCH_COLUMNS]
    # A hash passes over NULLs, so the places of the NULLs are hashed first.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in values])
    hashes = [F.xxhash64(F.lit(seed), nulls, *values).alias(f"_hash{seed}") for seed in (1, 2)]
    copies = trips.select(*BATCH_COLUMNS, *hashes).groupBy(*BATCH_COLUMNS, "_hash1", "_hash2").agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(*BATCH_COLUMNS).agg(
        F.sum("_copies").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.max("_copies").alias("max_copies"),
    )


def cross_batch_key_collisions(stg: DataFrame) -> DataFrame:
    """Trip keys whose rows lie in two or more batches.

    Two partial aggregations (key and batch, then key) instead of a distinct
    count; the hex key travels as its 16-byte binary form.
    """
    per_batch = stg.groupBy(F.unhex("trip_id").alias("_k"), batch_number().alias("_batch")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_key = per_batch.groupBy("_k").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("_rows").alias("rows"),
        F.min("_batch").cast("int").alias("first_batch"),
        F.max("_batch").cast("int").alias("last_batch"),
    )
    return per_key.filter(F.col("batches") >= 2).select(
        F.lower(F.hex("_k")).alias("trip_id"), "batches", "rows", "first_batch", "last_batch"
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _level_stats(df: DataFrame, key: Sequence[str], columns: Sequence[str], first: bool) -> DataFrame:
    """Per key value: rows and, for every column, its min, max and non-NULL count.

    ``first`` aggregates raw rows; otherwise ``df`` is a finer level whose
    statistics are combined (min of mins, max of maxes, sums of counts). The
    many aggregate expressions are written as SQL text, one JVM call each.
    """
    aggs = ["count(1) AS _n" if first else "sum(_n) AS _n"]
    for c in columns:
        if c in key:
            continue
        lo, hi, cnt = _q(f"_lo_{c}"), _q(f"_hi_{c}"), _q(f"_c_{c}")
        if first:
            aggs += [f"min({_q(c)}) AS {lo}", f"max({_q(c)}) AS {hi}", f"count({_q(c)}) AS {cnt}"]
        else:
            aggs += [f"min({lo}) AS {lo}", f"max({hi}) AS {hi}", f"sum({cnt}) AS {cnt}"]
    out = df.groupBy(*key).agg(*[F.expr(a) for a in aggs])
    # Key columns are constant within a group; give them the same statistics.
    keyed = []
    for c in key:
        keyed += [
            f"{_q(c)} AS {_q(f'_lo_{c}')}",
            f"{_q(c)} AS {_q(f'_hi_{c}')}",
            f"CASE WHEN {_q(c)} IS NOT NULL THEN _n ELSE 0 END AS {_q(f'_c_{c}')}",
        ]
    return out.selectExpr("*", *keyed)


def _collision_summary(name: str, stats: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    others = [c for c in columns if c not in key]

    def differs(c: str) -> str:
        lo, hi, cnt = _q(f"_lo_{c}"), _q(f"_hi_{c}"), _q(f"_c_{c}")
        return f"CAST((coalesce({lo} <> {hi}, false) OR ({cnt} > 0 AND {cnt} < _n)) AS INT)"

    # One 0/1 flag column per field first, so later expressions only reference them.
    flags = stats.filter("_n > 1").selectExpr("_n", *[f"{differs(c)} AS _d{i}" for i, c in enumerate(others)])
    any_diff = f"greatest({', '.join(f'_d{i}' for i in range(len(others)))})" if len(others) > 1 else (
        "_d0" if others else "0"
    )
    summary = flags.selectExpr("*", f"{any_diff} AS _any").agg(
        F.expr("count(1) AS colliding_keys"),
        F.expr("CAST(coalesce(sum(_n), 0) AS BIGINT) AS rows_in_collisions"),
        F.expr("count_if(_any = 0) AS exact_duplicate_keys"),
        *[F.expr(f"max(_d{i}) AS _any{i}") for i in range(len(others))],
    )
    names = ", ".join(f"CASE WHEN _any{i} = 1 THEN '{c}' END" for i, c in enumerate(others))
    return summary.selectExpr(
        f"'{name}' AS key_name",
        "colliding_keys",
        "rows_in_collisions",
        "exact_duplicate_keys",
        f"array_sort(filter(array({names}), x -> x IS NOT NULL)) AS differing_fields",
    )


def key_collisions(stg: DataFrame, candidates: dict[str, tuple[str, ...]] = KEY_CANDIDATES) -> DataFrame:
    """Collisions under each candidate key (NULL equals NULL) and the fields that differ inside them.

    A narrow count on the shortest key first keeps only rows that can collide.
    One hash aggregation at the widest key keeps, per key value, the row count
    and each column's min, max and non-NULL count; narrower keys are rolled up
    from that result (min of mins, max of maxes), so the rows are shuffled once.
    A field differs inside a group when its min and max differ or when only
    some of its values are NULL. ``trip_id`` is left out of the comparison: it is
    the hash of fields that are compared, so rows agreeing on those agree on it.
    """
    columns = [c for c in stg.columns if c != "trip_id"]
    ordered = sorted(candidates, key=lambda n: -len(candidates[n]))
    nested = all(
        set(candidates[ordered[i + 1]]) <= set(candidates[ordered[i]]) for i in range(len(ordered) - 1)
    )
    rows = stg.select(*columns)
    if nested:
        # Only rows whose narrowest key collides can collide under any key. A
        # narrow count finds those keys; the wide statistics then run on their
        # rows alone. The key set is an aggregate whose size adaptive execution
        # measures when its shuffle completes, and it broadcasts it only when
        # that measured size is under the broadcast threshold.
        narrow = list(candidates[ordered[-1]])
        colliding = (
            rows.groupBy(*narrow).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
        )
        cond = reduce(lambda x, y: x & y, [rows[c].eqNullSafe(colliding[c]) for c in narrow])
        rows = rows.join(colliding, cond, "left_semi")
    parts = {}
    level = None
    for name in ordered:
        key = list(candidates[name])
        if level is None or not nested:
            level = _level_stats(rows, key, columns, first=True)
        else:
            level = _level_stats(level, key, columns, first=False)
        parts[name] = _collision_summary(name, level, key, columns)
    return reduce(lambda x, y: x.unionByName(y), [parts[n] for n in candidates])


def reconcile_layer_counts(
    raw: DataFrame, silver: DataFrame, quarantine: DataFrame, staging: DataFrame, fact: DataFrame
) -> DataFrame:
    """Row counts per batch across the layers, and whether they balance."""

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*BATCH_COLUMNS).agg(F.count(F.lit(1)).alias(name))

    out = counts(raw, "input_rows")
    for df, name in (
        (silver, "silver_rows"),
        (quarantine, "quarantine_rows"),
        (staging, "staging_rows"),
        (fact, "fact_rows"),
    ):
        out = out.join(counts(df, name), list(BATCH_COLUMNS), "left")
    filled = out.select(
        *BATCH_COLUMNS,
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("input_rows", "silver_rows", "quarantine_rows", "staging_rows", "fact_rows")
        ],
    )
    return filled.withColumn(
        "balanced",
        (F.col("input_rows") == F.col("silver_rows") + F.col("quarantine_rows"))
        & (F.col("silver_rows") == F.col("staging_rows"))
        & (F.col("staging_rows") == F.col("fact_rows")),
    )


def meter_only_trips(valid: DataFrame) -> DataFrame:
    """Per batch: valid trips with zero distance and a positive fare, their share and mean fare."""
    hit = (F.col("trip_distance") == 0) & (F.col("fare_amount") > 0)
    agg = valid.groupBy(*BATCH_COLUMNS).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.coalesce(hit, F.lit(False))).alias("zero_distance_paid"),
        F.avg(F.when(hit, F.col("fare_amount"))).alias("avg_fare"),
    )
    return agg.select(
        *BATCH_COLUMNS,
        "valid_rows",
        "zero_distance_paid",
        (F.col("zero_distance_paid") / F.col("valid_rows")).alias("share"),
        "avg_fare",
    )
