"""Profiles, approximate summaries and the review sample against brute force in pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from triplake.operators import cleaning, sketches
from triplake.plans import checking, profiling, reporting
from triplake.plans.warehouse import Warehouse

SCALES = ["sf0.01", "odd"]


def _landed(scale):
    return pq.read_table(f"{data_dir(scale)}/yellow_trips.parquet").to_pandas()


@pytest.mark.parametrize("scale", SCALES)
def test_shape(spark, scale):
    pdf = _landed(scale)
    rows = profiling.profile_shape(spark, data_dir(scale)).orderBy("position").collect()
    assert [r.column_name for r in rows] == list(pdf.columns)
    assert {r.rows for r in rows} == {len(pdf)}
    types = {r.column_name: r.data_type for r in rows}
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["payment_type"] == "bigint"
    assert types["Airport_fee"] == "double" and types["VendorID"] == "int"


@pytest.mark.parametrize("scale", SCALES)
def test_nulls(spark, scale):
    pdf = _landed(scale)
    got = {r.column_name: (r.nulls, r.share) for r in profiling.profile_nulls(spark, data_dir(scale)).collect()}
    for c in pdf.columns:
        n = int(pdf[c].isna().sum())
        assert got[c][0] == n, c
        assert math.isclose(got[c][1], n / len(pdf))


@pytest.mark.parametrize("scale", SCALES)
def test_head_is_the_first_rows_in_total_order(spark, scale):
    pdf = _landed(scale)
    ordered = pdf.sort_values(list(pdf.columns), na_position="first", kind="mergesort").head(10)
    got = profiling.profile_head(spark, data_dir(scale)).orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, 11))
    for c in pdf.columns:
        a, b = list(got[c]), list(ordered[c])
        assert all((pd.isna(x) and pd.isna(y)) or x == y for x, y in zip(a, b)), c


@pytest.mark.parametrize("scale", SCALES)
def test_null_patterns(spark, scale):
    pdf = _landed(scale)
    pattern = pdf.isna().apply(lambda r: tuple(c for c in pdf.columns if r[c]), axis=1)
    want = pattern.value_counts().to_dict()
    got = {tuple(r.null_columns): r.rows for r in profiling.profile_null_patterns(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_demand_heatmap(spark, scale):
    fact = Warehouse(spark, data_dir(scale)).fact_trips.select("pickup_datetime").toPandas()
    ts = pd.to_datetime(fact["pickup_datetime"])
    wd = (ts.dt.dayofweek + 1) % 7 + 1
    counts = pd.crosstab(wd, ts.dt.hour)
    got = reporting.demand_heatmap(spark, data_dir(scale)).orderBy("weekday").collect()
    assert [r.weekday for r in got] == list(range(1, 8))
    for r in got:
        for h in range(24):
            want = int(counts.loc[r.weekday, h]) if (r.weekday in counts.index and h in counts.columns) else 0
            assert r[f"h{h:02d}"] == want


def _rank_ok(values: np.ndarray, q: float, est: float, tol: float = 0.01) -> bool:
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, est, side="left")
    hi = np.searchsorted(v, est, side="right")
    if lo == hi:
        return False
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


@pytest.mark.parametrize("scale", SCALES)
def test_describe_approx_quartiles_within_one_percent_of_rank(spark, scale):
    pdf = _landed(scale)
    exact = {r.column_name: r for r in profiling.profile_describe(spark, data_dir(scale)).collect()}
    for r in profiling.profile_describe_approx(spark, data_dir(scale)).collect():
        vals = pdf[r.column_name].dropna().astype(float).to_numpy()
        vals = vals[~np.isnan(vals)]
        e = exact[r.column_name]
        assert r["count"] == e["count"] == len(vals)
        for k in ("mean", "std", "min", "max"):
            assert (r[k] is None and e[k] is None) or math.isclose(r[k], e[k], rel_tol=1e-9, abs_tol=1e-9)
        for q, k in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, q, r[k]), (r.column_name, k, r[k])


def test_duration_quantiles_by_hour(spark):
    root = data_dir("sf0.01")
    valid = Warehouse(spark, root).silver.select("pickup_hour", "trip_duration_minutes").toPandas()
    for r in profiling.approx_duration_quantiles_by_hour(spark, root).collect():
        vals = valid.loc[valid.pickup_hour == r.pickup_hour, "trip_duration_minutes"].dropna().to_numpy()
        assert r.trips == (valid.pickup_hour == r.pickup_hour).sum()
        for q, k in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[k]), (r.pickup_hour, k)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_trip_keys(spark, scale):
    stg = Warehouse(spark, data_dir(scale)).stg_trips.select("batch_year", "batch_month", "trip_id").toPandas()
    exact = stg.groupby(["batch_year", "batch_month"]).agg(rows=("trip_id", "size"), distinct=("trip_id", "nunique"))
    for r in checking.approx_distinct_trip_keys(spark, data_dir(scale)).collect():
        e = exact.loc[(r.batch_year, r.batch_month)]
        assert r.rows == e["rows"]
        assert abs(r.distinct_trip_ids_est - e["distinct"]) <= 0.05 * e["distinct"]


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    fact = Warehouse(spark, data_dir(scale)).fact_trips.select("pickup_zone_id", "dropoff_zone_id").toPandas()
    n = len(fact)
    counts = fact.value_counts().to_dict()
    got = {(r.pickup_zone_id, r.dropoff_zone_id): r for r in checking.heavy_hitter_od_pairs(spark, data_dir(scale)).collect()}
    for pair, c in counts.items():
        if c >= 0.005 * n:
            assert pair in got
    for pair, r in got.items():
        assert counts[pair] >= 0.004 * n
        assert abs(r.trips_est - counts[pair]) <= 0.001 * n
        assert math.isclose(r.share_est, r.trips_est / n)


def _as_text(df: pd.DataFrame) -> list[str]:
    return sorted(map(str, df.astype(str).itertuples(index=False)))


def test_review_sample_is_exact_size_repeatable_and_real(spark):
    root = data_dir("odd")
    w = Warehouse(spark, root)
    cols = list(profiling.SAMPLE_COLUMNS)
    quarantined = w.quarantine.select(*cols).toPandas()
    sizes = quarantined.groupby("rejection_reason").size()
    one = profiling.quarantine_review_sample(spark, root, n=20, seed=7).toPandas()
    two = profiling.quarantine_review_sample(spark, root, n=20, seed=7).toPandas()
    got = one.groupby("rejection_reason").size()
    for reason, size in sizes.items():
        assert got.get(reason, 0) == min(20, size)
    assert _as_text(one) == _as_text(two)
    rows = set(map(str, quarantined.astype(str).itertuples(index=False)))
    assert all(str(t) in rows for t in one.astype(str).itertuples(index=False))


@pytest.mark.parametrize("scale", SCALES)
def test_key_collisions_against_pandas(spark, scale):
    stg = Warehouse(spark, data_dir(scale)).stg_trips.toPandas()
    keys = {
        "k5": ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"],
    }
    keys["k7"] = keys["k5"] + ["fare_amount", "trip_distance"]
    keys["k8"] = keys["k7"] + ["payment_type"]
    got = {r.key_name: r for r in checking.key_collisions(spark, data_dir(scale)).collect()}
    filled = stg.astype(object).where(stg.notna(), "<null>")
    for name, key in keys.items():
        groups = filled.groupby(key, dropna=False)
        sizes = groups.size()
        colliding = sizes[sizes > 1]
        assert got[name].colliding_keys == len(colliding)
        assert got[name].rows_in_collisions == int(colliding.sum())
        others = [c for c in stg.columns if c not in key and c != "trip_id"]
        nunique = groups[others + ["trip_id"]].nunique()
        nunique = nunique.loc[colliding.index]
        differing = sorted(c for c in others if (nunique[c] > 1).any())
        assert list(got[name].differing_fields) == differing
        assert got[name].exact_duplicate_keys == int((nunique.max(axis=1) <= 1).sum())


def test_cleaning_split_is_complete_on_odd_rows(spark):
    w = Warehouse(spark, data_dir("odd"))
    assert cleaning.valid_rows(w.classified).count() + w.quarantine.count() == w.raw.count()


def test_sample_does_not_depend_on_storage(spark):
    rows = spark.range(600).selectExpr("cast(id % 3 as string) as reason", "id div 4 as v")
    one, many = (sketches.sample_per_group(rows.repartition(k), "reason", n=20, seed=4) for k in (1, 7))
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.count() == 60
