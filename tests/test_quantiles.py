"""Distributed exact quantiles equal numpy's linear interpolation, also with ties and tiny columns."""

from __future__ import annotations

import math
import random

import numpy as np

from triplake.operators.quantiles import exact_quantiles, long_values


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(5000):
        rows.append((
            float(rnd.randint(0, 40)),                                   # many ties
            rnd.gauss(10, 3) if i % 7 else float("nan"),                 # NaN is skipped
            17.5 if i % 3 else rnd.uniform(-5, 5),                       # one value holds two thirds
            5.0 if i == 0 else None,                                      # a single value
        ))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.column_name: r for r in exact_quantiles(long_values(df, ["a", "b", "c", "d"]), qs, partitions=7).collect()}
    for j, name in enumerate("abcd"):
        vals = np.array([r[j] for r in rows if r[j] is not None and not math.isnan(r[j])])
        assert got[name].n == len(vals)
        for i, q in enumerate(qs):
            assert math.isclose(got[name][f"q{i}"], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_columns_without_values_give_no_row(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    got = {r.column_name: r for r in exact_quantiles(long_values(df, ["a", "b"]), [0.5]).collect()}
    assert set(got) == {"b"} and got["b"].q0 == 1.5
