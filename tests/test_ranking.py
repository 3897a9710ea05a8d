"""Row numbers within groups, spread over range partitions, equal a plain per-group numbering."""

from __future__ import annotations

import random

from triplake.operators.ranking import row_numbers


def test_row_numbers_with_a_hot_group(spark):
    rnd = random.Random(11)
    # Group "hot" holds about seven rows in ten; order keys are unique within a group.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 20)}", i, rnd.random()) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, seq long, x double")
    got = {(r.g, r.seq): r.n for r in row_numbers(df, ["g"], ["x", "seq"], "n", partitions=9).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        for k, r in enumerate(members, start=1):
            want[(g, r[1])] = k
    assert got == want


def test_row_numbers_without_groups(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(101)], "id long, key long")
    got = sorted((r.key, r.n) for r in row_numbers(df, [], ["key"], "n", partitions=4).collect())
    assert got == [(k, k + 1) for k in range(101)]


def test_many_rows_with_wide_columns_lose_no_number(spark):
    # More rows than Spark samples for range bounds, and columns that only one use of the rows needs.
    df = spark.range(50_000).selectExpr("id % 3 = 0 AS hot", "id", "repeat('x', 40) AS wide").withColumnRenamed("hot", "g")
    got = row_numbers(df, ["g"], ["id"], "n").groupBy("g").agg({"n": "max", "*": "count"}).collect()
    assert sorted((r["count(1)"], r["max(n)"]) for r in got) == [(16_667, 16_667), (33_333, 33_333)]


def test_rows_without_a_group_value_are_a_group(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 5), (None, 9)], "g string, key long")
    got = {(r.g, r.key): (r.n, r.rows) for r in row_numbers(df, ["g"], ["key"], "n", total="rows").collect()}
    assert got == {(None, 1): (1, 3), (None, 3): (2, 3), (None, 9): (3, 3), ("a", 2): (1, 2), ("a", 5): (2, 2)}
