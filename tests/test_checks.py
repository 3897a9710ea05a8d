"""Each declared check fails on input built to break it, and passes on clean input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips_frame
from tests.conftest import data_dir
from triplake.operators import checks, cleaning, models, quality
from triplake.plans import checking
from triplake.sources.trips import conform_trips


def _stg(spark, rows):
    silver = cleaning.valid_rows(cleaning.classify(conform_trips(trips_frame(spark, rows))))
    return models.stg_trips(models.staging_rows(silver))


def test_unique_and_not_null_count_values_and_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert checks.unique_failures(df, "k").collect() == [("a", 3)]
    assert checks.not_null_failures(df, "k").count() == 2


def test_accepted_values_counts_distinct_bad_values(spark):
    df = spark.createDataFrame([(9,), (9,), (None,), (1,)], "payment_type bigint")
    rows = checks.accepted_values_failures(df, "payment_type", range(7)).collect()
    assert [(r.value_field, r.n_records) for r in rows] == [(9, 2)]


def test_relationships_count_orphan_rows_and_enrichment_keeps_them(spark):
    stg = _stg(spark, [trip(PULocationID=999), trip(PULocationID=999, fare_amount=11.0), trip()])
    zones = spark.createDataFrame([(161, "B", "Z", "S"), (236, "B2", "Z2", "S2")],
                                  "location_id int, borough string, zone string, service_zone string")
    fact = models.fact_trips(stg)
    orphans = checks.relationship_failures(fact, "pickup_zone_id", zones, "location_id")
    assert orphans.count() == 2
    enriched = models.int_trip_enriched(stg, zones)
    assert enriched.count() == 3
    assert enriched.filter(F.col("pickup_borough").isNull()).count() == 2


def test_null_keys_pass_relationships(spark):
    fact = spark.createDataFrame([(None, "t1"), (5, "t2")], "pickup_zone_id int, trip_id string")
    parent = spark.createDataFrame([(5,)], "location_id int")
    assert checks.relationship_failures(fact, "pickup_zone_id", parent, "location_id").count() == 0


def test_candidate_keys_collide_as_expected(spark):
    # Two trips differing only in payment type and tip: the 5- and 7-column keys
    # collide, the 8-column key does not.
    stg = _stg(spark, [trip(payment_type=1, tip_amount=2.0), trip(payment_type=2, tip_amount=0.0), trip(DOLocationID=7)])
    out = {r.key_name: r for r in quality.key_collisions(stg).collect()}
    assert out["k5"].colliding_keys == 1 and out["k5"].rows_in_collisions == 2
    assert out["k7"].colliding_keys == 1
    assert out["k8"].colliding_keys == 0 and out["k8"].rows_in_collisions == 0
    assert out["k7"].differing_fields == ["payment_type", "tip_amount"]
    assert out["k7"].exact_duplicate_keys == 0


def test_exact_copies_are_exact_duplicate_keys(spark):
    stg = _stg(spark, [trip(), trip(), trip(fare_amount=20.0)])
    out = {r.key_name: r for r in quality.key_collisions(stg).collect()}
    assert out["k8"].colliding_keys == 1 and out["k8"].exact_duplicate_keys == 1
    assert out["k5"].colliding_keys == 1 and out["k5"].exact_duplicate_keys == 0
    assert out["k5"].rows_in_collisions == 3
    assert out["k5"].differing_fields == ["fare_amount"]


def test_suite_has_thirty_checks_and_fails_on_duplicates(spark):
    stg_rows = [trip(), trip(), trip(payment_type=9)]
    silver = cleaning.valid_rows(cleaning.classify(conform_trips(trips_frame(spark, stg_rows))))
    staging = models.staging_rows(silver)
    stg = models.stg_trips(staging)
    zones = spark.createDataFrame([(161, "B", "Z", "S"), (236, "B2", "Z2", "S2")],
                                  "location_id int, borough string, zone string, service_zone string")
    relations = {
        "stg_taxi_trips": staging,
        "stg_trips": stg,
        "stg_zones": zones,
        "fact_trips": models.fact_trips(stg),
        "dim_date": models.dim_date(models.date_spine(staging)),
        "dim_zone": zones,
        "dim_payment": models.dim_payment(spark),
        "dim_vendor": models.dim_vendor(spark),
    }
    suite = {(r.test, r.relation, r.column_name): r for r in checks.run_checks(relations, checks.declared_checks()).collect()}
    assert len(suite) == 30
    assert suite[("unique", "stg_trips", "trip_id")].failures == 1
    assert suite[("unique", "fact_trips", "trip_id")].failures == 1
    assert suite[("accepted_values", "stg_trips", "payment_type")].failures == 1
    assert suite[("relationships", "fact_trips", "payment_type_id")].failures == 1
    assert suite[("relationships", "fact_trips", "pickup_date_key")].failures == 0
    assert suite[("not_null", "fact_trips", "trip_id")].status == "pass"
    failing = {k for k, r in suite.items() if r.status == "fail"}
    assert failing == {
        ("unique", "stg_trips", "trip_id"),
        ("unique", "fact_trips", "trip_id"),
        ("accepted_values", "stg_trips", "payment_type"),
        ("relationships", "fact_trips", "payment_type_id"),
    }


def test_conditional_nulls_report_patterns(spark):
    rows = [trip(passenger_count=None), trip(passenger_count=None, RatecodeID=None), trip(payment_type=0,
            passenger_count=None, RatecodeID=None, store_and_fwd_flag=None, congestion_surcharge=None, Airport_fee=None)]
    out = checks.conditional_nulls(conform_trips(trips_frame(spark, rows))).collect()
    got = sorted((tuple(r.null_columns), r.rows) for r in out)
    assert got == [(("passenger_count",), 1), (("passenger_count", "RatecodeID"), 1)]


def test_failing_suite_fails_the_run(spark):
    from triplake.plans import jobs

    suite = spark.createDataFrame(
        [("unique", "fact_trips", "trip_id", 3, "fail"), ("not_null", "fact_trips", "trip_id", 0, "pass")],
        "test string, relation string, column_name string, failures bigint, status string",
    )
    with pytest.raises(jobs.QualityCheckFailed, match="unique"):
        jobs.assert_suite_passes(suite)
    jobs.assert_suite_passes(suite.filter("failures = 0"))


def test_trips_stay_where_they_are_to_meet_code_tables(spark):
    found = checking.check_fact_relationships(spark, data_dir("sf0.01"))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_copies_are_equal_in_every_column(spark):
    rows = [(2026, 6, 1, None, 0.0), (2026, 6, 1, None, -0.0), (2026, 6, None, 1, 0.0), (2026, 6, None, None, None), (2026, 7, 1, None, 0.0)]
    report = quality.duplicate_row_report(spark.createDataFrame(rows, "batch_year int, batch_month int, a int, b int, c double"))
    assert sorted(map(tuple, report.collect())) == [(2026, 6, 4, 3, 1, 2), (2026, 7, 1, 1, 0, 1)]
    # Whole rows are neither moved nor held in memory.
    moved = [x for x in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x]
    assert moved and not any("a#" in x for x in moved)
