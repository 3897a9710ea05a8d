"""The registered layer queries over the sample tables: counts reconcile and the suite counts failures."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.conftest import data_dir
from triplake.plans import lakehouse
from triplake.plans.warehouse import Warehouse


def test_layers_reconcile(spark):
    root = data_dir("sf0.01")
    rows = lakehouse.reconcile_layer_counts(spark, root).collect()
    assert rows and all(r.balanced for r in rows)
    landed = sum(pq.ParquetFile(f"{root}/{t}.parquet").metadata.num_rows for t in ("yellow_trips", "yellow_trips_legacy"))
    assert sum(r.input_rows for r in rows) == landed
    assert all(r.silver_rows + r.quarantine_rows == r.input_rows for r in rows)


def test_quality_suite_counts_duplicate_keys(spark):
    root = data_dir("sf0.01")
    suite = {(r.test, r.relation, r.column_name): r for r in lakehouse.quality_report(spark, root).collect()}
    assert len(suite) == 30
    stg = Warehouse(spark, root).stg_trips.select("trip_id", "payment_type").toPandas()
    repeated = int((stg["trip_id"].value_counts() > 1).sum())
    assert suite[("unique", "stg_trips", "trip_id")].failures == repeated
    assert suite[("unique", "fact_trips", "trip_id")].failures == repeated
    bad_codes = stg.loc[~stg["payment_type"].isin(range(7)) & stg["payment_type"].notna(), "payment_type"].nunique()
    assert suite[("accepted_values", "stg_trips", "payment_type")].failures == bad_codes
    assert suite[("relationships", "fact_trips", "pickup_date_key")].failures == 0
    assert all((r.status == "pass") == (r.failures == 0) for r in suite.values())
