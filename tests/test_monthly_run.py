"""The monthly run: a failed ingest stops it, a skipped one goes on, and the counts line up."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from triplake.plans import lakehouse
from triplake.schemas import TRIP_CONTRACT


def _folder(ledger_status: str | None, file_ok: bool) -> str:
    """Landed tables of the sample, with a ledger and footers made up for batch 2026-06."""
    src = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="triplake-monthly-")
    for t in ("yellow_trips", "yellow_trips_legacy", "taxi_zones"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    attempts = [] if ledger_status is None else [(1, 2026, 6, ledger_status, 5 if ledger_status == "success" else None,
                                                  "2026-07-02T00:00:00.000000+00:00", None)]
    pq.write_table(pa.table({
        "attempt_seq": pa.array([a[0] for a in attempts], pa.int64()),
        "year": pa.array([a[1] for a in attempts], pa.int32()),
        "month": pa.array([a[2] for a in attempts], pa.int32()),
        "status": pa.array([a[3] for a in attempts], pa.string()),
        "row_count": pa.array([a[4] for a in attempts], pa.int64()),
        "ingested_at": pa.array([a[5] for a in attempts], pa.string()),
        "error": pa.array([a[6] for a in attempts], pa.string()),
    }), os.path.join(folder, "ingest_attempts.parquet"))
    pq.write_table(pa.table({
        "file_path": pa.array(["raw/yellow/year=2026/month=06/part-0.parquet"]),
        "batch_year": pa.array([2026], pa.int32()),
        "batch_month": pa.array([6], pa.int32()),
        "file_exists": pa.array([file_ok]),
        "size_bytes": pa.array([1000 if file_ok else None], pa.int64()),
        "column_names": pa.array([list(TRIP_CONTRACT) if file_ok else None], pa.list_(pa.string())),
        "column_types": pa.array([["int32"] * len(TRIP_CONTRACT) if file_ok else None], pa.list_(pa.string())),
        "num_rows": pa.array([100 if file_ok else None], pa.int64()),
        "read_error": pa.array([None], pa.string()),
    }), os.path.join(folder, "file_footers.parquet"))
    pq.write_table(pa.table({
        "request_id": pa.array([1], pa.int64()),
        "year": pa.array([2026], pa.int32()),
        "month": pa.array([6], pa.int32()),
        "requested_at": pa.array([0], pa.timestamp("us", tz="UTC")),
        "trigger": pa.array(["manual"]),
    }), os.path.join(folder, "run_requests.parquet"))
    return folder


@pytest.mark.parametrize("ledger_status, file_ok, expected", [
    (None, True, "success"),
    ("failed", True, "success"),
    ("success", True, "skipped"),
    ("success", False, "skipped"),
    (None, False, "failed"),
])
def test_monthly_run_stages(spark, ledger_status, file_ok, expected):
    root = _folder(ledger_status, file_ok)
    row = lakehouse.monthly_run(spark, root, 2026, 6, fail_on_checks=False).first()
    assert (row.batch_year, row.batch_month, row.ingest_status) == (2026, 6, expected)
    if expected == "failed":
        assert all(row[c] is None for c in ("input_rows", "valid_rows", "staged_rows", "fact_rows", "failed_checks"))
        return
    metrics = lakehouse.cleaning_metrics(spark, root).filter("batch_year = 2026 AND batch_month = 6").first()
    assert (row.input_rows, row.valid_rows, row.quarantined_rows, row.suspicious_rows) == (
        metrics.input_rows, metrics.valid_rows, metrics.quarantined_rows, metrics.suspicious_rows)
    assert row.staged_rows == row.fact_rows == row.valid_rows
    assert row.failed_checks is not None
