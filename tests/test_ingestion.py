"""Landing gate on real files, ledger decisions, ingest runs and request replay."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from triplake.operators import ingest
from triplake.schemas import LEDGER_SCHEMA, TRIP_CONTRACT
from triplake.sources.footers import read_footers

T0 = "2026-07-01T00:00:00.000000+00:00"


def _ledger(spark, attempts):
    rows = [(i + 1, y, m, s, 10 if s == "success" else None, T0, None if s == "success" else "boom")
            for i, (y, m, s) in enumerate(attempts)]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _latest(spark, attempts, year=2026, month=6):
    rows = ingest.ledger_latest(_ledger(spark, attempts)).filter((F.col("year") == year) & (F.col("month") == month)).collect()
    return rows[0].is_ingested if rows else False


@pytest.mark.parametrize(
    "attempts, expected",
    [
        ([], False),
        ([(2026, 6, "failed")], False),
        ([(2026, 6, "success")], True),
        ([(2026, 6, "failed"), (2026, 6, "success")], True),
        ([(2026, 6, "success"), (2026, 6, "failed")], False),
        ([(2026, 7, "success")], False),
    ],
)
def test_last_appended_attempt_decides(spark, attempts, expected):
    assert _latest(spark, attempts) is expected


def test_history_keeps_append_order(spark):
    led = _ledger(spark, [(2026, 6, "failed"), (2026, 5, "success"), (2026, 6, "failed"), (2026, 6, "success")])
    rows = ingest.ledger_history(led).filter("month = 6").orderBy("attempt_number").collect()
    assert [(r.attempt_number, r.status, r.is_last) for r in rows] == [
        (1, "failed", False), (2, "failed", False), (3, "success", True)]
    assert rows[0].ingested_at == dt.datetime(2026, 7, 1)


def test_pending_batches(spark):
    reqs = spark.createDataFrame(
        [(1, 2026, 6), (2, 2026, 6), (3, 2026, 7), (4, 2026, 8), (5, 2026, 13), (6, None, 2)],
        "request_id bigint, year int, month int")
    led = _ledger(spark, [(2026, 6, "success"), (2026, 7, "success"), (2026, 7, "failed")])
    rows = sorted(tuple(r) for r in ingest.pending_batches(reqs, led).collect())
    assert rows == [(2026, 7, "failed", 2), (2026, 8, None, 0)]


@pytest.fixture(scope="module")
def landed(spark):
    """Landed files for the gate, one per case; their content is made up for the test."""
    folder = tempfile.mkdtemp(prefix="triplake-landing-")
    base = {c: [1, 2, 3] for c in TRIP_CONTRACT}

    def write(name, cols, rows=3):
        table = pa.table({c: pa.array(list(range(1, rows + 1)), pa.int64()) for c in cols})
        pq.write_table(table, os.path.join(folder, name))

    write("base.parquet", list(base))
    write("no_fare.parquet", [c for c in base if c != "fare_amount"])
    write("no_three.parquet", [c for c in base if c not in ("fare_amount", "tip_amount", "VendorID")])
    write("extra.parquet", list(base) + ["surprise"])
    write("empty_rows.parquet", list(base), rows=0)
    with open(os.path.join(folder, "text.parquet"), "w") as f:
        f.write("this is not parquet")
    open(os.path.join(folder, "zero.parquet"), "wb").close()
    names = ["base", "no_fare", "no_three", "extra", "empty_rows", "text", "zero", "absent"]
    expected = spark.createDataFrame(
        [(os.path.join(folder, f"{n}.parquet"), 2026, 6) for n in names], "file_path string, batch_year int, batch_month int")
    audited = ingest.audit_files(read_footers(expected))
    return {os.path.basename(r.file_path)[: -len(".parquet")]: r for r in audited.collect()}


@pytest.mark.parametrize(
    "name, status, reason, missing, extra",
    [
        ("base", "passed", None, [], []),
        ("no_fare", "failed", "missing columns", ["fare_amount"], []),
        ("no_three", "failed", "missing columns", ["VendorID", "fare_amount", "tip_amount"], []),
        ("extra", "passed", None, [], ["surprise"]),
        ("empty_rows", "failed", "no rows", [], []),
        ("text", "failed", "unreadable", [], []),
        ("zero", "failed", "empty", [], []),
        ("absent", "failed", "absent", [], []),
    ],
)
def test_gate_on_real_files(landed, name, status, reason, missing, extra):
    r = landed[name]
    assert (r.status, r.reason, list(r.missing_columns), list(r.extra_columns)) == (status, reason, missing, extra)
    assert r.row_count == (3 if status == "passed" else None)


def _replay_by_hand(spark, root):
    """The replay as a plain loop over requests in time order (the definition)."""
    reqs = spark.read.parquet(f"{root}/run_requests.parquet").collect()
    attempts = spark.read.parquet(f"{root}/ingest_attempts.parquet").orderBy("attempt_seq").collect()
    audited = ingest.batch_audit(ingest.audit_files(spark.read.parquet(f"{root}/file_footers.parquet"))).collect()
    verdict = {(r.year, r.month): r.audit_status for r in audited}
    state: dict = {}
    for a in attempts:
        state.setdefault((a.year, a.month), []).append(a.status)
    out = {}
    valid = [r for r in reqs if r.year is not None and r.month is not None and 1 <= r.month <= 12]
    for r in sorted(valid, key=lambda r: (r.requested_at, r.request_id)):
        key = (r.year, r.month)
        hist = state.setdefault(key, [])
        if hist and hist[-1] == "success":
            out[r.request_id] = (r.year, r.month, "skipped", None)
            continue
        status = "success" if verdict.get(key) == "success" else "failed"
        hist.append(status)
        out[r.request_id] = (r.year, r.month, status, len(hist))
    return out


def test_hadoop_s3_paths_map_to_arrow_uris():
    from triplake.sources.footers import arrow_uri

    assert arrow_uri("s3a://bucket/raw/year=2026/month=06/a.parquet") == "s3://bucket/raw/year=2026/month=06/a.parquet"
    assert arrow_uri("/local/a.parquet") == "/local/a.parquet"
    assert arrow_uri("hdfs://nn/raw/a.parquet") == "hdfs://nn/raw/a.parquet"
