"""Months from landed files to Gold: restarts, damaged files, and large files in parts. All trips are made up."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import in_batch, trips_frame
from triplake.plans import backfill
from triplake.sources.footers import read_footers
from triplake.sources.lake import Lake
from triplake.sources.landing import read_trip_files
from triplake.sources.trips import conform_trips

FILES = "file_path string, batch_year int, batch_month int, content binary"


def _bytes(spark, rows: list[dict], **options) -> bytes:
    table = trips_frame(spark, rows).drop("batch_year", "batch_month").toArrow()
    out = pa.BufferOutputStream()
    pq.write_table(table, out, **options)
    return out.getvalue().to_pybytes()


def _folder(spark, files: list[tuple]) -> str:
    root = tempfile.mkdtemp(prefix="triplake-landed-")
    spark.createDataFrame(files, FILES).write.parquet(f"{root}/landed_files.parquet")
    seed = 'LocationID,Borough,Zone,service_zone\n161,"Manhattan","Z, 1","Yellow Zone"\n236,"Queens","Z2","Boro Zone"\n'
    spark.createDataFrame([("seed.csv", seed)], "file_path string, content string").write.parquet(f"{root}/zone_seed_files.parquet")
    return root


def _months(spark) -> list[tuple]:
    june = _bytes(spark, [in_batch(2026, 6, minute=k) for k in range(5)])
    more = _bytes(spark, [in_batch(2026, 6, minute=9), in_batch(2026, 6, fare_amount=-1.0)])
    broken = bytearray(_bytes(spark, [in_batch(2026, 8, minute=k) for k in range(50)], compression="zstd"))
    broken[100:400] = bytes(300)  # the footer stays sound
    return [
        ("a/june.parquet", 2026, 6, june), ("b/june.parquet", 2026, 6, more), ("july.parquet", 2026, 7, _bytes(spark, [in_batch(2026, 7)])),
        ("august.parquet", 2026, 8, bytes(broken)), ("september.parquet", 2026, 9, june), ("late.parquet", 2026, 9, None),
    ]


def test_each_trip_is_traced_to_its_file(spark):
    lake = Lake(tempfile.mkdtemp(prefix="triplake-trace-"))
    got = {r.file_path: tuple(r)[3:] for r in backfill.trace_landed_files(spark, _folder(spark, _months(spark)), lake).collect()}
    assert got == {
        "a/june.parquet": (None, True, 5, 5, 0, 0), "b/june.parquet": (None, True, 2, 1, 1, 0), "july.parquet": (None, True, 1, 1, 0, 0),
        "august.parquet": ("unreadable", False, None, None, None, None),
        "september.parquet": (None, False, 5, None, None, None), "late.parquet": ("absent", False, None, None, None, None),
    }


def test_a_large_file_is_read_in_parts(spark, tmp_path):
    rows = [in_batch(2026, 6, day=1 + k % 28, minute=k % 60, fare_amount=float(k)) for k in range(400)]
    (tmp_path / "large.parquet").write_bytes(_bytes(spark, rows, row_group_size=40))
    got = read_trip_files(spark, [("large", str(tmp_path / "large.parquet"), 2026, 6)], part_bytes=4000)
    assert got.rdd.getNumPartitions() > 3
    assert sorted(r.fare_amount for r in got.collect()) == [float(k) for k in range(400)]
    assert {r.source_file for r in got.collect()} == {"large"}


def test_small_files_share_their_tasks(spark, tmp_path):
    listed = [(f"small-{k}", str(tmp_path / f"{k}.parquet"), 2026, 6 + k % 2) for k in range(40)]
    content = _bytes(spark, [in_batch(2026, 6, fare_amount=7.0), in_batch(2026, 6, fare_amount=8.0)])
    for _, path, _, _ in listed:
        with open(path, "wb") as out:
            out.write(content)
    got = read_trip_files(spark, listed)
    tasks = spark.sparkContext.defaultParallelism
    assert tasks <= got.rdd.getNumPartitions() <= 2 * tasks
    rows = sorted((r.source_file, r.batch_month, r.fare_amount) for r in got.collect())
    assert rows == sorted((name, month, fare) for name, _, _, month in listed for fare in (7.0, 8.0))


def test_damaged_pages_are_found_on_request(spark, tmp_path):
    name, _, _, content = _months(spark)[3]
    (tmp_path / name).write_bytes(content)
    paths = spark.createDataFrame([(str(tmp_path / name), 2026, 8)], "file_path string, batch_year int, batch_month int")
    assert read_footers(paths).first().read_error is None
    assert read_footers(paths, pages=True).first().read_error is not None
