"""The zone seed read from a quoted CSV keeps its text exactly."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from triplake.plans import lakehouse

# Invented zones: a repeated name, outer spaces, accents, a comma, doubled quotes, a
# backslash, a line break, digits, and the literal texts NA and N/A.
ZONES = [
    (1, "Norhaven", "Mill Pond", "Inner"),
    (2, "Sundale", "Mill Pond", "Outer"),
    (3, "Sundale", " Crane Yard ", "Outer"),
    (4, "Norhaven", "Café Égalité", "Inner"),
    (5, "Norhaven", 'Quay 9, "Old" Side', "Inner"),
    (6, "Sundale", "Back\\slash", "Outer"),
    (7, "Sundale", "Upper\nTerrace", "Outer"),
    (8, "NA", "N/A", "007"),
]


def test_csv_seed_keeps_text(spark):
    quoted = [f"{i}," + ",".join('"' + t.replace('"', '""') + '"' for t in texts) for i, *texts in ZONES]
    content = "\n".join(['"LocationID","Borough","Zone","service_zone"', *quoted]) + "\n"
    folder = tempfile.mkdtemp(prefix="triplake-seed-")
    pq.write_table(pa.table({"file_path": ["zones.csv"], "content": [content]}), os.path.join(folder, "zone_seed_files.parquet"))
    zones = lakehouse.load_zone_seed(spark, folder)
    assert zones.dtypes[0] == ("location_id", "int")
    assert sorted(map(tuple, zones.collect())) == ZONES
