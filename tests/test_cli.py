"""The command-line runner finds every query and runs one."""

from __future__ import annotations

import tempfile

from tests.conftest import data_dir
from triplake.__main__ import main


def test_runs_a_query_and_writes_it(spark):
    out = tempfile.mkdtemp(prefix="triplake-cli-") + "/kpi"
    assert main(["kpi_overview", data_dir("sf0.01"), "--write", out]) == 0
    assert spark.read.parquet(out).count() == 1
