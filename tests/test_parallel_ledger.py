"""Runs that append to the ledger at the same time lose, mix and number nothing twice."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor
from triplake.sources.commits import CommitLog
from triplake.sources.lake import Lake

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DECIDED = "year int, month int, status string, row_count long, error string"


def _lake() -> Lake:
    return Lake(tempfile.mkdtemp(prefix="triplake-parallel-"))


def test_a_number_has_one_writer(spark):
    log = CommitLog(spark, f"{_lake().root}/log")
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: log.add(7, f"writer {k}"), range(24)))
    assert sum(won) == 1 and log.last() == (7, f"writer {won.index(True)}")
    assert log.add(8, "next") and log.numbers() == [7, 8]
