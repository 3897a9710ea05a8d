"""Trips landed under the wrong month move to their own, once, also when runs stop or months are cleaned again."""

from __future__ import annotations

import pytest

from tests.builders import in_batch, trips_frame
from triplake.plans import jobs, refiling
from triplake.sources import lake as lake_io
from triplake.sources.lake import Lake
from triplake.sources.trips import conform_trips


def _landed_in_june(month: int, **changes) -> dict:
    return in_batch(2026, month, **changes) | {"batch_month": 6}


#: July trips filed under June move, unless more is wrong with them. April was never landed.
ROWS = [
    in_batch(2026, 6), in_batch(2026, 7), in_batch(2026, 7, fare_amount=-1.0),
    _landed_in_june(7, minute=1), _landed_in_june(7, minute=1), _landed_in_june(7, minute=2, passenger_count=0.0),
    _landed_in_june(7, minute=3, fare_amount=None), _landed_in_june(7, minute=4, total_amount=-1.0), _landed_in_june(4),
]


@pytest.fixture()
def lake(spark, tmp_path):
    lake = Lake(str(tmp_path))
    jobs.clean_batches(conform_trips(trips_frame(spark, ROWS)), lake)
    return lake


def _state(spark, lake):
    """Minutes of pickup of the trips in Silver and in quarantine, with their month."""
    return [
        sorted((r.batch_month, r.tpep_pickup_datetime.month, r.tpep_pickup_datetime.minute) for r in read(spark, lake).collect())
        for read in (jobs.read_silver, jobs.read_quarantine)
    ]


AFTER = [
    [(6, 6, 0), (7, 7, 0), (7, 7, 1), (7, 7, 1), (7, 7, 2)],
    [(6, 4, 0), (6, 7, 3), (6, 7, 4), (7, 7, 0)],
]


def test_only_misfiled_trips_move(spark, lake):
    reasons = {(r.tpep_pickup_datetime, r.batch_month): (r.rejection_reason, r.pipeline_timestamp) for r in jobs.read_quarantine(spark, lake).collect()}
    assert refiling.refile_trips(spark, lake) == {(2026, 7)}
    assert _state(spark, lake) == AFTER
    for r in jobs.read_quarantine(spark, lake).collect():
        assert reasons[r.tpep_pickup_datetime, r.batch_month] == (r.rejection_reason, r.pipeline_timestamp)
    moved = refiling.refiled_trips(spark, lake).collect()
    assert sorted((r.is_suspicious, r.batch_month, r.from_batch_month) for r in moved) == [(False, 7, 6), (False, 7, 6), (True, 7, 6)]
    assert refiling.refile_trips(spark, lake) == set() and _state(spark, lake) == AFTER
    assert {r.batch_month: r.rows_loaded for r in jobs.load_staging(spark, lake).collect()} == {6: 1, 7: 4}


@pytest.mark.parametrize("stop_at", range(4))
def test_a_stopped_run_is_finished_by_the_next(spark, lake, monkeypatch, stop_at):
    calls = []

    def stopping(write):
        def run(*args, **kwargs):
            calls.append(write)
            if len(calls) == stop_at + 1:
                raise InterruptedError
            return write(*args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        for name in ("replace_table", "replace_batches"):
            patch.setattr(lake_io, name, stopping(getattr(lake_io, name)))
        with pytest.raises(InterruptedError):
            refiling.refile_trips(spark, lake)
    refiling.refile_trips(spark, lake)
    assert _state(spark, lake) == AFTER


def test_cleaning_again_neither_loses_nor_doubles_moved_trips(spark, lake):
    refiling.refile_trips(spark, lake)
    trips = conform_trips(trips_frame(spark, ROWS))
    jobs.clean_batches(trips, lake, [(2026, 7)])
    assert _state(spark, lake) == AFTER
    jobs.clean_batches(trips, lake, [(2026, 6)])
    refiling.refile_trips(spark, lake)
    assert _state(spark, lake) == AFTER


def test_a_month_can_lose_all_its_quarantine(spark, tmp_path):
    lake = Lake(str(tmp_path / "other"))
    jobs.clean_batches(conform_trips(trips_frame(spark, [in_batch(2026, 7), _landed_in_june(7)])), lake)
    refiling.refile_trips(spark, lake)
    assert jobs.read_quarantine(spark, lake).count() == 0 and jobs.read_silver(spark, lake).count() == 2


def test_without_quarantine_nothing_moves(spark, tmp_path):
    lake = Lake(str(tmp_path / "clean"))
    jobs.clean_batches(conform_trips(trips_frame(spark, [in_batch(2026, 7)])), lake)
    assert refiling.refile_trips(spark, lake) == set()
    assert refiling.refiled_trips(spark, lake).count() == 0
