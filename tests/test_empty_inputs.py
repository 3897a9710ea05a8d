"""Models and reports on inputs with no rows."""

from __future__ import annotations

from tests.builders import in_batch, trips_frame
from triplake.operators import cleaning, models, reports
from triplake.sources.trips import conform_trips


def test_empty_staging_gives_no_dates_and_a_zero_kpi_row(spark):
    # Every trip is invalid, so staging is empty.
    trips = conform_trips(trips_frame(spark, [in_batch(2026, 6, fare_amount=-1.0)]))
    staging = models.staging_rows(cleaning.valid_rows(cleaning.classify(trips)))
    assert models.dim_date(models.date_spine(staging)).count() == 0
    kpi = reports.kpi_overview(models.fact_trips(models.stg_trips(staging))).collect()
    assert [tuple(r) for r in kpi] == [(0, None, None, None, None)]
    assert reports.hourly_demand(models.fact_trips(models.stg_trips(staging))).filter("trips > 0").count() == 0
    assert reports.demand_heatmap(models.fact_trips(models.stg_trips(staging))).count() == 7
