"""Reports read from the published Gold equal the same reports built from the landed tables."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import data_dir, multiset
from triplake.plans import lakehouse, reporting
from triplake.sources.lake import Lake


@pytest.fixture(scope="module")
def gold(spark):
    lake = Lake(tempfile.mkdtemp(prefix="triplake-gold-"))
    lakehouse.build_fact_trips(spark, data_dir("sf0.01"), lake=lake)
    return lake


@pytest.mark.parametrize("name", ["borough_payment_revenue", "rolling_daily_trips", "top_pickup_zones",
                                  "flex_fare_share_by_vendor", "month_over_month_kpis", "star_view"])
def test_same_report_from_gold(spark, gold, name):
    fn = getattr(reporting, name)
    root = data_dir("sf0.01")
    rounded = [c for c, t in fn(spark, root).dtypes if t == "double"]

    def rows(df):
        from pyspark.sql import functions as F

        return multiset(df.select(*[F.round(c, 6).alias(c) if c in rounded else F.col(c) for c in df.columns]))

    assert rows(fn(spark, root, lake=gold)) == rows(fn(spark, root))
