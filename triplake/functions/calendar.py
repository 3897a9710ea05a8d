"""Calendar and duration expressions on wall-clock trip timestamps.

Trip times are TIMESTAMP_NTZ values: wall-clock readings with no zone, so
nothing here converts between zones. All expressions are built-in Catalyst
functions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.schemas import PLAUSIBLE_MARGIN_DAYS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole epoch seconds of dropoff minus those of pickup, over 60; may be zero or negative."""
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))).cast("double") / F.lit(
        60.0
    )


def pickup_calendar(pickup: str | Column) -> dict[str, Column]:
    """Pickup date, hour 0-23, weekday (1 = Sunday .. 7 = Saturday) and month."""
    p = _col(pickup)
    return {
        "pickup_date": F.to_date(p),
        "pickup_hour": F.hour(p),
        "pickup_weekday": F.dayofweek(p),
        "pickup_month": F.month(p),
    }


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of (year, month) as a date; NULL when the month is not 1-12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12) & y.isNotNull(), F.make_date(y, m, F.lit(1)))


def plausible_window(
    year: str | Column, month: str | Column, margin_days: int = PLAUSIBLE_MARGIN_DAYS
) -> tuple[Column, Column]:
    """[first of the month - margin, first of next month + margin) as TIMESTAMP_NTZ bounds.

    Driven by the batch columns, so one plan judges every batch against its own window.
    """
    start = month_start(year, month)
    lo = F.date_sub(start, margin_days).cast("timestamp_ntz")
    hi = F.date_add(F.add_months(start, 1), margin_days).cast("timestamp_ntz")
    return lo, hi


def in_plausible_window(
    pickup: str | Column, year: str | Column, month: str | Column, margin_days: int = PLAUSIBLE_MARGIN_DAYS
) -> Column:
    """Pickup inside the batch window; NULL when the pickup or the batch is NULL."""
    lo, hi = plausible_window(year, month, margin_days)
    p = _col(pickup)
    return (p >= lo) & (p < hi)


def date_key(d: str | Column) -> Column:
    """yyyymmdd as an int, computed arithmetically from the date parts."""
    c = _col(d)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def date_from_key(key: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def padded_month_name(d: str | Column, width: int = 9) -> Column:
    """English full month name right-padded with spaces to ``width`` characters."""
    return F.rpad(F.date_format(_col(d), "MMMM"), width, " ")


def padded_day_name(d: str | Column, width: int = 9) -> Column:
    """English full weekday name right-padded with spaces to ``width`` characters."""
    return F.rpad(F.date_format(_col(d), "EEEE"), width, " ")


def day_name(d: str | Column) -> Column:
    """English full weekday name without padding."""
    return F.date_format(_col(d), "EEEE")


def hour_start(ts: str | Column) -> Column:
    """The wall-clock hour a TIMESTAMP_NTZ falls in, still as TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
