"""Surrogate trip key: MD5 of the pipe-joined text of eight trip fields.

The text of each field follows the warehouse's own rendering so that keys
agree with keys computed in SQL databases:

* integers in decimal;
* timestamps as ``yyyy-MM-dd HH:mm:ss`` plus fractional seconds only when
  they are non-zero, trailing zeros trimmed (Spark's own cast does this);
* doubles as the shortest decimal that reads back to the same value, in
  plain notation, with a trailing ``.0`` removed.

NULL fields are skipped by ``concat_ws``, so they leave no empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of the trip key, in hashing order (staging names).
TRIP_KEY_FIELDS: tuple[str, ...] = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "trip_distance",
    "payment_type",
)

_SCI = r"^(-?)([0-9])(?:\.([0-9]*))?E(-?[0-9]+)$"


def plain_double_text(c: str | Column) -> Column:
    """Shortest round-trip text of a double in plain notation, without a trailing '.0'.

    Spark renders doubles outside [1e-3, 1e7) in scientific notation (``1.0E7``);
    this moves the decimal point with string functions so the result is plain
    (``10000000``). Finite values only need this; NaN and infinities keep their text.
    """
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCI, 4).try_cast("int")
    flen = F.length(frac)
    head = F.substr(frac, F.lit(1), exp)
    tail = F.substr(frac, exp + 1)
    positive = F.when(
        flen <= exp, F.concat(sign, lead, frac, F.repeat(F.lit("0"), exp - flen))
    ).otherwise(F.concat(sign, lead, head, F.lit("."), tail))
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    # The regular expressions run only for the rare scientific texts; the usual
    # text just loses a trailing ".0" (a converted text never ends in ".0").
    return (
        F.when(s.contains("E"), F.when(exp >= 0, positive).otherwise(negative))
        .when(s.endswith(".0"), F.substr(s, F.lit(1), F.length(s) - 2))
        .otherwise(s)
    )


def key_text(c: Column, kind: str) -> Column:
    """Text of one key field by its kind: 'int', 'timestamp' or 'double'."""
    if kind == "double":
        return plain_double_text(c)
    return c.cast("string")


def trip_key(
    vendor: str | Column = "vendor_id",
    pickup: str | Column = "pickup_datetime",
    dropoff: str | Column = "dropoff_datetime",
    pickup_location: str | Column = "pickup_location_id",
    dropoff_location: str | Column = "dropoff_location_id",
    fare: str | Column = "fare_amount",
    distance: str | Column = "trip_distance",
    payment: str | Column = "payment_type",
) -> Column:
    """Lower-case hex MD5 of the eight key fields joined with '|', NULLs skipped."""

    def col(c: str | Column) -> Column:
        return F.col(c) if isinstance(c, str) else c

    parts = [
        key_text(col(vendor), "int"),
        key_text(col(pickup), "timestamp"),
        key_text(col(dropoff), "timestamp"),
        key_text(col(pickup_location), "int"),
        key_text(col(dropoff_location), "int"),
        key_text(col(fare), "double"),
        key_text(col(distance), "double"),
        key_text(col(payment), "int"),
    ]
    return F.md5(F.concat_ws("|", *parts))
