"""Cleaning rules as Column expressions.

Each rule is NULL-safe: a comparison with a NULL operand does not fire.
Rule 0 catches rows that no other rule rejects but that miss a required
field (fare, total or either timestamp), so no row can fall out of both the
valid and the quarantined sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.calendar import in_plausible_window
from triplake.schemas import (
    NULL_REQUIRED_LABEL,
    PLAUSIBLE_MARGIN_DAYS,
    RULE_LABELS,
    SUSPICIOUS_DISTANCE_MILES,
    SUSPICIOUS_FARE_AMOUNT,
)

REQUIRED_FIELDS = ("fare_amount", "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime")


def _fires(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def rule_columns(margin_days: int = PLAUSIBLE_MARGIN_DAYS) -> dict[int, Column]:
    """Boolean column per rule 0-5 over conformed trip columns plus the batch columns."""
    rules = {
        1: _fires(F.col("fare_amount") < 0),
        2: _fires(F.col("total_amount") < 0),
        3: _fires(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")),
        4: _fires(
            ~in_plausible_window("tpep_pickup_datetime", "batch_year", "batch_month", margin_days)
        ),
        5: _fires(F.col("passenger_count") < 0),
    }
    any_rule = rules[1] | rules[2] | rules[3] | rules[4] | rules[5]
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    rules[0] = ~any_rule & missing
    return dict(sorted(rules.items()))


def invalid(rules: dict[int, Column]) -> Column:
    """True when any rule fires; never NULL."""
    out = F.lit(False)
    for r in rules.values():
        out = out | r
    return out


def rejection_reason(rules: dict[int, Column]) -> Column:
    """Labels of the fired rules in rule order joined by ', '; rule 0 alone gives its own label."""
    labels = F.concat_ws(", ", *[F.when(rules[i], F.lit(label)) for i, label in RULE_LABELS])
    return F.when(rules[0], F.lit(NULL_REQUIRED_LABEL)).otherwise(labels)


def suspicion_columns(
    distance_miles: float = SUSPICIOUS_DISTANCE_MILES, fare_amount: float = SUSPICIOUS_FARE_AMOUNT
) -> dict[str, Column]:
    """The three suspicion conditions, each false when its operand is NULL."""
    return {
        "long_distance": _fires(F.col("trip_distance") > distance_miles),
        "high_fare": _fires(F.col("fare_amount") > fare_amount),
        "zero_passengers": _fires(F.col("passenger_count") == 0),
    }
