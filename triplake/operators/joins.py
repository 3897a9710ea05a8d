"""Join hint for code tables.

Only relations built from literals are hinted: their size is fixed by the
code. For every other side the planner decides by its byte threshold, and
adaptive execution by the size that it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def literal_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a relation built from literals in code (its size is fixed by the code)."""
    return F.broadcast(df)
