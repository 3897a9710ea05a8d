"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file here is a complete statement over the landed tables
registered as views under their table names. A file may start with
``-- uses: trip_warehouse``, in which case the shared CTE chain of
``trip_warehouse.sql`` (raw, classified, silver, stg, fact) is prepended, so
the cleaning rules are stated once.
"""

from __future__ import annotations

from importlib import resources

_BASE_MARK = "-- uses: trip_warehouse"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The complete SQL statement for ``name``."""
    body = _text(name)
    if body.lstrip().startswith(_BASE_MARK):
        return _text("trip_warehouse").rstrip() + ",\n" + body.split("\n", 1)[1]
    return body


def reference_sql() -> dict[str, str]:
    """All reference statements by query name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "trip_warehouse.sql"
    )
    return {n: statement(n) for n in names}
