"""Run one triplake query or job from the command line.

    python -m triplake list
    python -m triplake <query> <folder of landed tables> [--show N] [--write PATH] [--lake ROOT] [--local]
    spark-submit --py-files triplake.zip triplake/__main__.py <query> <folder> --write s3a://bucket/out/

Every public function of the plan modules that takes (spark, folder) is a
query; its result is shown, or written as Parquet to ``--write``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from triplake.plans import backfill, checking, ingestion, lakehouse, profiling, reporting, streams, summaries

PLAN_MODULES = (reporting, lakehouse, checking, profiling, ingestion, streams, backfill, summaries)


def available() -> dict[str, Callable]:
    """Query name -> function, for every public (spark, root, ...) function of the plan modules."""
    out: dict[str, Callable] = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="triplake", description="Run a triplake query or job.")
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--write", help="write the result as Parquet to this path")
    parser.add_argument("--lake", help="lake root for jobs that write (default: under spark.checkpoint.dir)")
    parser.add_argument("--local", action="store_true", help="start a local session instead of using the active one")
    args = parser.parse_args(argv)

    queries = available()
    if args.query == "list":
        for name, fn in queries.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in queries or not args.root:
        parser.error(f"unknown query {args.query!r} or missing folder; try 'list'")

    from pyspark.sql import SparkSession

    from triplake.session import LAKE_ROOT_CONF, local_session

    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    if args.lake:
        spark.conf.set(LAKE_ROOT_CONF, args.lake)
    result = queries[args.query](spark, args.root)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
