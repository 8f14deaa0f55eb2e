"""Run one job from the command line.

    python -m qalyze <job> <tables_dir> [--show N] [--output PATH] [--master local[8]]

The job is looked up by name in ``qalyze.plans`` and ``qalyze.streaming``; it reads the tables of
``tables_dir`` and its result is shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from qalyze.session import build_session

MODULES = ("qalyze.plans.catalog", "qalyze.plans.scrapes", "qalyze.plans.corpus", "qalyze.plans.pages",
           "qalyze.plans.retrieval", "qalyze.plans.rag", "qalyze.plans.dashboard", "qalyze.streaming.ingest",
           "qalyze.streaming.retrieval")


def find_job(name: str):
    """The public function ``name`` taking (spark, tables_dir) from one of the job modules."""
    for module_name in MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module_name:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m qalyze", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result to this Parquet folder instead of printing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master, app_name=f"qalyze-{args.job}")
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
