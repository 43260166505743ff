"""Run a job from the command line.

    python -m joinery list
    python -m joinery run JOB --data DIR [--out DIR] [--show N]

``--data`` is the folder holding the tables as ``<name>.parquet``.  With
``--out`` the job's result is written there as parquet (the folder must not
exist yet); with ``--show`` its first N rows are printed.  The Spark session
comes from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import sys

from joinery.plans import accounts, catalogue, deliveries, lines, reports, shared, sides
from joinery.streaming import joins as stream_joins
from joinery.streaming import latest
from joinery.streaming import lines as stream_lines

_MODULES = (sides, shared, lines, deliveries, accounts, reports, catalogue, stream_joins, latest, stream_lines)


def jobs() -> dict:
    """Every job of the library by name: public functions of the plan and
    streaming modules that need just ``(spark, base_dir)`` and return a DataFrame."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "base_dir")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2 and fn.__annotations__.get("return") == "DataFrame"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m joinery", description="Run a join job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="new folder to write the result to, as parquet")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    known = jobs()
    if args.command == "list":
        for name, fn in known.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known:
        print(f"unknown job {args.job!r}; see `python -m joinery list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"joinery {args.job}").getOrCreate()
    result = known[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: {spark.read.parquet(args.out).count()} rows written to {args.out}")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
