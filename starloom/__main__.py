"""Command line: run the scheduled warehouse refresh, or write one job's output.

    python -m starloom refresh --feeds DIR --warehouse DIR [--prefix NAME]
    python -m starloom run JOB --source DIR --out DIR
    python -m starloom list

``refresh`` loads the CSV feeds through bronze, silver and gold into layer
tables under ``--warehouse`` and runs every quality check; it prints the
run's audit.  ``run`` writes the result of one named job over the feed
tables in ``--source`` as Parquet to ``--out``.  Spark settings come from
the usual places (spark-submit, spark-defaults.conf); ``--master`` is only
for running without spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from starloom import jobs
from starloom.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument("--master", default=None, help="Spark master when not using spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load feeds through every layer and run the checks")
    refresh.add_argument("--feeds", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--prefix", default="starloom")
    refresh.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None,
                         help="load time (ISO format) stamped on every row; default: now")
    run = sub.add_parser("run", help="write one job's result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--source", required=True)
    run.add_argument("--out", required=True)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master) if args.master else build_session()
    if args.command == "refresh":
        from starloom.plans.loads import audit_rows, refresh_warehouse
        from starloom.sources.layers import LayerStore

        store = LayerStore(spark, args.warehouse, prefix=args.prefix)
        audit, _ = refresh_warehouse(spark, args.feeds, store, args.as_of or dt.datetime.now())
        audit_rows(audit, ["layer", "table", "rows", "rejected", "status", "seconds"]).show(50, False)
        return 0
    getattr(jobs, args.job)(spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
