"""Run a named job from the command line.

    python -m shopvalue --list
    python -m shopvalue rfm /data/retail --show 20
    python -m shopvalue clv_batch_run /data/retail --output /data/out/scored

The data folder holds ``invoice_lines``, ``invoice_files`` and
``segment_export`` as Parquet.  Without ``--master`` the session takes its
master from the environment (``spark-submit``).
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame

from shopvalue import jobs
from shopvalue.session import build_session


def available_jobs() -> dict:
    """Functions of :mod:`shopvalue.jobs` taking ``(spark, data_dir)`` and returning a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        returns = sig.return_annotation
        if list(sig.parameters) == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopvalue", description="Run a customer-value job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
