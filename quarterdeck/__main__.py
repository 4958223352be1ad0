"""Run one job from the command line.

    python -m quarterdeck <job> <raw_dir> [--out PATH] [--show N]

``raw_dir`` holds the raw tables as ``<name>.parquet``. With ``--out`` the
result is written there as Parquet; otherwise the first ``--show`` rows are
printed. ``python -m quarterdeck --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quarterdeck.plans import analysis, incremental, ingest, landed, medallion, risk

_MODULES = (medallion, analysis, ingest, landed, incremental, risk)
_ALIASES = {"quarterly_summary_job": "quarterly_summary", "period_averages_job": "period_averages"}
# Readers of single raw tables, not jobs.
_READERS = {"filings", "api_pages", "landing_lines"}


def jobs() -> dict:
    """Every public ``(spark, raw_dir)`` job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _READERS or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "raw_dir"]:
                found[_ALIASES.get(name, name)] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarterdeck")
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for n, fn in registry.items():
            print(f"{n}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing raw_dir")
    spark = SparkSession.builder.appName(f"quarterdeck-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.raw_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
