"""Run one job from the command line.

    python -m gustline --list
    python -m gustline fleet_status /data/turbines
    python -m gustline batch_score_turbines /data/turbines --output /data/out/predictions

Every job in ``gustline.plans`` that takes ``(spark, folder)`` can be named.
Without ``--output`` the first rows are shown; with it the full result is
written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import DataFrame, SparkSession

import gustline.plans


def jobs() -> dict:
    """Job name -> function, for every plan function taking (spark, folder) and returning rows."""
    found = {}
    for info in pkgutil.iter_modules(gustline.plans.__path__):
        module = importlib.import_module(f"gustline.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns_rows = signature.return_annotation in ("DataFrame", DataFrame)
            if list(signature.parameters)[:2] == ["spark", "folder"] and returns_rows:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="gustline", description="Run one gustline job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the base tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"gustline-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
