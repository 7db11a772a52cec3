"""Command line: list the jobs over a data folder, or run one and save or show its result.

    python -m regmarket list
    python -m regmarket run top_brands_monthly --data /data/norvana --show 20
    python -m regmarket run brand_totals --data /data/norvana --out /data/out/brand_totals --format csv

A job is any public function of the ``plans`` modules whose first two
parameters are the session and the data folder; its other parameters keep
their defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regmarket.plans import dashboard, feed, ingest, market, refresh, stored

_MODULES = (dashboard, feed, ingest, market, refresh, stored)
_SUFFIX = "_job"


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job over a data folder, by name (a trailing '_job' is dropped from the name)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "folder"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                continue
            found[name.removesuffix(_SUFFIX)] = fn
    return dict(sorted(found.items()))


def run(spark: SparkSession, name: str, folder: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run one job; with ``out`` its result is written there (replacing what is there)."""
    table = jobs()
    if name not in table:
        raise SystemExit(f"unknown job {name!r}; see 'python -m regmarket list'")
    result = table[name](spark, folder)
    if out:
        if fmt == "csv":
            from regmarket.sources import storage
            storage.write_csv(result, out)
        else:
            result.write.mode("overwrite").parquet(out)
    return result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m regmarket", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    go = sub.add_parser("run", help="run one job")
    go.add_argument("name")
    go.add_argument("--data", required=True, help="folder holding the <table>.parquet tables")
    go.add_argument("--out", help="write the result here")
    go.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    go.add_argument("--show", type=int, default=0, help="print this many rows")
    go.add_argument("--master", default=None, help="Spark master when no cluster session is configured")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    from regmarket.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = run(spark, args.name, args.data, args.out, args.format)
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.out:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
