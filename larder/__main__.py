"""Run one report from the command line and write it out.

    python -m larder missing_static_prices --tables /data/tables --out /data/reports/msp
    python -m larder recipe_pool --tables /data/tables --out /data/pool --split-by country
    python -m larder inactive_skus --tables /data/tables --out /data/sheet --format csv

Under ``spark-submit`` the session comes from the submit options; run with
plain ``python`` it is a local session.  ``--checkpoint-dir`` names the shared
folder for intermediate tables when the session names none.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder import jobs
from larder.sources import sinks


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Every job of :mod:`larder.jobs` that takes ``(spark, root)``."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m larder", description=__doc__.splitlines()[0])
    names = sorted(reports())
    p.add_argument("report", choices=names, metavar="REPORT",
                   help="one of: " + ", ".join(names))
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs, or catalog:<schema>")
    p.add_argument("--out", required=True, help="folder to write the report to")
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p.add_argument("--split-by", action="append", default=[],
                   help="column to split a Parquet report by (repeatable)")
    p.add_argument("--weeks", nargs=2, metavar=("FIRST", "LAST"),
                   help="weeks whose prices the report uses, such as 2023-W32 2023-W42")
    p.add_argument("--markets", nargs="+", help="markets of the recipe pool, all if not given")
    p.add_argument("--checkpoint-dir", help="shared folder for intermediate tables")
    return p.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> str:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"larder-{args.report}").getOrCreate()
    if args.checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None)
                                    or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    report = reports()[args.report]
    choices = {name: tuple(value) for name, value in (("weeks", args.weeks), ("markets", args.markets))
               if value}
    for name in choices.keys() - inspect.signature(report).parameters.keys():
        raise SystemExit(f"{args.report} takes no --{name}")
    df = report(spark, args.tables, **choices)
    if args.format == "csv":
        return sinks.export_csv(df, args.out)
    return sinks.export_extract(df, args.out, args.split_by)


if __name__ == "__main__":
    main()
