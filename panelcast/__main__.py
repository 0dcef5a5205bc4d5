"""Command line: run one named query over a folder of tables and store its result.

    python -m panelcast list
    python -m panelcast run monthly_summary /data/weather /data/out/monthly --format parquet
    python -m panelcast refresh /data/weather /data/analytics
    python -m panelcast page /data/analytics 'Marevona Bay' 2026

`run` writes the query's result as a new committed version of the table at the
output path (see panelcast.sources.tables); `refresh` runs the full refresh of
the folder's observations into the analytics folder and prints rows per table.
The session comes from spark-submit or the environment; spark.checkpoint.dir
must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from panelcast import queries
from panelcast.plans.refresh import read_page, refresh
from panelcast.sources import tables
from panelcast.sources.tables import read_table


def _named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
        and name not in {"observations", "current_history"}
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query and store its result")
    run.add_argument("query")
    run.add_argument("folder", help="folder of <table>.parquet inputs")
    run.add_argument("output", help="table path for the result")
    run.add_argument("--format", choices=["parquet", "show"], default="parquet")
    full = sub.add_parser("refresh", help="full refresh: processed table and seven summaries")
    full.add_argument("folder")
    full.add_argument("output")
    page = sub.add_parser("page", help="the dashboard charts of a city and year, from refreshed summaries")
    page.add_argument("folder", help="folder that `refresh` wrote to")
    page.add_argument("city")
    page.add_argument("year", type=int)
    args = parser.parse_args(argv)

    named = _named_queries()
    if args.command == "list":
        for name, fn in sorted(named.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"panelcast {args.command}").getOrCreate()
    if args.command == "refresh":
        refresh(queries.observations(spark, args.folder), read_table(spark, args.folder, "locations"), args.output).show(truncate=False)
        return
    if args.command == "page":
        read_page(spark, args.folder, args.city, args.year).orderBy("chart", "series", "position").show(200, truncate=False)
        return
    if args.query not in named:
        parser.error(f"unknown query {args.query!r}; see `python -m panelcast list`")
    result = named[args.query](spark, args.folder)
    if args.format == "show":
        result.show(50, truncate=False)
    else:
        version = tables.write_version(result, args.output, note=args.query)
        print(f"{args.query}: wrote version {version} under {args.output}")


if __name__ == "__main__":
    main()
