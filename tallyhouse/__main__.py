"""Run the warehouse from the command line."""

import argparse
import json
from collections.abc import Sequence
from datetime import date
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.catalog import catalog
from tallyhouse.feeds import Feed
from tallyhouse.session import build_session
from tallyhouse.sources.landing import list_landing_files
from tallyhouse.streaming.loads import refresh_on_arrival
from tallyhouse.warehouse.audit import utc_now
from tallyhouse.warehouse.bronze import list_feeds, register_feed
from tallyhouse.warehouse.core import Warehouse
from tallyhouse.warehouse.housekeeping import (
    get_all_tables,
    compact_tables,
    export_history,
    register_views,
    summarise_skipped_records,
    count_table_rows,
)
from tallyhouse.warehouse.refresh import ingest, refresh

_MAX_DISPLAY_ROWS = 50


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    refresh_parser = add_command(
        "refresh",
        "load new files and take them through to positions",
        "landing",
        "warehouse",
    )
    refresh_parser.add_argument(
        "--date", type=date.fromisoformat, help="run date (default: today in UTC)"
    )
    ingest_parser = add_command(
        "ingest",
        "load new files into bronze only, added feeds too",
        "landing",
        "warehouse",
    )
    ingest_parser.add_argument(
        "--add-feed",
        type=Path,
        metavar="JSON_FILE",
        help="the settings of a feed to add first",
    )
    watch_parser = add_command(
        "watch", "keep refreshing as files land", "landing", "warehouse"
    )
    watch_parser.add_argument(
        "--every", default="2 minutes", help="how often to look for files"
    )
    add_command(
        "status",
        "show table sizes, the latest jobs and why records were skipped",
        "warehouse",
    )
    add_command("compact", "merge the commits of tables that have many", "warehouse")
    add_command(
        "sql", "query the tables, such as gold_fact_trade", "warehouse"
    ).add_argument("statement")
    add_command(
        "export",
        "write the warehouse's history as a new data folder for the reports",
        "warehouse",
        "data",
    )
    add_command("list", "list the jobs and reports")
    run_parser = add_command("run", "run a job or report over a data folder", "data")
    run_parser.add_argument("name", choices=catalog(), metavar="NAME")
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="reporting date, for the jobs that have one",
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write Parquet here instead of showing the first rows",
    )
    return parser


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        getattr(args, "as_of", None)
        and "as_of" not in signature(catalog()[args.name]).parameters
    ):
        parser.error(f"{args.name} has no reporting date")
    if args.command == "list":
        for name, func in sorted(catalog().items()):
            print(f"{name:32} {func.__doc__.splitlines()[0]}")
        return

    spark = build_session()
    match args.command:
        case "refresh":
            refresh(spark, args.landing, args.warehouse, args.date or utc_now().date())
        case "ingest":
            warehouse = Warehouse(spark, args.warehouse)
            if args.add_feed:
                register_feed(warehouse, Feed(**json.loads(args.add_feed.read_text())))
            ingest(
                warehouse,
                list_landing_files(spark, args.landing),
                utc_now().date(),
                list_feeds(warehouse),
            )
        case "watch":
            stream_writer = refresh_on_arrival(
                Warehouse(spark, args.warehouse), args.landing
            )
            stream_writer.trigger(processingTime=args.every).start().awaitTermination()
        case "status":
            warehouse = Warehouse(spark, args.warehouse)
            _show(
                count_table_rows(get_all_tables(warehouse)).orderBy(
                    "layer", "table_name"
                )
            )
            _show(
                warehouse.log.read()
                .orderBy("start_time", ascending=False)
                .drop("job_id", "layer_name")
            )
            _show(
                summarise_skipped_records(warehouse).orderBy("records", ascending=False)
            )
        case "compact":
            compact_tables(Warehouse(spark, args.warehouse))
        case "sql":
            register_views(Warehouse(spark, args.warehouse))
            _show(spark.sql(args.statement))
        case "export":
            export_history(Warehouse(spark, args.warehouse), args.data)
        case "run":
            options = {"as_of": args.as_of} if args.as_of else {}
            result_df = catalog()[args.name](spark, args.data, **options)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                _show(result_df)


if __name__ == "__main__":
    main()
