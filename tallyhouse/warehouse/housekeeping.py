"""Utilities for inspecting a warehouse and maintaining it between runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.feeds import FEEDS, LINEAGE_COLUMNS, TIMESTAMP, Feed
from tallyhouse.functions import alias_columns
from tallyhouse.operators import union_all
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.tables import COMPACTION_THRESHOLD, Table
from tallyhouse.warehouse.bronze import (
    bronze_table,
    claimed_files_table,
    list_feeds,
    unparsable_table,
)
from tallyhouse.warehouse.core import Warehouse
from tallyhouse.warehouse.dimensions import DIMENSIONS, dimension_table
from tallyhouse.warehouse.facts import FACTS, fact_table
from tallyhouse.warehouse.positions import FACT_POSITION, holdings_table, position_table
from tallyhouse.warehouse.quarantine import released_table
from tallyhouse.warehouse.silver import rejected_table, silver_table


def get_data_tables(warehouse: Warehouse) -> dict[tuple[str, str], Table]:
    """Return the 24 tables that hold feed data, keyed by layer and name."""
    table_factories = {
        "bronze": bronze_table,
        "silver": silver_table,
        "rejected": rejected_table,
    }
    tables = {
        (layer, feed.name): factory(warehouse, feed)
        for layer, factory in table_factories.items()
        for feed in FEEDS
    }
    tables |= {
        ("gold", dimension.name): dimension_table(warehouse, dimension)
        for dimension in DIMENSIONS
    }
    tables |= {("gold", fact.name): fact_table(warehouse, fact) for fact in FACTS}
    return tables | {("gold", FACT_POSITION): position_table(warehouse)}


def get_all_tables(warehouse: Warehouse) -> dict[tuple[str, str], Table]:
    """Return the data tables, the bronze tables of additional feeds, and the unparsable and released tables."""
    table_factories = {"bronze": bronze_table, "unparsable": unparsable_table}
    feeds = list_feeds(warehouse)
    tables = {
        (layer, feed.name): factory(warehouse, feed)
        for layer, factory in table_factories.items()
        for feed in feeds
    }
    released_tables = {
        ("released", dimension.feed.name): released_table(warehouse, dimension.feed)
        for dimension in DIMENSIONS
    }
    return get_data_tables(warehouse) | tables | released_tables


def count_table_rows(tables: Mapping[tuple[str, str], Table]) -> DataFrame:
    """Return the current row count of each table."""
    return union_all(
        table.read().select(
            *alias_columns(
                layer=lit(layer.upper()), table_name=lit(name), row_count=count("*")
            )
        )
        for (layer, name), table in tables.items()
    )


def skipped_records(warehouse: Warehouse) -> DataFrame:
    """Return records that failed type conversion, with their `feed`, source file and row, invalid field and job."""
    return union_all(
        unparsable_table(warehouse, feed)
        .read()
        .select(lit(feed.name).alias("feed"), "*")
        for feed in list_feeds(warehouse)
    )


def summarise_skipped_records(warehouse: Warehouse) -> DataFrame:
    """Count skipped records by feed and invalid field, and include the source location of the latest one."""
    latest_error = F.max(struct("load_date", *LINEAGE_COLUMNS, "error_value"))
    error_summary = (
        skipped_records(warehouse)
        .groupBy("feed", "error_field")
        .agg(*alias_columns(records=count("*"), latest=latest_error))
    )
    return error_summary.select("feed", "error_field", "records", "latest.*")


def register_views(warehouse: Warehouse) -> None:
    """Register current table snapshots as `<layer>_<name>` temp views, plus `job_log` and `skipped_records`."""
    for (layer, name), table in get_all_tables(warehouse).items():
        table.read().createOrReplaceTempView(f"{layer}_{name}")
    warehouse.log.read().createOrReplaceTempView("job_log")
    skipped_records(warehouse).createOrReplaceTempView("skipped_records")


def export_history(warehouse: Warehouse, data_dir: str) -> None:
    """Export the full bronze history and the job events to a new data directory for reporting."""

    def export_feed(feed: Feed) -> None:
        load_timestamp = col("load_date").cast(TIMESTAMP).alias("load_timestamp")
        rows = (
            bronze_table(warehouse, feed)
            .changes()
            .select(*feed.fields, *LINEAGE_COLUMNS, load_timestamp)
        )
        rows.write.parquet(f"{data_dir}/{feed.history}.parquet")

    run_in_parallel(warehouse.spark, export_feed, FEEDS)
    warehouse.log.events().write.parquet(f"{data_dir}/job_events.parquet")


def compact_tables(
    warehouse: Warehouse, min_commits: int = COMPACTION_THRESHOLD
) -> None:
    """Compact small recent commits in tables that meet the threshold. Must not run concurrently with a load."""
    tables = [
        *get_all_tables(warehouse).values(),
        claimed_files_table(warehouse),
        holdings_table(warehouse),
    ]
    run_in_parallel(warehouse.spark, lambda table: table.compact(min_commits), tables)
