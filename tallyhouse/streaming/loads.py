"""Streaming warehouse load jobs, triggered by data arrival instead of a schedule."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.sources.landing import watch_landing_files
from tallyhouse.streaming.batches import for_each_run
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import Dimension, dimension_table, load_dimension
from tallyhouse.warehouse.housekeeping import compact_tables
from tallyhouse.warehouse.refresh import ingest, refresh_from_listing
from tallyhouse.warehouse.replay import get_valid_batches
from tallyhouse.warehouse.silver import load_silver


def ingest_on_arrival(
    warehouse: Warehouse, landing_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataStreamWriter:
    """Ingest the feeds' files into bronze as they land."""

    def ingest_and_compact(
        target: Warehouse, listing_df: DataFrame, run_date: date
    ) -> None:
        ingest(target, listing_df, run_date, feeds)
        compact_tables(target)

    return _build_landing_stream(warehouse, landing_dir, "ingest", ingest_and_compact)


def refresh_on_arrival(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Refresh the whole warehouse whenever files land."""
    return _build_landing_stream(
        warehouse, landing_dir, "refresh", refresh_from_listing
    )


def _build_landing_stream(
    warehouse: Warehouse,
    landing_dir: str,
    name: str,
    load_fn: Callable[[Warehouse, DataFrame, date], None],
) -> DataStreamWriter:
    """Build a single file-listing stream for all feeds; each feed's files are then read with its own schema.

    On a micro-batch retry the files are already claimed, so it only resumes the run that claimed them.
    """

    def process_batch(listing_df: DataFrame, _: Run) -> None:
        if latest_landing_date := listing_df.agg(
            F.max(to_calendar_date("last_modified"))
        ).first()[0]:
            load_fn(warehouse, listing_df, latest_landing_date)

    return for_each_run(
        watch_landing_files(warehouse.spark, landing_dir),
        warehouse,
        name,
        process_batch,
    )


def consume_changes(
    warehouse: Warehouse, feed: Feed, changes: DataFrame
) -> DataStreamWriter:
    """Cleanse a change stream (e.g. from a bronze table) into silver and quarantine, per load date."""
    return for_each_run(
        changes,
        warehouse,
        f"silver_{feed.name}",
        lambda batch_df, run: load_silver(warehouse, feed, batch_df, run),
    )


def maintain_dimension(
    warehouse: Warehouse, dimension: Dimension, changes: DataFrame
) -> DataStreamWriter:
    """Cleanse a change stream per load date and merge it into the dimension. Load dates must arrive in order."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        load_dimension(
            warehouse, dimension, get_valid_batches(batch_df, dimension), run
        )

    return for_each_run(
        changes,
        warehouse,
        dimension.name,
        process_batch,
        [dimension_table(warehouse, dimension)],
    )
