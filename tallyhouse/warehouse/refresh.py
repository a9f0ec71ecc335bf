"""End-to-end pipeline from landing files to position snapshots.

A run first claims the new files. Each job then reads the upstream job's commit for the run ID and commits
its output under the same ID. A job is skipped if it has no input or has already committed.
This makes restarts idempotent: unfinished runs are re-executed, and only uncommitted jobs do any work.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, lit

from tallyhouse.feeds import FEEDS, PRICES, SECURITIES, TRADES, Feed
from tallyhouse.functions.dates import first_on_or_after
from tallyhouse.operators.calendars import explode_versions_by_day
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import list_landing_files
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.bronze import (
    bronze_table,
    claim_files,
    claimed_files_table,
    get_last_claim_run,
    load_bronze,
    register_feed,
)
from tallyhouse.warehouse.cleansing import DAILY_BATCH_KEY, cleanse_unique
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import DIMENSIONS, Dimension, load_dimension
from tallyhouse.warehouse.facts import FACTS, Fact, load_fact
from tallyhouse.warehouse.housekeeping import compact_tables
from tallyhouse.warehouse.positions import load_positions
from tallyhouse.warehouse.replay import get_valid_batches
from tallyhouse.warehouse.silver import (
    get_batch_dates,
    run_audited_transform,
    silver_table,
)


def refresh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, run_date: date
) -> Warehouse:
    """Refresh the warehouse with the files that landed on or before `run_date`."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_from_listing(warehouse, list_landing_files(spark, landing_dir), run_date)
    return warehouse


def refresh_from_listing(
    warehouse: Warehouse, listing: DataFrame, run_date: date
) -> None:
    """Resume any interrupted runs, then process the new files in `listing` in a single run."""
    finished_runs = _finished_runs_folder(warehouse)
    # Runs finish in order, so only the most recent claims can be unfinished.
    unfinished_claims = takewhile(
        lambda claim: not finished_runs.has(claim.run_id),
        reversed(claimed_files_table(warehouse).commits()),
    )
    for claim in reversed(list(unfinished_claims)):
        _execute_run(warehouse, Run(claim.run_id))
    run = Run()
    if claim_files(warehouse, listing, run_date, run):
        _execute_run(warehouse, run)
        compact_tables(warehouse)


def ingest(
    warehouse: Warehouse,
    listing: DataFrame,
    run_date: date,
    feeds: Sequence[Feed] = FEEDS,
) -> Run:
    """Resume any interrupted bronze loads, then load the new files for `feeds` into bronze only.

    Custom feeds are supported. For built-in feeds, a later refresh propagates the changes downstream.
    """

    def resume_bronze_load(feed: Feed) -> None:
        register_feed(warehouse, feed)
        if previous_run := get_last_claim_run(warehouse, feed):
            load_bronze(warehouse, feed, previous_run)

    run_in_parallel(warehouse.spark, resume_bronze_load, feeds)
    run = Run()
    claim_files(warehouse, listing, run_date, run, feeds)
    run_in_parallel(
        warehouse.spark, lambda feed: load_bronze(warehouse, feed, run), feeds
    )
    return run


def _finished_runs_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, warehouse.path("control.finished_runs"))


def _has_rows(table: Table, run: Run) -> bool:
    return table.summary(run.id).get("row_count", 0) > 0


def _get_gold_batches(
    warehouse: Warehouse, target: Dimension | Fact, run: Run
) -> DataFrame | None:
    """Return the run's valid rows for a gold table, or None if there is no input.

    Silver distinguishes the literal ID UNKNOWN from null. If the target treats UNKNOWN as null, batches
    containing such an ID are cleansed again from bronze, using the same logic as a replay.
    """
    bronze = bronze_table(warehouse, target.feed)
    silver = silver_table(warehouse, target.feed)
    if target.unknown_is_null and bronze.summary(run.id).get("unknown_ids"):
        return get_valid_batches(bronze.changes(run.id), target)
    return silver.changes(run.id) if _has_rows(silver, run) else None


def _execute_run(warehouse: Warehouse, run: Run) -> None:
    def load_feed(feed: Feed) -> None:
        bronze = bronze_table(warehouse, feed)
        load_bronze(warehouse, feed, run)
        if _has_rows(bronze, run):
            run_audited_transform(
                warehouse,
                feed,
                bronze.changes(run.id),
                partial(cleanse_unique, feed=feed, per=DAILY_BATCH_KEY),
                run,
            )
        for dimension in DIMENSIONS:
            if (
                dimension.feed is feed
                and (batches := _get_gold_batches(warehouse, dimension, run))
                is not None
            ):
                load_dimension(warehouse, dimension, batches, run)

    def load_new_facts(fact: Fact) -> None:
        if (batches := _get_gold_batches(warehouse, fact, run)) is not None:
            load_fact(warehouse, fact, batches, run)

    run_in_parallel(warehouse.spark, load_feed, FEEDS)
    run_in_parallel(warehouse.spark, load_new_facts, FACTS)
    changed_dates = {
        day
        for feed in (TRADES, SECURITIES, PRICES)
        for day in get_batch_dates(silver_table(warehouse, feed), run.id)
    }
    if position_dates := sorted(changed_dates):
        load_positions(
            warehouse,
            _get_latest_price_batches(warehouse, run, position_dates),
            position_dates,
            run,
        )
    _finished_runs_folder(warehouse).write_text(run.id, "")


def _get_latest_price_batches(
    warehouse: Warehouse, run: Run, position_dates: Sequence[date]
) -> DataFrame:
    """Return the latest price batch as of each `position_date`. The batch may come from a previous run."""
    silver = silver_table(warehouse, PRICES)
    batch_start_dates = [*get_batch_dates(silver, run.id), date.max]
    batches = silver.changes(run.id).withColumn(
        "next_batch", first_on_or_after(date_add("load_date", 1), batch_start_dates)
    )
    if previous_run_ids := [
        commit.run_id for commit in silver.commits() if commit.run_id != run.id
    ]:
        previous_batch = silver.changes(previous_run_ids[-1]).filter(~col("superseded"))
        batches = batches.unionByName(
            previous_batch.withColumn("next_batch", lit(batch_start_dates[0]))
        )
    effective_dates = {
        "effective_start_date": col("load_date"),
        "effective_end_date": date_sub("next_batch", 1),
    }
    return explode_versions_by_day(
        batches.withColumns(effective_dates), position_dates, "position_date"
    )
