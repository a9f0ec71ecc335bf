"""Backfill the streaming jobs' tables before go-live by replaying a data directory's history.

The history is replayed chronologically in a few batches of whole days. The query is started and stopped
for each batch, so every batch after the first resumes from the checkpoint.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import CASH, CUSTOMERS, FEEDS, LINEAGE_COLUMNS, PRICES, TRADES
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.decimals import total
from tallyhouse.operators import union_all
from tallyhouse.plans.inputs import open_warehouse
from tallyhouse.sources.archive import restore_landing_files
from tallyhouse.sources.history import (
    read_history,
    read_job_events,
    read_landing_records,
)
from tallyhouse.sources.landing import get_delivered_files
from tallyhouse.streaming.batches import run_available_now
from tallyhouse.streaming.live_tables import (
    HOURLY_VOLUME,
    latest_price_table,
    find_overdue_jobs,
    read_running_positions,
    track_hourly_volume,
    track_job_timings,
    track_latest_prices,
    track_positions,
)
from tallyhouse.streaming.loads import (
    consume_changes,
    ingest_on_arrival,
    maintain_dimension,
    refresh_on_arrival,
)
from tallyhouse.streaming.pass_through import alert_table, watch_pass_through
from tallyhouse.warehouse.bronze import bronze_table
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, dimension_table
from tallyhouse.warehouse.positions import position_table
from tallyhouse.warehouse.silver import rejected_table, silver_table

NUM_REPLAY_BATCHES = 2


def split_by_date_range(
    df: DataFrame, day: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Split `df` into consecutive date ranges of roughly equal length."""
    min_date, max_date = df.agg(F.min(day), F.max(day)).first()
    if min_date is None:
        return
    num_days = (max_date - min_date).days + 1
    boundaries = sorted(
        {
            min_date + timedelta(days=num_days * i // num_batches)
            for i in range(num_batches + 1)
        }
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield df.filter((day >= lit(start)) & (day < lit(end)))


def replay_rows(
    df: DataFrame,
    arrival_col: str,
    build_writer: Callable[[Warehouse, DataFrame], DataStreamWriter],
) -> Warehouse:
    """Replay rows through a streaming job into a new warehouse, batched by the date of `arrival_col`."""
    warehouse = open_warehouse(df.sparkSession, None)
    source_table = warehouse.table("inbox.rows", dict(df.dtypes))
    for batch_df in split_by_date_range(df, to_calendar_date(arrival_col)):
        source_table.append(batch_df, Run().id)
        run_available_now(build_writer(warehouse, source_table.stream()))
    return warehouse


def replay_files(
    records: DataFrame, build_writer: Callable[[Warehouse, str], DataStreamWriter]
) -> Warehouse:
    """Replay archived files through a streaming job into a new warehouse, batched by landing date."""
    warehouse = open_warehouse(records.sparkSession, None)
    landing_dir = warehouse.path("inbox.files")
    for files_df in split_by_date_range(
        get_delivered_files(records), to_calendar_date("landing_time")
    ):
        restore_landing_files(
            records.join(files_df, "relative_path", "left_semi"), landing_dir
        )
        run_available_now(build_writer(warehouse, landing_dir))
    return warehouse


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all six feeds into bronze as their files land and return each row's business key and lineage."""
    warehouse = replay_files(read_landing_records(spark, data_dir), ingest_on_arrival)
    return union_all(
        bronze_table(warehouse, feed)
        .read()
        .select(
            lit(feed.history).alias("feed"),
            *LINEAGE_COLUMNS,
            col(feed.key).alias("business_id"),
            "updated_at",
            "record_hash",
            "load_date",
        )
        for feed in FEEDS
    )


def stream_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the whole warehouse from landing files and return position snapshot totals per day and account."""
    warehouse = replay_files(read_landing_records(spark, data_dir), refresh_on_arrival)
    sum_exprs = (
        total(name).alias(name)
        for name in ("market_value", "cost_basis_amount", "unrealized_gain_loss")
    )
    return (
        position_table(warehouse)
        .read()
        .groupBy("position_date", "account_id")
        .agg(count("*").alias("positions"), *sum_exprs)
    )


def stream_changes_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse cash rows as they arrive and return the valid and rejected rows written by each daily batch."""
    cash_df = read_history(spark, data_dir, CASH)
    warehouse = replay_rows(
        cash_df,
        "load_timestamp",
        lambda target, changes: consume_changes(target, CASH, changes),
    )
    processed_df = (
        silver_table(warehouse, CASH)
        .changes()
        .unionByName(rejected_table(warehouse, CASH).read(), allowMissingColumns=True)
    )
    return processed_df.select(
        "load_date",
        "cash_transaction_id",
        "account_id",
        "reference_number",
        "transaction_type",
        "transaction_status",
        "amount",
        "fee_amount",
        "currency",
        "dq_status",
        "rejection_reason",
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the customer dimension from a change stream and return all row versions."""
    customers_df = read_history(spark, data_dir, CUSTOMERS)
    warehouse = replay_rows(
        customers_df,
        "load_timestamp",
        lambda target, changes: maintain_dimension(target, DIM_CUSTOMER, changes),
    )
    return (
        dimension_table(warehouse, DIM_CUSTOMER)
        .read()
        .drop("customer_type", "phone_number", "tax_identifier")
    )


def stream_running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running position quantities, retracting the earlier version of each corrected trade."""
    return read_running_positions(
        replay_rows(
            read_history(spark, data_dir, TRADES), "load_timestamp", track_positions
        )
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid price per security. Out-of-order or invalid quotes never overwrite it."""
    warehouse = replay_rows(
        read_history(spark, data_dir, PRICES), "load_timestamp", track_latest_prices
    )
    return latest_price_table(warehouse).read()


def stream_hourly_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trade counts and quantities per security and hour, accepting rows up to a week late."""
    warehouse = replay_rows(
        read_history(spark, data_dir, TRADES), "load_timestamp", track_hourly_volume
    )
    return HOURLY_VOLUME.totals_table(warehouse).read()


def stream_pass_through_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withdrawals of 90% to 100% of a large deposit made in the preceding 24 hours."""
    return alert_table(
        replay_rows(
            read_history(spark, data_dir, CASH), "load_timestamp", watch_pass_through
        )
    ).read()


def stream_overdue_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load jobs that did not end within five minutes of starting."""
    return find_overdue_jobs(
        replay_rows(read_job_events(spark, data_dir), "event_time", track_job_timings)
    )
