"""Bronze-to-silver steps, with each load date processed as a separate batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if, isnotnull, lit

from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRICES,
    SECURITIES,
    TRADES,
    Feed,
)
from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import timestamp
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.merge import diff_snapshots
from tallyhouse.operators.quality import (
    classify_quality,
    is_valid,
    split_valid_rejected,
)
from tallyhouse.plans.inputs import open_warehouse
from tallyhouse.sources.history import read_history
from tallyhouse.streaming.loads import consume_changes
from tallyhouse.streaming.replays import replay_rows
from tallyhouse.warehouse.cleansing import CLEANSERS, DAILY_BATCH_KEY, cleanse
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.silver import (
    load_silver,
    rejected_table,
    run_audited_transform,
    silver_table,
)


def daily_batches(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return cleansed rows per load date with data quality status and rejection reason. Nothing is persisted."""
    cleansed_df = cleanse(read_history(spark, data_dir, feed), feed, DAILY_BATCH_KEY)
    return cleansed_df.select(
        *feed.fields, "load_date", "dq_status", "rejection_reason"
    )


def customer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed customers for each load date."""
    return daily_batches(spark, data_dir, CUSTOMERS)


def account_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed accounts for each load date."""
    return daily_batches(spark, data_dir, ACCOUNTS)


def security_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed securities for each load date."""
    return daily_batches(spark, data_dir, SECURITIES)


def trade_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed trades for each load date."""
    return daily_batches(spark, data_dir, TRADES)


def cash_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed cash transactions for each load date."""
    return daily_batches(spark, data_dir, CASH)


def price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed prices for each load date."""
    return daily_batches(spark, data_dir, PRICES)


def newest_per_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest source record for each payment reference."""
    latest_df = dedup_latest(read_history(spark, data_dir, CASH), ["reference_number"])
    return latest_df.select("reference_number", CASH.key, *LINEAGE_COLUMNS)


def trade_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination table for each trade and load date."""
    valid_df, rejected_df = split_valid_rejected(trade_batches(spark, data_dir))
    routed_df = valid_df.withColumn("destination", lit("silver.trades")).unionByName(
        rejected_df.withColumn("destination", lit("rejected.trades"))
    )
    return routed_df.select(TRADES.key, "load_date", "destination")


def price_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts the silver job would log for each daily price batch."""
    input_counts = (
        read_history(spark, data_dir, PRICES)
        .groupBy("load_date")
        .agg(count("*").alias("rows_processed"))
    )
    outcome_aggs = alias_columns(
        rows_inserted=count_if(is_valid()), rows_failed=count_if(~is_valid())
    )
    return input_counts.join(
        price_batches(spark, data_dir).groupBy("load_date").agg(*outcome_aggs),
        "load_date",
    )


def _load_daily_silver(spark: SparkSession, data_dir: str, feed: Feed) -> Warehouse:
    warehouse = open_warehouse(spark, None)
    load_silver(warehouse, feed, read_history(spark, data_dir, feed), Run())
    return warehouse


def _read_quarantine(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return (
        rejected_table(warehouse, feed)
        .read()
        .select(feed.key, "load_date", "rejection_reason")
    )


def latest_trade_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after all daily loads: the latest batch's valid trades and their record hashes."""
    return (
        silver_table(_load_daily_silver(spark, data_dir, TRADES), TRADES)
        .read()
        .select(TRADES.key, "load_date", "record_hash")
    )


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table after all daily loads: the rejected customers from every batch."""
    return _read_quarantine(_load_daily_silver(spark, data_dir, CUSTOMERS), CUSTOMERS)


def strict_price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices quarantined by a stricter trial job that also rejects a close outside the day's low-high range."""
    rules = CLEANSERS[PRICES].rules() | {
        "CLOSE_OUTSIDE_RANGE": col("close_price").between(
            col("low_price"), col("high_price")
        )
    }
    warehouse = open_warehouse(spark, None)
    history = read_history(spark, data_dir, PRICES)
    run_audited_transform(
        warehouse,
        PRICES,
        history,
        lambda df: classify_quality(cleanse(df, PRICES, DAILY_BATCH_KEY), rules),
        Run(),
    )
    return _read_quarantine(warehouse, PRICES)


def streamed_account_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid accounts that silver emits to gold when it consumes the change feed as a stream."""
    history = read_history(spark, data_dir, ACCOUNTS)
    warehouse = replay_rows(
        history,
        "load_timestamp",
        lambda target, changes: consume_changes(target, ACCOUNTS, changes),
    )
    return (
        silver_table(warehouse, ACCOUNTS)
        .changes()
        .select(ACCOUNTS.key, "load_date", "account_status")
    )


def security_master_changes(
    spark: SparkSession, data_dir: str, since: date = date(2024, 4, 1)
) -> DataFrame:
    """Return securities that were added, or whose raw name, ISIN or exchange changed, on or after `since`."""
    history = read_history(spark, data_dir, SECURITIES).filter(
        isnotnull(SECURITIES.key)
    )
    previous_snapshot, current_snapshot = (
        dedup_latest(df, [SECURITIES.key])
        for df in (history.filter(col("load_timestamp") < timestamp(since)), history)
    )
    changes = diff_snapshots(
        previous_snapshot,
        current_snapshot,
        SECURITIES.key,
        ["security_name", "isin_code", "exchange_code"],
    )
    return changes.select(
        SECURITIES.key,
        "change_type",
        array_join("changed_fields", ",").alias("changed_fields"),
    )
