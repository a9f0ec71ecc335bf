"""Cleanse a feed's full history and load it into the silver layer as a single batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    FEEDS,
    PRICES,
    SECURITIES,
    TRADES,
    Feed,
)
from tallyhouse.plans.inputs import open_warehouse
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.silver import load_silver, rejected_table, silver_table


def cleanse_history(warehouse: Warehouse, data_dir: str, feed: Feed, run: Run) -> None:
    """Run the feed's silver job on its full history as one batch, using the run's start date as `load_date`."""
    history = read_history(warehouse.spark, data_dir, feed)
    load_silver(
        warehouse,
        feed,
        history.withColumn("load_date", lit(run.started_at.date())),
        run,
    )


def run_silver_load(
    spark: SparkSession, data_dir: str, feed: Feed, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a feed's silver and quarantine tables, and return the rows written to either."""
    warehouse = open_warehouse(spark, warehouse_dir)
    run = Run()
    cleanse_history(warehouse, data_dir, feed, run)
    valid, rejected = (
        get_table(warehouse, feed).changes(run.id)
        for get_table in (silver_table, rejected_table)
    )
    return valid.unionByName(rejected, allowMissingColumns=True).select(
        *feed.fields, "dq_status", "rejection_reason"
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per customer (by tax id, falling back to email), validating email, phone and tax id."""
    return run_silver_load(spark, data_dir, CUSTOMERS)


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per account number, validating currency, dates and account number."""
    return run_silver_load(spark, data_dir, ACCOUNTS)


def silver_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per ISIN, validating codes, face value and bond maturity."""
    return run_silver_load(spark, data_dir, SECURITIES)


def silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each trade, validating it against eight data quality rules."""
    return run_silver_load(spark, data_dir, TRADES)


def silver_cash_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per payment reference, validating currency, amount and status."""
    return run_silver_load(spark, data_dir, CASH)


def silver_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest quote per security and date, validating prices and exchange rate."""
    return run_silver_load(spark, data_dir, PRICES)


def audited_silver_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all six silver jobs and return their audit log entries.

    `rows_dropped` counts superseded versions and duplicates, which are neither loaded nor quarantined.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    run = Run()
    run_in_parallel(
        spark, lambda feed: cleanse_history(warehouse, data_dir, feed, run), FEEDS
    )
    feed_name = coalesce(
        *(
            when(col("target_object") == f"silver.{feed.name}", feed.history)
            for feed in FEEDS
        )
    )
    rows_dropped = col("rows_processed") - col("rows_inserted") - col("rows_failed")
    return (
        warehouse.log.read()
        .filter(col("load_batch_id") == run.id)
        .select(
            feed_name.alias("feed"),
            "job_id",
            "layer_name",
            "job_status",
            "start_time",
            "end_time",
            "rows_processed",
            "rows_inserted",
            "rows_failed",
            rows_dropped.alias("rows_dropped"),
        )
    )
