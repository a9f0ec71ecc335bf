"""Shared inputs and defaults for reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.feeds import TRADES, Feed
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.cleansing import get_valid_rows
from tallyhouse.warehouse.core import Warehouse

AS_OF = date(2024, 6, 25)
"""The default reporting date."""


def valid(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return the feed's current valid records by cleansing its full history as a single batch."""
    return get_valid_rows(read_history(spark, data_dir, feed), feed).selectExpr(
        *feed.fields
    )


def load_completed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current valid trades with status COMPLETED."""
    return valid(spark, data_dir, TRADES).filter(col("trade_status") == "COMPLETED")


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    """Open the warehouse at `warehouse_dir`, defaulting to a new one in the shared scratch directory."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))
