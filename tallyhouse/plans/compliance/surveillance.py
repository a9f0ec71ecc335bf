"""Surveillance alerts for trades, deposits and accounts. Timestamps are wall-clock times; ids match exactly."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.feeds import ACCOUNTS, CASH, PRICES, TOTAL, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import is_buy, is_sell
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.decimals import relative_change
from tallyhouse.operators.calendars import (
    aggregate_trailing_window,
    build_validity_intervals,
)
from tallyhouse.operators.versions import lookup_version
from tallyhouse.plans.inputs import AS_OF, load_completed_trades, valid
from tallyhouse.plans.ledger.cash import filter_booked_transactions
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.dimensions import DIM_ACCOUNT, DIM_CUSTOMER, DIM_SECURITY
from tallyhouse.warehouse.replay import compute_replay_versions

_BLOCKED_STATUSES = ("CLOSED", "SUSPENDED")


def trades_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with its account, customer and security attributes as of the trade date.

    `blocked` flags trades whose account was closed or suspended on that date.
    """
    attributes_by_dimension = {
        DIM_ACCOUNT: {"account_status": "account_status", "customer_id": "customer_id"},
        DIM_CUSTOMER: {"customer_email": "email"},
        DIM_SECURITY: {"exchange_code": "exchange_code"},
    }
    trades_df = valid(spark, data_dir, TRADES).select(
        "trade_id",
        to_calendar_date("trade_date").alias("trade_day"),
        "account_id",
        "security_id",
    )
    for dimension, attributes in attributes_by_dimension.items():
        versions_df = compute_replay_versions(
            dimension, read_history(spark, data_dir, dimension.feed)
        )
        trades_df = lookup_version(
            trades_df, versions_df, dimension.key, "trade_day", **attributes
        )
    return trades_df.withColumn(
        "blocked", coalesce(col("account_status").isin(*_BLOCKED_STATUSES), lit(False))
    )


def off_market_trades(
    spark: SparkSession,
    data_dir: str,
    tolerance: Decimal = Decimal("0.05"),
    max_price_age_days: int = 5,
) -> DataFrame:
    """Return trades priced more than `tolerance` outside the low-high range of the latest non-stale quote.

    Each quote is exploded over the few days it is valid, which turns the as-of lookup into an equi-join.
    """
    last_valid_date = least(
        "effective_end_date", date_add("price_date", max_price_age_days)
    )
    quotes_df = (
        build_validity_intervals(
            valid(spark, data_dir, PRICES), ["security_id"], "price_date"
        )
        .withColumn(
            "age", explode(sequence(lit(0), datediff(last_valid_date, "price_date")))
        )
        .withColumns(
            {
                "day": date_add("price_date", "age"),
                "trade_currency": col("price_currency"),
            }
        )
    )
    price = col("trade_price")
    is_above = price > col("high_price") * (1 + tolerance)
    is_below = price < col("low_price") * (1 - tolerance)
    return (
        valid(spark, data_dir, TRADES)
        .withColumn("day", to_calendar_date("trade_date"))
        .join(quotes_df, ["security_id", "day", "trade_currency"])
        .filter(is_above | is_below)
        .select(
            "trade_id",
            "account_id",
            "security_id",
            "trade_date",
            "trade_price",
            "price_date",
            *alias_columns(
                side=when(is_above, "ABOVE").otherwise("BELOW"),
                deviation=relative_change(
                    price, when(is_above, col("high_price")).otherwise(col("low_price"))
                ),
            ),
        )
    )


def round_trip_trades(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return sells made within `lookback` after the same account bought the same security, with buy totals."""
    trades_df = load_completed_trades(spark, data_dir)
    position_keys = ["account_id", "security_id"]
    recent_buys_df = aggregate_trailing_window(
        trades_df, position_keys, "trade_date", lookback, is_buy(), "quantity"
    )
    return (
        trades_df.filter(is_sell())
        .join(recent_buys_df, [*position_keys, "trade_date"])
        .select(
            "trade_id",
            *position_keys,
            "trade_date",
            "quantity",
            *alias_columns(
                buys=col("events"),
                bought_quantity=col("event_total").cast(TOTAL),
                last_buy_time=col("last_event_time"),
            ),
        )
    )


def split_deposit_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 10_000,
    margin: int = 1_000,
    lookback: timedelta = timedelta(weeks=1),
    min_deposits: int = 3,
) -> DataFrame:
    """Detect structuring: flag deposits that complete a series, each within `margin` below the reporting `threshold`."""
    amount = col("amount")
    group_keys = ["account_id", "currency"]
    is_near_threshold = (
        (col("transaction_type") == "DEPOSIT")
        & (amount >= threshold - margin)
        & (amount < threshold)
    )
    deposits_df = filter_booked_transactions(valid(spark, data_dir, CASH)).filter(
        is_near_threshold
    )
    totals_df = aggregate_trailing_window(
        deposits_df, group_keys, "transaction_date", lookback, lit(True), "amount"
    )
    return deposits_df.join(
        totals_df.filter(col("events") >= min_deposits),
        [*group_keys, "transaction_date"],
    ).select(
        "reference_number",
        *group_keys,
        "transaction_date",
        *alias_columns(
            deposits=col("events"),
            total_amount=col("event_total").cast(TOTAL),
            first_deposit_time=col("first_event_time"),
        ),
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, min_idle_days: int = 90
) -> DataFrame:
    """Return active accounts with no recent trades, deposits or withdrawals. Dividends and fees are ignored."""
    as_of_date = lit(as_of)
    trades_df = load_completed_trades(spark, data_dir).select(
        "account_id", to_calendar_date("trade_date").alias("day")
    )
    transfers_df = (
        filter_booked_transactions(valid(spark, data_dir, CASH))
        .filter(col("transaction_type").isin("DEPOSIT", "WITHDRAWAL"))
        .select("account_id", to_calendar_date("transaction_date").alias("day"))
    )
    activity_df = trades_df.unionByName(transfers_df).filter(col("day") <= as_of_date)
    idle_days = datediff(as_of_date, coalesce("last_activity_date", "opened_date"))
    return (
        valid(spark, data_dir, ACCOUNTS)
        .filter((col("account_status") == "ACTIVE") & isnotnull("account_id"))
        .join(
            activity_df.groupBy("account_id").agg(
                F.max("day").alias("last_activity_date")
            ),
            "account_id",
            "left",
        )
        .filter(idle_days.isNull() | (idle_days >= min_idle_days))
        .select(
            "account_id",
            "customer_id",
            "last_activity_date",
            idle_days.alias("idle_days"),
        )
    )
