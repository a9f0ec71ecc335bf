"""Daily cash ledger and monthly statements per account and currency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    max_by,
    when,
)

from tallyhouse.feeds import CASH, TOTAL
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import (
    sign_by_trade_side,
    net_trade_amount,
    signed_cash_flow,
)
from tallyhouse.functions.dates import date_array, to_calendar_date
from tallyhouse.functions.decimals import ZERO, total
from tallyhouse.plans.inputs import AS_OF, load_completed_trades, open_warehouse, valid
from tallyhouse.warehouse.core import Run

_STATEMENT_COLUMNS = {
    "account_id": "string",
    "currency": "string",
    "month_start": "date",
    "opening_balance": TOTAL,
    "entries": "bigint",
    "cash_flow": TOTAL,
    "trade_flow": TOTAL,
    "closing_balance": TOTAL,
    "lowest_balance": TOTAL,
    "overdrawn_days": "int",
}


def filter_booked_transactions(cash_df: DataFrame) -> DataFrame:
    """Return successful cash transactions with a non-null account id and transaction date."""
    return cash_df.filter(
        (col("transaction_status") == "SUCCESS")
        & isnotnull("account_id")
        & isnotnull("transaction_date")
    )


def _daily_ledger_window() -> WindowSpec:
    return Window.partitionBy("account_id", "currency").orderBy("ledger_date")


def running_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger of cash transactions and trade settlements, with a running balance starting at 0.

    Entries are pre-aggregated by day, so the window processes one row per day even for high-volume accounts.
    """
    transactions_df = filter_booked_transactions(valid(spark, data_dir, CASH)).select(
        "account_id",
        "currency",
        *alias_columns(
            ledger_date=to_calendar_date("transaction_date"),
            cash_flow=signed_cash_flow(),
        ),
    )
    settlements_df = load_completed_trades(spark, data_dir).select(
        "account_id",
        *alias_columns(
            currency=col("trade_currency"),
            ledger_date=col("settlement_date"),
            trade_flow=-sign_by_trade_side(net_trade_amount()),
        ),
    )
    return (
        transactions_df.unionByName(settlements_df, allowMissingColumns=True)
        .groupBy("account_id", "currency", "ledger_date")
        .agg(
            *alias_columns(
                entries=count("*"),
                cash_flow=total("cash_flow"),
                trade_flow=total("trade_flow"),
            )
        )
        .withColumn(
            "balance",
            F.sum(col("cash_flow") + col("trade_flow")).over(_daily_ledger_window()),
        )
    )


def monthly_account_statements(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Upsert statements from January through the month of `as_of`, including inactive months, partitioned by month."""
    months = [date(as_of.year, month, 1) for month in range(1, as_of.month + 1)]
    table = open_warehouse(spark, warehouse_dir).periodic_table(
        "reports.statements", _STATEMENT_COLUMNS, "month_start"
    )
    table.upsert(statements(running_cash_balance(spark, data_dir), months), Run().id)
    return table.read()


def statements(ledger_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Aggregate a ledger by month. Lowest balance and overdrawn days use each calendar day's closing balance."""
    ledger_date = col("ledger_date")
    month = col("month_start")
    balance = col("balance")
    is_in_month = ledger_date >= month
    days_at_balance = (
        datediff(least("holds_until", last_day(month)), greatest(ledger_date, month))
        + 1
    )
    cash_flow = total("cash_flow", is_in_month)
    trade_flow = total("trade_flow", is_in_month)
    closing_balance = max_by(balance, ledger_date)
    initial_balance = when(F.min(ledger_date) > month, lit(ZERO))
    return (
        _explode_by_month(ledger_df, months)
        .groupBy("account_id", "currency", "month_start")
        .agg(
            *alias_columns(
                opening_balance=closing_balance - cash_flow - trade_flow,
                entries=F.sum(when(is_in_month, col("entries")).otherwise(0)),
                cash_flow=cash_flow,
                trade_flow=trade_flow,
                closing_balance=closing_balance,
                lowest_balance=least(F.min(balance), initial_balance),
                overdrawn_days=F.sum(when(balance < 0, days_at_balance).otherwise(0)),
            )
        )
    )


def _explode_by_month(ledger_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Explode each ledger row into one row per month its balance covers, carrying it forward to the next entry."""
    balance_end_date = coalesce(
        date_sub(lead("ledger_date").over(_daily_ledger_window()), 1), lit(date.max)
    )

    def overlaps_month(month: Column) -> Column:
        return (col("ledger_date") <= last_day(month)) & (month <= col("holds_until"))

    exploded_month = explode(F.filter(date_array(months), overlaps_month))
    return ledger_df.withColumn("holds_until", balance_end_date).withColumn(
        "month_start", exploded_month
    )
