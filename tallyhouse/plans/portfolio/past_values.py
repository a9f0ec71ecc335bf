"""Historical position valuations using the latest price as of each date, with no staleness limit."""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    explode,
    get,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
)

from tallyhouse.feeds import PRICE, PRICES, TOTAL, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import signed_quantity
from tallyhouse.functions.dates import (
    date_array,
    to_calendar_date,
    business_day_index,
    weekdays,
)
from tallyhouse.functions.decimals import ZERO, rounded_product, total
from tallyhouse.operators.calendars import (
    explode_versions_by_day,
    cumulative_totals_as_of,
    build_validity_intervals,
)
from tallyhouse.operators.groups import gather, aggregate_for_skew_join
from tallyhouse.plans.inputs import AS_OF, open_warehouse, valid
from tallyhouse.warehouse.core import Run

_HOLDING_KEY = ["account_id", "security_id"]

_MONTH_END_COLUMNS = {
    "position_date": "date",
    "account_id": "string",
    "security_id": "string",
    "net_quantity": TOTAL,
    "price_date": "date",
    "market_price": PRICE,
    "market_value": TOTAL,
    "superseded": "boolean",
}


def get_month_ends(as_of: date) -> list[date]:
    """Return the year's month-end dates from January through the month of `as_of`."""
    year = as_of.year
    return [
        date(year, month, calendar.monthrange(year, month)[1])
        for month in range(1, as_of.month + 1)
    ]


def month_end_position_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = (),
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill position snapshots for `days` (default: year-to-date month ends), preserving other stored dates."""
    warehouse = open_warehouse(spark, warehouse_dir)
    days = days or get_month_ends(as_of)
    trades = valid(spark, data_dir, TRADES)
    prices = valid(spark, data_dir, PRICES)
    snapshots = (
        cumulative_totals_as_of(
            trades,
            _HOLDING_KEY,
            to_calendar_date("trade_date"),
            days,
            "position_date",
            net_quantity=signed_quantity(),
        )
        .join(
            _get_quotes_as_of(prices, days, "position_date"),
            ["security_id", "position_date"],
            "left",
        )
        .withColumn("market_price", coalesce("adjusted_close_price", lit(ZERO)))
        .withColumn(
            "market_value",
            coalesce(rounded_product("net_quantity", "unit_value"), lit(ZERO)),
        )
    )
    table = warehouse.periodic_table(
        "reports.month_end_positions", _MONTH_END_COLUMNS, "position_date"
    )
    # Write a tombstone for each backfilled date so its old rows are replaced even if it has no new ones.
    tombstones = spark.range(1).select(
        *alias_columns(position_date=explode(date_array(days)), superseded=lit(True))
    )
    table.upsert(
        snapshots.withColumn("superseded", lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        ),
        Run().id,
    )
    return table.read().drop("superseded")


def daily_account_value(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each account's value on every weekday since its first trade. `first_day` defaults to 2 January.

    Each period of constant quantity carries an array slice of the security's daily unit values. Periods are
    exploded into days only after they are co-located by account, feeding directly into partial aggregation.
    """
    days = weekdays(first_day or date(as_of.year, 1, 2), as_of)
    if not days:
        raise ValueError(f"There is no weekday to value up to {as_of}")
    first_index = col("first")
    last_index = col("last")
    is_open = col("held") != 0
    period_values = F.slice(
        "unit_values", len(days) - last_index, last_index - first_index + 1
    )
    return (
        _build_holding_periods(valid(spark, data_dir, TRADES), days)
        .join(
            _collect_unit_values(valid(spark, data_dir, PRICES), days),
            "security_id",
            "left",
        )
        .select(
            "account_id",
            "held",
            first_index,
            last_index,
            period_values.alias("unit_values"),
        )
        .transform(gather, "account_id")
        .withColumn("place", explode(sequence(first_index, last_index)))
        .withColumn("unit_value", get("unit_values", last_index - col("place")))
        .groupBy("account_id", get(date_array(days), "place").alias("value_date"))
        .agg(
            *alias_columns(
                holdings=count_if(is_open),
                unpriced_holdings=count_if(is_open & isnull("unit_value")),
                market_value=total(rounded_product("held", "unit_value")),
            )
        )
    )


def _get_quotes_as_of(
    prices: DataFrame, days: Sequence[date], date_column: str
) -> DataFrame:
    """Return each security's latest quote on or before each of `days`, with the as-of date in `date_column`."""
    unit_value = col("adjusted_close_price") * col("fx_rate_to_base")
    quotes = prices.select(
        "security_id",
        "price_date",
        "adjusted_close_price",
        unit_value.alias("unit_value"),
    )
    return explode_versions_by_day(
        build_validity_intervals(quotes, ["security_id"], "price_date"),
        days,
        date_column,
    )


def _collect_unit_values(prices: DataFrame, days: Sequence[date]) -> DataFrame:
    """Collect each security's `unit_values` for `days` in descending date order, back to its first priced day."""
    values_desc = sort_array(collect_list(struct("day", "unit_value")), asc=False)
    return aggregate_for_skew_join(
        _get_quotes_as_of(prices, days, "day"),
        ["security_id"],
        unit_values=values_desc["unit_value"],
    )


def _build_holding_periods(trades: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build periods of constant `held` quantity, from index `first` to `last` in the consecutive weekdays `days`."""
    day_index = (
        business_day_index(date_sub(to_calendar_date("trade_date"), 1))
        + 1
        - business_day_index(lit(days[0]))
    )
    holding_window = Window.partitionBy(*_HOLDING_KEY).orderBy("first")
    return (
        trades.groupBy(*_HOLDING_KEY, greatest(day_index, lit(0)).alias("first"))
        .agg(F.sum(signed_quantity()).alias("change"))
        .filter(col("first") < len(days))
        .withColumn("held", F.sum("change").over(holding_window))
        .withColumn("last", lead("first", default=len(days)).over(holding_window) - 1)
    )
