"""Account-level return and risk metrics."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    dayofyear,
    exp,
    expr,
    flatten,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    signum,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.feeds import PRICES, TOTAL, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import is_buy, is_sell, signed_quantity
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.decimals import ZERO, total
from tallyhouse.functions.solvers import bisect_root
from tallyhouse.operators.calendars import (
    explode_versions_by_day,
    build_validity_intervals,
)
from tallyhouse.operators.groups import aggregate_for_skew_join
from tallyhouse.operators.growth import compute_time_weighted_growth
from tallyhouse.plans.inputs import AS_OF, load_completed_trades, valid
from tallyhouse.plans.markets.returns import compute_daily_returns
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.valuation import (
    QUOTE_COLUMNS,
    get_latest_prices,
    build_priced_holdings,
    value_positions,
)

# The tail is the worst 1/N of the scenario days; N = 20 gives 95% confidence.
_VAR_TAIL_DENOMINATOR = 20

_DAYS_PER_BLOCK = 32

# The solver searches for the daily rate of return within +/- this limit.
_DAILY_RATE_LIMIT = 0.02


def _compute_scenario_pnl(positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Return each account's position count (`positions`) and daily scenario P&L (`profits`).

    Only days on which at least one of the positions has a return are included. Returns are pivoted into blocks
    of days, with one column per day, so positions are joined and aggregated once per block instead of once per
    day. Partial aggregation still spreads a skewed account across tasks.
    """
    day_columns = [f"day_{slot}" for slot in range(_DAYS_PER_BLOCK)]
    epoch_day = unix_date("price_date")
    pivoted_returns = (
        returns.withColumns(
            {
                "block": floor(epoch_day / _DAYS_PER_BLOCK),
                "slot": pmod(epoch_day, lit(_DAYS_PER_BLOCK)),
            }
        )
        .groupBy("security_id", "block")
        .agg(
            *(
                expr(f"max(if(slot = {slot}, price_return, null)) as {name}")
                for slot, name in enumerate(day_columns)
            )
        )
    )
    scenario_pnl = (
        positions.join(pivoted_returns, "security_id")
        .groupBy("account_id", "block")
        .agg(*(expr(f"sum(market_value * {name}) as {name}") for name in day_columns))
        .groupBy("account_id")
        .agg(flatten(collect_list(array_compact(array(*day_columns)))).alias("profits"))
    )
    position_counts = positions.groupBy("account_id").agg(count("*").alias("positions"))
    return position_counts.join(scenario_pnl, "account_id", "left").withColumn(
        "profits", coalesce("profits", array())
    )


def account_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute one-day 95% value at risk and expected shortfall by historical simulation on current positions."""
    prices = checkpoint(
        valid(spark, data_dir, PRICES).select(
            "security_id", "price_date", *QUOTE_COLUMNS
        )
    )
    returns = checkpoint(
        compute_daily_returns(prices).filter(col("price_date") <= lit(as_of))
    )
    scenario_count = returns.select("price_date").distinct().count()
    valuations = value_positions(
        build_priced_holdings(valid(spark, data_dir, TRADES), prices)
    )
    positions = checkpoint(
        valuations.select(
            "account_id", "security_id", col("market_value").cast("double")
        )
    )
    zero_padding = array_repeat(lit(0.0), scenario_count - size("profits"))
    tail = F.slice(
        sort_array(concat("profits", zero_padding)),
        1,
        math.ceil(scenario_count / _VAR_TAIL_DENOMINATOR),
    )
    tail_loss = aggregate("tail", lit(0.0), lambda acc, pnl: acc - pnl)
    return (
        _compute_scenario_pnl(positions.filter(col("market_value") != 0), returns)
        .withColumn("tail", tail)
        .select(
            "account_id",
            "positions",
            *alias_columns(
                value_at_risk=0.0 - array_max("tail"),
                expected_shortfall=try_divide(tail_loss, size("tail")),
            ),
        )
    )


def money_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the year-to-date daily internal rate of return (IRR) per account and currency.

    Purchases count as contributions and sales as withdrawals. Remaining holdings are liquidated on `as_of` at
    the latest price. Unpriced securities are excluded. The rate is null unless it is bracketed by +/-2% per day.
    """
    trades, prices = _read_year_to_date(spark, data_dir, as_of)
    low, high = -_DAILY_RATE_LIMIT, _DAILY_RATE_LIMIT
    sign_at_low, sign_at_high = (
        signum(_future_value(lit(rate))) for rate in (low, high)
    )
    rate = bisect_root(_future_value, col("rising"), low, high, tolerance=1e-11)
    return (
        _aggregate_cash_flows(
            trades.join(get_latest_prices(prices), "security_id"), as_of
        )
        .withColumn("rising", when(sign_at_low * sign_at_high < 0, sign_at_low < 0))
        .withColumn("daily_rate", when(isnotnull("rising"), rate))
        .select(
            "account_id",
            "trade_currency",
            "trades",
            col("closing_value").cast(TOTAL),
            "daily_rate",
        )
    )


def time_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compound each account's year-to-date daily returns, removing the effect of cash flow timing.

    A day's start value is the previous day's market value plus purchases; its end value is its own market value
    plus sales. A day counts as invested if both are positive. `growth_factor` is the product of end / start over
    invested days, and `daily_factor` is the geometric mean. Uses the same trades as `money_weighted_return`.
    """
    portfolio_keys = ["account_id", "trade_currency"]
    days = [
        as_of - timedelta(days=offset) for offset in range(as_of.timetuple().tm_yday)
    ]
    holding_periods = _build_priced_holding_periods(
        *_read_year_to_date(spark, data_dir, as_of), days
    )
    return compute_time_weighted_growth(
        holding_periods, portfolio_keys, len(days)
    ).select(
        *portfolio_keys,
        "trades",
        "invested_days",
        *alias_columns(
            growth_factor=exp("log_growth"),
            daily_factor=exp(try_divide("log_growth", "invested_days")),
        ),
    )


def _read_year_to_date(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Read year-to-date completed trades and the full price history up to `as_of`."""
    end_date = lit(as_of)
    trades = load_completed_trades(spark, data_dir).filter(
        to_calendar_date("trade_date").between(trunc(end_date, "year"), end_date)
    )
    return trades, valid(spark, data_dir, PRICES).filter(col("price_date") <= end_date)


def _to_micros(price_column: str) -> Column:
    """Scale a price to integer millionths, as Spark rounds wide decimal products and offsetting amounts must net to 0."""
    return (col(price_column) * 1_000_000).cast("decimal(18,0)")


def _build_priced_holding_periods(
    trades: DataFrame, prices: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build periods of constant quantity (`held`), each starting on day of year `first`, with amounts in micros.

    Each period carries its slice of the security's daily `prices` as an array. A security's first price is
    backfilled to earlier days, and securities with no prices are excluded.
    """
    is_first_price = (
        lag("price_date")
        .over(Window.partitionBy("security_id").orderBy("price_date"))
        .isNull()
    )
    price_intervals = build_validity_intervals(
        prices, ["security_id"], "price_date"
    ).withColumn(
        "effective_start_date",
        when(is_first_price, lit(min(days))).otherwise(col("price_date")),
    )
    price_micros = _to_micros("adjusted_close_price").cast("bigint")
    prices_by_day = sort_array(collect_list(struct("day", price_micros.alias("price"))))
    daily_prices = aggregate_for_skew_join(
        explode_versions_by_day(price_intervals, days, "day"),
        ["security_id"],
        prices=prices_by_day["price"],
    )

    holding_keys = ["account_id", "trade_currency", "security_id"]
    amount = col("quantity") * _to_micros("trade_price")
    flow_aggs = {
        "trades": count("*"),
        "purchases": total(amount, is_buy()),
        "sales": total(amount, is_sell()),
    }
    holding_window = Window.partitionBy(*holding_keys).orderBy("first")
    return (
        trades.groupBy(
            *holding_keys, dayofyear(to_calendar_date("trade_date")).alias("first")
        )
        .agg(*alias_columns(change=F.sum(signed_quantity()), **flow_aggs))
        .withColumn("held", F.sum("change").over(holding_window))
        .withColumn(
            "days",
            lead("first", default=len(days) + 1).over(holding_window) - col("first"),
        )
        .join(daily_prices, "security_id")
        .withColumn("prices", F.slice("prices", col("first"), col("days")))
    )


def _aggregate_cash_flows(priced_trades: DataFrame, as_of: date) -> DataFrame:
    """Return each prior day's net cash flow and age, plus the `final_flow` on `as_of`, per account and currency."""
    daily_groups = priced_trades.groupBy(
        "account_id",
        "trade_currency",
        datediff(lit(as_of), to_calendar_date("trade_date")).alias("age"),
    )
    daily_flows = daily_groups.agg(
        *alias_columns(
            trades=count("*"),
            flow=-F.sum(signed_quantity() * col("trade_price")),
            worth=F.sum(signed_quantity() * col("adjusted_close_price")),
        )
    )
    is_before_as_of = col("age") > 0
    dated_flow = struct("age", col("flow").cast("double").alias("flow"))
    closing_value = F.round(F.sum("worth"), 4)
    as_of_flow = F.sum(when(is_before_as_of, lit(ZERO)).otherwise(col("flow")))
    # Add as decimals so that offsetting flows net to exactly 0.
    final_flow = closing_value.cast("decimal(37,10)") + as_of_flow.cast(
        "decimal(37,10)"
    )
    return daily_flows.groupBy("account_id", "trade_currency").agg(
        *alias_columns(
            trades=F.sum("trades"),
            closing_value=closing_value,
            earlier_flows=sort_array(collect_list(when(is_before_as_of, dated_flow))),
            final_flow=final_flow.cast("double"),
        )
    )


def _future_value(rate: Column) -> Column:
    """Sum all cash flows, compounded at the daily `rate` to the date of the final flow."""

    def add_compounded_flow(acc: Column, cash_flow: Column) -> Column:
        return acc + cash_flow["flow"] * F.pow(1 + rate, cash_flow["age"])

    return aggregate("earlier_flows", col("final_flow"), add_compounded_flow)
