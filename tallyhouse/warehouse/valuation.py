"""Compute position valuations from trades and prices.

All trades are included regardless of status, and flat and short positions are retained. Market value is converted
at the price's exchange rate; cost is not. Each measure is rounded once, and is null if it overflows its type.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tallyhouse.feeds import AMOUNT, PERCENT, PRICE
from tallyhouse.functions.amounts import is_buy, is_sell, rounded_trade_value
from tallyhouse.functions.decimals import ZERO
from tallyhouse.functions.ratios import Ratio, evaluate_exact
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.session import materialise

QUOTE_COLUMNS = ("adjusted_close_price", "price_currency", "fx_rate_to_base")

POSITION_MEASURES = {
    "total_buy_quantity": AMOUNT,
    "total_sell_quantity": AMOUNT,
    "net_quantity": AMOUNT,
    "average_buy_price": PRICE,
    "cost_basis_amount": AMOUNT,
    "market_price": PRICE,
    "market_value": AMOUNT,
    "unrealized_gain_loss": AMOUNT,
    "unrealized_gain_loss_pct": PERCENT,
    "portfolio_weight_pct": PERCENT,
    "base_currency": "string",
}

# A holding's exact value has scale 18 and up to 74 digits, so it is split into five 17-digit parts for Spark to sum.
_VALUE_DECIMALS = 18
_PART_BASE = 10**17
_VALUE_PARTS = {f"part{index}": "decimal(18,0)" for index in range(5)}

_COMPUTED_MEASURES = (
    "average_buy_price",
    "cost_basis_amount",
    "market_value",
    "unrealized_gain_loss",
    "unrealized_gain_loss_pct",
)


def holding_terms() -> dict[str, Column]:
    """Return expressions for each trade's contribution to quantity `bought`, quantity `sold` and amount `paid`."""
    zero = lit(ZERO)
    return {
        "bought": when(is_buy(), col("quantity")).otherwise(zero),
        "sold": when(is_sell(), col("quantity")).otherwise(zero),
        "paid": when(is_buy(), rounded_trade_value()).otherwise(zero),
    }


def aggregate_position_quantities(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the `holding_terms` expressions, grouped by `keys`."""
    return trades.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in holding_terms().items())
    )


def get_latest_prices(prices: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest quote for each security. There is no cut-off date, so future-dated quotes are included."""
    keys = ["security_id", *per]
    return first_per_key(
        prices.select(*keys, "price_date", *QUOTE_COLUMNS), keys, [desc("price_date")]
    )


def value_positions(holdings: DataFrame) -> DataFrame:
    """Add all measures except portfolio weight. `holdings` must include the quote columns (null if unpriced)."""
    computed_struct = evaluate_exact(
        _compute_measures,
        [col("paid"), *_market_value_inputs()],
        {name: POSITION_MEASURES[name] for name in _COMPUTED_MEASURES},
    )
    base_measures = {
        "total_buy_quantity": col("bought").try_cast(AMOUNT),
        "total_sell_quantity": col("sold").try_cast(AMOUNT),
        "net_quantity": (col("bought") - col("sold")).try_cast(AMOUNT),
        "market_price": _market_price(),
        "base_currency": col("price_currency"),
    }
    measures = base_measures | {
        name: col("_computed")[name] for name in _COMPUTED_MEASURES
    }
    return (
        holdings.withColumn("_computed", computed_struct)
        .withColumns(measures)
        .drop("_computed")
    )


def with_portfolio_weight(
    holdings: DataFrame, portfolio_keys: Sequence[str]
) -> DataFrame:
    """Add each holding's percentage of its portfolio's net market value, or null if that value is 0.

    Totals are joined back rather than computed over a window, to avoid partition skew from omnibus accounts.
    """
    valued_df = materialise(
        holdings.withColumn(
            "_value",
            evaluate_exact(_split_market_value, _market_value_inputs(), _VALUE_PARTS),
        )
    )
    holding_parts = [col("_value")[part] for part in _VALUE_PARTS]
    totals = {
        f"_total_{part}": F.sum(value)
        for part, value in zip(_VALUE_PARTS, holding_parts)
    }
    weight = evaluate_exact(
        _compute_weight, [*holding_parts, *map(col, totals)], {"weight": PERCENT}
    )["weight"]
    with_totals_df = with_group_totals(valued_df, portfolio_keys, **totals)
    return with_totals_df.withColumn("portfolio_weight_pct", weight).drop(
        "_value", *totals
    )


def _market_price() -> Column:
    return coalesce("adjusted_close_price", lit(ZERO))


def _market_value_inputs() -> list[Column]:
    return [
        col("bought"),
        col("sold"),
        _market_price(),
        coalesce("fx_rate_to_base", lit(1)),
    ]


def _compute_measures(
    paid: Ratio, bought: Ratio, sold: Ratio, price: Ratio, rate: Ratio
) -> dict[str, Ratio]:
    net_quantity = bought - sold
    avg_price = paid / bought
    cost_basis = net_quantity * avg_price
    market_value = net_quantity * price * rate
    gain = market_value - cost_basis
    return dict(
        zip(
            _COMPUTED_MEASURES,
            (avg_price, cost_basis, market_value, gain, Ratio(100) * gain / cost_basis),
        )
    )


def _split_market_value(
    bought: Ratio, sold: Ratio, price: Ratio, rate: Ratio
) -> dict[str, Ratio]:
    market_value = (bought - sold) * price * rate
    unscaled_value = (
        market_value.numerator * 10**_VALUE_DECIMALS // market_value.denominator
    )
    remaining = abs(unscaled_value)
    sign = np.where(unscaled_value < 0, -1, 1)
    parts = {}
    for name in _VALUE_PARTS:
        parts[name], remaining = (
            Ratio(sign * (remaining % _PART_BASE).astype(np.int64)),
            remaining // _PART_BASE,
        )
    return parts


def _compute_weight(*parts: Ratio) -> dict[str, Ratio]:
    holding_value, portfolio_value = (
        sum(
            part.numerator * _PART_BASE**index for index, part in enumerate(value_parts)
        )
        for value_parts in (parts[: len(_VALUE_PARTS)], parts[len(_VALUE_PARTS) :])
    )
    return {"weight": Ratio(100 * holding_value, portfolio_value)}


def build_priced_holdings(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate trades by account and security, then left join each holding to its latest quote."""
    holdings = aggregate_position_quantities(trades, ["account_id", "security_id"])
    return holdings.join(get_latest_prices(prices), "security_id", "left")


def value_portfolios(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per account and security, with all position measures."""
    valued_df = value_positions(
        with_portfolio_weight(build_priced_holdings(trades, prices), ["account_id"])
    )
    return valued_df.select("account_id", "security_id", *POSITION_MEASURES)
