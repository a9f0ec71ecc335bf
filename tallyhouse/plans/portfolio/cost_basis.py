"""Cost basis of holdings using the first in, first out (FIFO) and moving average methods.

Both appear sequential but reduce to running totals. These are computed over slices (see `operators.ordered`),
so even a heavily skewed holding, such as one with a third of all trades, is distributed across the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.feeds import AMOUNT, TOTAL
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import is_buy, is_sell, signed_quantity
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.decimals import ZERO
from tallyhouse.operators.ordered import OrderedGroups, RunningAggregate
from tallyhouse.plans.inputs import load_completed_trades

_HOLDING_KEY = ["account_id", "security_id", "trade_currency"]
_TRADE_ORDER_COLUMNS = ["trade_date", "trade_id"]


def _read_cost_basis_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = load_completed_trades(spark, data_dir).filter(isnotnull("trade_id"))
    return trades.select(
        *_HOLDING_KEY, *_TRADE_ORDER_COLUMNS, "trade_type", "quantity", "trade_price"
    )


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised gains per FIFO tax lot: the n-th unit sold matches the n-th unit bought, even if bought later.

    Each trade covers an interval of its side's cumulative quantity. In order of interval start, each trade is
    matched to the opposite-side trade that covers its start, so every lot is found exactly once without a join.
    """
    trades_by_side = OrderedGroups.of(
        _read_cost_basis_trades(spark, data_dir),
        [*_HOLDING_KEY, "trade_type"],
        _TRADE_ORDER_COLUMNS,
    )
    intervals = trades_by_side.with_running(
        end=RunningAggregate(F.sum, "quantity")
    ).rows.withColumn("start", col("end") - col("quantity"))
    trade = struct(
        "end", "trade_id", "trade_price", to_calendar_date("trade_date").alias("day")
    )
    candidate_pairs = OrderedGroups.of(
        intervals, _HOLDING_KEY, ["start", "trade_type"]
    ).with_running(
        buy=RunningAggregate(F.max, when(is_buy(), trade)),
        sell=RunningAggregate(F.max, when(is_sell(), trade)),
    )
    lots = candidate_pairs.rows.filter(
        (col("buy.end") > col("start")) & (col("sell.end") > col("start"))
    )
    matched_quantity = (least("buy.end", "sell.end") - col("start")).cast(AMOUNT)
    return lots.select(
        *alias_columns(
            sell_trade_id=col("sell.trade_id"), buy_trade_id=col("buy.trade_id")
        ),
        *_HOLDING_KEY,
        *alias_columns(
            quantity=matched_quantity,
            realized_gain=(
                matched_quantity * (col("sell.trade_price") - col("buy.trade_price"))
            ).cast(TOTAL),
            holding_days=datediff("sell.day", "buy.day"),
        ),
    )


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity held and its average cost after each trade. Oversold quantity is not carried forward.

    The held quantity is floored at 0 by subtracting the running minimum from the running net quantity. Each
    buy then updates the quantity-weighted average cost, which makes the average a linear recurrence.
    """
    quantity_change = signed_quantity()
    held_before = col("held_before")
    held_after = col("held_quantity")
    net_before = col("net") - quantity_change
    held_units = held_after.cast("double")
    running_costs = (
        OrderedGroups.of(
            _read_cost_basis_trades(spark, data_dir), _HOLDING_KEY, _TRADE_ORDER_COLUMNS
        )
        .with_running(net=RunningAggregate(F.sum, quantity_change))
        .with_running(lowest=RunningAggregate(F.min, net_before))
        .with_columns(held_before=net_before - col("lowest"))
        .with_columns(
            held_quantity=greatest(held_before + quantity_change, lit(ZERO)).cast(TOTAL)
        )
        .with_columns(
            oversold_quantity=(held_after - held_before - quantity_change).cast(AMOUNT)
        )
        .with_recurrence(
            "average_cost",
            factor=when(is_buy(), held_before / held_units).otherwise(1),
            term=when(
                is_buy(), col("quantity") / held_units * col("trade_price")
            ).otherwise(0),
            keep=["held_quantity", "oversold_quantity"],
        )
    )
    average_cost = when(held_after > 0, col("average_cost"))
    return running_costs.rows.select(
        "trade_id",
        *_HOLDING_KEY,
        "held_quantity",
        "oversold_quantity",
        average_cost.alias("average_cost"),
    )
