"""Price return metrics. Each security has one row per date, so its history fits in one window partition."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    floor,
    lag,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.feeds import PRICES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.decimals import relative_change
from tallyhouse.operators.ordered import order_statistics, percentile_position
from tallyhouse.plans.inputs import valid
from tallyhouse.session import checkpoint

_ROLLING_WINDOW_ROWS = 20

# Returns spanning at most this many calendar days count as daily, which allows for long weekends.
_MAX_TRADING_GAP_DAYS = 4


def _history() -> WindowSpec:
    return Window.partitionBy("security_id").orderBy("price_date")


def compute_price_returns(prices: DataFrame) -> DataFrame:
    """Compute the return and the number of days since each security's previous price."""
    return prices.select(
        "security_id",
        "price_date",
        "adjusted_close_price",
        *alias_columns(
            gap_days=datediff("price_date", lag("price_date").over(_history())),
            price_return=relative_change(
                "adjusted_close_price", lag("adjusted_close_price").over(_history())
            ),
        ),
    )


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute returns between consecutive trading days."""
    daily_returns = compute_price_returns(prices).filter(
        col("gap_days") <= _MAX_TRADING_GAP_DAYS
    )
    return daily_returns.select("security_id", "price_date", "price_return")


def price_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, plus the moving average price and standard deviation of returns over the last 20 quotes."""
    window = _history().rowsBetween(1 - _ROLLING_WINDOW_ROWS, 0)
    row_number = F.row_number().over(_history())
    return compute_price_returns(valid(spark, data_dir, PRICES)).withColumns(
        {
            "average_20": when(
                row_number >= _ROLLING_WINDOW_ROWS,
                avg(col("adjusted_close_price").cast("double")).over(window),
            ),
            "volatility_20": when(
                row_number > _ROLLING_WINDOW_ROWS,
                stddev_samp("price_return").over(window),
            ),
        }
    )


def security_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's maximum drawdown, with its peak, trough and recovery dates."""
    price = col("adjusted_close_price")
    price_date = col("price_date")
    unbounded_window = _history().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = struct(
        relative_change(price, "peak.adjusted_close_price").alias("change"),
        price_date.alias("trough_date"),
        "peak",
    )
    is_recovered = (price_date > col("worst.trough_date")) & (
        price >= col("worst.peak.adjusted_close_price")
    )

    def min_if_drawdown(value: Column) -> Column:
        return F.min(when(col("worst.change") < 0, value))

    return (
        valid(spark, data_dir, PRICES)
        .withColumn("peak", F.max(struct(price, price_date)).over(_history()))
        .withColumn("worst", F.min(drawdown).over(unbounded_window))
        .groupBy("security_id")
        .agg(
            *alias_columns(
                max_drawdown=F.abs(F.min("worst.change")),
                peak_date=min_if_drawdown(col("worst.peak.price_date")),
                trough_date=min_if_drawdown(col("worst.trough_date")),
                recovery_date=min_if_drawdown(when(is_recovered, price_date)),
            )
        )
    )


def security_market_beta(
    spark: SparkSession, data_dir: str, min_observations: int = 20
) -> DataFrame:
    """Regress each security's daily returns on the market return, defined as the daily median across securities."""
    returns = checkpoint(compute_daily_returns(valid(spark, data_dir, PRICES)))
    median_bounds = order_statistics(
        returns,
        ["price_date"],
        "price_return",
        lower=percentile_position(1, 2),
        upper=lambda n: floor(n / 2) + 1,
    )
    market_returns = median_bounds.select(
        "price_date", ((col("lower") + col("upper")) / 2).alias("market_return")
    )
    regression_cols = ("price_return", "market_return")
    security_varies, market_varies = (
        F.min(name) < F.max(name) for name in regression_cols
    )
    # Market returns are safe to broadcast: one row per date, regardless of the number of securities.
    return (
        returns.join(broadcast(market_returns), "price_date")
        .groupBy("security_id")
        .agg(
            *alias_columns(
                observations=count("*"),
                beta=when(market_varies, regr_slope(*regression_cols)),
                alpha=when(market_varies, regr_intercept(*regression_cols)),
                r_squared=when(
                    market_varies & security_varies, regr_r2(*regression_cols)
                ),
            )
        )
        .filter(col("observations") >= min_observations)
    )
