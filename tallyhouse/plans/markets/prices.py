"""Latest prices, price gaps and outliers, daily bars from the firm's executions, and bond yields."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    expm1,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhouse.feeds import PRICES, SECURITIES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import trade_value
from tallyhouse.functions.dates import to_calendar_date, business_day_index
from tallyhouse.functions.decimals import ZERO, total
from tallyhouse.functions.solvers import bisect_root
from tallyhouse.operators.calendars import build_validity_intervals
from tallyhouse.plans.inputs import AS_OF, load_completed_trades, valid
from tallyhouse.warehouse.valuation import get_latest_prices

_DAYS_PER_YEAR = 365

# Yields outside these bounds indicate bad price data.
_LOWEST_YIELD, _HIGHEST_YIELD = -0.9, 10.0


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid adjusted close, currency and exchange rate for each security."""
    return get_latest_prices(valid(spark, data_dir, PRICES))


def price_gaps(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, min_weekdays: int = 3
) -> DataFrame:
    """Find gaps of at least `min_weekdays` weekdays in valid prices. Ongoing gaps have a null `next_price_date`."""
    prices = valid(spark, data_dir, PRICES).filter(col("price_date") <= lit(as_of))
    gap_length = business_day_index(
        coalesce("effective_end_date", lit(as_of))
    ) - business_day_index("price_date")
    gaps = build_validity_intervals(prices, ["security_id"], "price_date").select(
        "security_id",
        *alias_columns(
            last_price_date=col("price_date"),
            next_price_date=date_add("effective_end_date", 1),
            missing_weekdays=gap_length,
            last_adjusted_close=col("adjusted_close_price"),
        ),
    )
    return gaps.filter(col("missing_weekdays") >= min_weekdays)


def suspect_prices(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    factor: int = 3,
    neighbours: int = 3,
) -> DataFrame:
    """Flag quotes that pass all data quality rules but still distort valuations.

    FUTURE_DATED quotes are dated after `as_of`, so they override the true latest price. SPIKE quotes are more than
    `factor` times above or below the median of a centred window with `neighbours` rows on each side. In even-sized
    windows they must deviate from both middle values, so a level shift such as a stock split is not flagged.
    """
    price = col("adjusted_close_price")
    is_future = col("price_date") > lit(as_of)
    window = (
        Window.partitionBy("security_id", is_future)
        .orderBy("price_date")
        .rowsBetween(-neighbours, neighbours)
    )
    lower, upper = (
        get("nearby", ((size("nearby") - offset) / 2).cast("int")) for offset in (1, 0)
    )
    is_spike = (price > col("upper_median") * factor) | (
        price * factor < col("lower_median")
    )
    return (
        valid(spark, data_dir, PRICES)
        .withColumn("nearby", sort_array(collect_list(price).over(window)))
        .select(
            "price_id",
            "security_id",
            "price_date",
            price,
            *alias_columns(lower_median=lower, upper_median=upper),
        )
        .withColumn("finding", when(is_future, "FUTURE_DATED").when(is_spike, "SPIKE"))
        .filter(isnotnull("finding"))
    )


def security_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLCV bars and VWAP per security and currency from the firm's own executions."""
    execution = struct("trade_date", "trade_id", "trade_price")
    low = F.min("trade_price")
    high = F.max("trade_price")
    vwap = F.sum(trade_value()).cast("double") / F.sum("quantity")
    return (
        load_completed_trades(spark, data_dir)
        .groupBy(
            "security_id",
            "trade_currency",
            to_calendar_date("trade_date").alias("trade_day"),
        )
        .agg(
            *alias_columns(
                open_price=F.min(execution)["trade_price"],
                high_price=high,
                low_price=low,
                close_price=F.max(execution)["trade_price"],
                trades=count("*"),
                volume=total("quantity"),
                vwap=least(greatest(vwap, low), high),
            )
        )
    )


def bond_yield_to_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's annual yield to maturity from its latest price.

    Assumes annual coupons, with the last paid on the maturity date. Accrued interest is ignored.
    """
    coupon_rate = coalesce("coupon_rate", lit(ZERO))
    years_to_maturity = datediff("maturity_date", "price_date") / _DAYS_PER_YEAR
    num_payments = ceil(years_to_maturity).cast("int")
    face_value = col("face_value").cast("double")
    price = col("adjusted_close_price").cast("double")

    def compute_npv(rate: Column) -> Column:
        """Return the present value of the cash flows minus the price, summing coupons as a geometric series."""
        log_discount = -log1p(rate)
        annuity = coalesce(
            try_divide(expm1(log_discount * num_payments), expm1(log_discount)),
            num_payments,
        )
        first_coupon_discount = exp(
            log_discount * (years_to_maturity - num_payments + 1)
        )
        coupon_pv = when(
            coupon_rate > 0, coupon_rate / 100.0 * annuity * first_coupon_discount
        ).otherwise(0.0)
        return face_value * (coupon_pv + exp(log_discount * years_to_maturity)) - price

    is_bracketed = (compute_npv(lit(_LOWEST_YIELD)) >= 0) & (
        compute_npv(lit(_HIGHEST_YIELD)) <= 0
    )
    ytm = bisect_root(
        compute_npv, lit(False), _LOWEST_YIELD, _HIGHEST_YIELD, tolerance=1e-14
    )
    return (
        valid(spark, data_dir, SECURITIES)
        .filter((col("security_type") == "BOND") & (coupon_rate >= 0))
        .join(latest_prices(spark, data_dir), "security_id")
        .filter(col("price_date") < col("maturity_date"))
        .select(
            "security_id",
            "price_date",
            "maturity_date",
            "adjusted_close_price",
            *alias_columns(
                payments=num_payments, yield_to_maturity=when(is_bracketed, ytm)
            ),
        )
    )
