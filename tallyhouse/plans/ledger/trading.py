"""Trading reports: base-currency turnover, brokerage revenue and settlement obligations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    last,
    lit,
    when,
)

from tallyhouse.feeds import PRICES, SECURITIES, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import (
    sign_by_trade_side,
    is_buy,
    is_sell,
    rounded_trade_value,
    signed_quantity,
    trade_amounts,
)
from tallyhouse.functions.cleaning import UNKNOWN
from tallyhouse.functions.dates import to_calendar_date, month_start
from tallyhouse.functions.decimals import rounded_product, total
from tallyhouse.operators.ordered import order_statistics, percentile_position
from tallyhouse.plans.inputs import AS_OF, load_completed_trades, valid
from tallyhouse.session import materialise
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.cleansing import standardise_fields


def lookup_exchange_rates(prices_df: DataFrame, lookup_keys_df: DataFrame) -> DataFrame:
    """Forward-fill `rate` to each requested `currency` and `day`. A day's rate is the lower median of its quotes."""
    quotes_df = prices_df.withColumnsRenamed(
        {"price_currency": "currency", "price_date": "day"}
    )
    rates_df = order_statistics(
        quotes_df,
        ["currency", "day"],
        "fx_rate_to_base",
        rate=percentile_position(1, 2),
    )
    latest_rate = last("rate", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("day")
    )
    return rates_df.join(
        lookup_keys_df.distinct(), ["currency", "day"], "full"
    ).withColumn("rate", latest_rate)


def base_currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buys and sells per account and month, converted at the latest FX rate as of each trade date."""
    # Look up rates for every trade version in the history to avoid cleansing the trades twice.
    history_df = standardise_fields(read_history(spark, data_dir, TRADES), TRADES)
    lookup_keys_df = history_df.select(
        *alias_columns(
            currency=col("trade_currency"), day=to_calendar_date("trade_date")
        )
    )
    rates_df = materialise(
        lookup_exchange_rates(valid(spark, data_dir, PRICES), lookup_keys_df)
    )
    return (
        load_completed_trades(spark, data_dir)
        .withColumns(
            {"currency": col("trade_currency"), "day": to_calendar_date("trade_date")}
        )
        .join(rates_df, ["currency", "day"], "left")
        .withColumn(
            "base_amount", rounded_product("quantity", col("trade_price") * col("rate"))
        )
        .groupBy("account_id", month_start("day").alias("month_start"))
        .agg(
            *alias_columns(
                trades=count("*"),
                unconverted=count_if(isnull("rate")),
                bought_base=total("base_amount", is_buy()),
                sold_base=total("base_amount", is_sell()),
            )
        )
    )


def brokerage_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover and charges by currency, month and exchange, with subtotals but no cross-currency total."""
    sum_exprs = [
        total(name).alias(name)
        for name in (
            "gross_trade_amount",
            "brokerage_amount",
            "tax_amount",
            "exchange_fee",
        )
    ]
    rollup_keys = ["trade_currency", "month_start", "exchange_code"]
    security_totals_df = (
        load_completed_trades(spark, data_dir)
        .withColumns(trade_amounts() | {"month_start": month_start("trade_date")})
        .groupBy("trade_currency", "month_start", "security_id")
        .agg(count("*").alias("trades"), *sum_exprs)
    )
    grain = (
        when(isnull("month_start"), "CURRENCY")
        .when(isnull("exchange_code"), "MONTH")
        .otherwise("EXCHANGE")
    )
    return (
        security_totals_df.join(
            valid(spark, data_dir, SECURITIES).select("security_id", "exchange_code"),
            "security_id",
            "left",
        )
        .fillna({"exchange_code": UNKNOWN})
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(F.sum("trades").alias("trades"), *sum_exprs)
        .select(grain.alias("grain"), "*")
    )


def settlement_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return securities and cash to receive (positive) or deliver per settlement date, netted across accounts."""
    status = col("trade_status")
    return (
        valid(spark, data_dir, TRADES)
        .filter(status.isin("COMPLETED", "PENDING"))
        .groupBy("settlement_date", "security_id", "trade_currency")
        .agg(
            *alias_columns(
                trades=count("*"),
                pending_trades=count_if(status == "PENDING"),
                accounts=count_distinct("account_id"),
                net_quantity=total(signed_quantity()),
                net_cash=total(-sign_by_trade_side(rounded_trade_value())),
            )
        )
    )


def unsettled_trade_aging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate pending trades past their settlement date into aging buckets per account and currency."""
    overdue_days = datediff(lit(as_of), "settlement_date")
    trade_value = rounded_trade_value()
    return (
        valid(spark, data_dir, TRADES)
        .filter((col("trade_status") == "PENDING") & (overdue_days > 0))
        .groupBy("account_id", "trade_currency")
        .agg(
            *alias_columns(
                trades=count("*"),
                oldest_settlement_date=F.min("settlement_date"),
                up_to_7_days=total(trade_value, overdue_days <= 7),
                up_to_30_days=total(trade_value, overdue_days.between(8, 30)),
                over_30_days=total(trade_value, overdue_days > 30),
            )
        )
    )
