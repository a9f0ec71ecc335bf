"""Data profiling reports for the feeds, built from sketches and partial counts that merge across partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from tallyhouse.feeds import FEEDS, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import trade_value
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators import union_all
from tallyhouse.plans.inputs import open_warehouse, valid
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.core import Run

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Approximate quantiles have a relative rank error of at most 1/5000.
_QUANTILE_ACCURACY = 5000

_MONTHLY_SKETCH_COLUMNS = {
    "security_id": "string",
    "trade_month": "string",
    "trades": "bigint",
    "accounts": "binary",
}


def _profile_aggregates(column: str, sql_type: str) -> list[Column]:
    is_string = sql_type == "string"
    # Hash the values first because HLL sketches do not support decimals or empty strings.
    hashed = when(isnotnull(column), xxhash64(column))
    return alias_columns(
        column_name=lit(column),
        total_rows=count("*"),
        null_rows=count("*") - count(column),
        blank_rows=(
            count_if(trim(column) == "") if is_string else lit(None).cast("bigint")
        ),
        max_length=F.max(length(column)) if is_string else lit(None).cast("int"),
        distinct_values=hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)),
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, blanks, maximum length and approximate distinct count in one pass per feed."""
    return union_all(
        read_history(spark, data_dir, feed)
        .agg(
            array(
                *(
                    struct(*_profile_aggregates(column, sql_type))
                    for column, sql_type in feed.fields.items()
                )
            ).alias("fields")
        )
        .select(lit(feed.history).alias("feed"), inline("fields"))
        for feed in FEEDS
    )


def estimate_active_accounts(monthly_sketches: DataFrame) -> DataFrame:
    """Merge the given monthly sketches into a trade count and estimated distinct account count per security."""
    return monthly_sketches.groupBy("security_id").agg(
        *alias_columns(
            trades=F.sum("trades"),
            active_accounts=hll_sketch_estimate(hll_union_agg("accounts")),
        )
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate how many accounts trade each security, per month and over `ALL` months.

    One sketch is stored per security and month, so any range of months can be queried without rescanning trades.
    Subsequent runs overwrite only the months present in their input.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    table = warehouse.periodic_table(
        "reports.monthly_active_accounts", _MONTHLY_SKETCH_COLUMNS, "trade_month"
    )
    month = substring_index(to_calendar_date("trade_date").cast("string"), "-", 2)
    sketches = (
        valid(spark, data_dir, TRADES)
        .groupBy("security_id", month.alias("trade_month"))
        .agg(
            *alias_columns(
                trades=count("*"),
                accounts=hll_sketch_agg("account_id", _HLL_LG_CONFIG_K),
            )
        )
    )
    table.upsert(sketches, Run().id)
    stored_sketches = table.read()
    estimates = stored_sketches.withColumn(
        "active_accounts", hll_sketch_estimate("accounts")
    ).drop("accounts")
    return estimates.unionByName(
        estimate_active_accounts(stored_sketches).withColumn("trade_month", lit("ALL"))
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade size per currency and side, for setting review limits."""
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        valid(spark, data_dir, TRADES)
        .withColumn("size", trade_value().cast("double"))
        .groupBy("trade_currency", "trade_type")
        .agg(
            *alias_columns(
                trades=count("*"),
                p50=quantiles[0],
                p90=quantiles[1],
                p99=quantiles[2],
                max_size=F.max("size"),
            )
        )
    )


def heavy_hitter_keys(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find the account and security IDs that appear in at least `min_percent` percent of the raw trade rows.

    Partial aggregation before the shuffle makes exact counts cheap.
    """
    trades = read_history(spark, data_dir, TRADES)
    total_rows = trades.count()
    return (
        trades.unpivot([], ["account_id", "security_id"], "key_column", "key_value")
        .filter(isnotnull("key_value"))
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") * 100 >= total_rows * min_percent)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
