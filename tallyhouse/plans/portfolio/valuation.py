"""Mark-to-market position valuation and valuation snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tallyhouse.feeds import PRICES, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.decimals import total
from tallyhouse.operators.merge import insert_new_only
from tallyhouse.plans.inputs import AS_OF, open_warehouse, valid
from tallyhouse.plans.loads.gold import (
    build_fact,
    fact_portfolio_position,
    get_latest_price_batch,
)
from tallyhouse.sources.history import read_history
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.cleansing import get_valid_rows
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import DIM_SECURITY, dimension_table
from tallyhouse.warehouse.facts import FACT_TRADE
from tallyhouse.warehouse.positions import attach_latest_price
from tallyhouse.warehouse.valuation import (
    POSITION_MEASURES,
    QUOTE_COLUMNS,
    build_priced_holdings,
    value_portfolios,
    value_positions,
)


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `portfolio_valuation` rows without the portfolio weight, which requires a second pass."""
    return value_positions(
        build_priced_holdings(
            valid(spark, data_dir, TRADES), valid(spark, data_dir, PRICES)
        )
    )


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account holds, its worth at the latest price, its unrealised gain and its weight."""
    return value_portfolios(
        valid(spark, data_dir, TRADES), valid(spark, data_dir, PRICES)
    )


def snapshot_valuation_gap(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return accounts whose position snapshot value differs from a valuation using the latest trades and prices.

    The snapshot misses amendments, groups unlinked trades under a null account, and leaves a holding
    unpriced if its security is missing from the latest price batch or has a newer version.
    """
    snapshots = fact_portfolio_position(spark, data_dir, warehouse_dir, as_of)
    snapshot = snapshots.filter(col("position_date") == lit(as_of))
    snapshot_values = snapshot.select(
        "account_id",
        *alias_columns(stored=col("market_value"), unpriced=isnull("base_currency")),
    )
    latest_values = positions(spark, data_dir).select(
        "account_id", col("market_value").alias("latest")
    )
    return (
        snapshot_values.unionByName(latest_values, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            *alias_columns(
                unpriced_positions=count_if("unpriced"),
                snapshot_value=total("stored"),
                latest_value=total("latest"),
            )
        )
        .withColumn("gap", col("latest_value") - col("snapshot_value"))
        .filter(col("gap") != 0)
    )


def snapshot_price_coverage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the snapshot's quote for each traded security version, or the reason it is valued at 0.

    The reason is UNLINKED (one row for all such trades), EXPIRED, or NO_QUOTE in the latest price batch.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    trades = build_fact(warehouse, data_dir, FACT_TRADE).read()
    securities = dimension_table(warehouse, DIM_SECURITY).read()
    trade_totals = trades.groupBy("security_sk").agg(
        *alias_columns(
            trades=count("*"),
            net_quantity=total("signed_quantity"),
            position_date=lit(as_of),
        )
    )
    price_status = (
        when(isnull("is_current"), "UNLINKED")
        .when(~col("is_current"), "EXPIRED")
        .when(isnull("adjusted_close_price"), "NO_QUOTE")
        .otherwise("PRICED")
    )
    return (
        attach_latest_price(
            trade_totals,
            securities,
            get_latest_price_batch(spark, data_dir, as_of),
            as_of,
        )
        .join(
            securities.withColumnRenamed("effective_start_date", "security_since"),
            "security_sk",
            "left",
        )
        .select(
            "security_id",
            "security_since",
            "trades",
            "net_quantity",
            price_status.alias("price_status"),
            "price_date",
            *QUOTE_COLUMNS,
        )
    )


def valuation_snapshot_table(warehouse: Warehouse) -> Table:
    measures = ("net_quantity", "market_price", "market_value", "portfolio_weight_pct")
    id_columns = {
        "position_date": "date",
        "account_id": "string",
        "security_id": "string",
        "run_no": "int",
    }
    columns = id_columns | {name: POSITION_MEASURES[name] for name in measures}
    return warehouse.table(
        "reports.valuation_snapshot", columns, partition_by=["position_date"]
    )


def append_valuation_snapshot(
    table: Table,
    trade_history: DataFrame,
    price_history: DataFrame,
    snapshot_date: date,
) -> int:
    """Value the holdings, append those missing from the date's snapshot, and return the inserted row count."""
    valuations = value_portfolios(
        get_valid_rows(trade_history, TRADES), get_valid_rows(price_history, PRICES)
    )
    new_holdings = insert_new_only(
        table.read().filter(col("position_date") == lit(snapshot_date)),
        valuations,
        ["account_id", "security_id"],
    )
    inserts = new_holdings.withColumns(
        {"position_date": lit(snapshot_date), "run_no": lit(len(table.commits()) + 1)}
    )
    return table.append(inserts, Run().id)["row_count"]


def position_snapshot_rerun(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the `as_of` snapshot before that day's load and again after it.

    The snapshot is insert-only, so an account's weights may not sum to 100 after the second run.
    """
    table = valuation_snapshot_table(open_warehouse(spark, warehouse_dir))
    trades = read_history(spark, data_dir, TRADES)
    prices = read_history(spark, data_dir, PRICES)
    is_prior_load = col("load_timestamp") < timestamp(as_of)
    append_valuation_snapshot(
        table, trades.filter(is_prior_load), prices.filter(is_prior_load), as_of
    )
    append_valuation_snapshot(table, trades, prices, as_of)
    return table.read()
