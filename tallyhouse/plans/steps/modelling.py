"""Silver-to-gold modelling steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.feeds import ACCOUNTS, AMOUNT, CASH, PRICES, TOTAL, TRADES, Feed
from tallyhouse.functions import alias_columns
from tallyhouse.functions.amounts import (
    cash_amounts,
    signed_quantity,
    trade_amounts,
    trade_value,
)
from tallyhouse.functions.dates import timestamp
from tallyhouse.operators.versions import ENDED, OPENED, assign_surrogate_keys
from tallyhouse.plans.inputs import AS_OF, open_warehouse, valid
from tallyhouse.plans.loads.gold import (
    build_dimension,
    load_gold_increment,
    get_latest_price_batch,
)
from tallyhouse.plans.portfolio.valuation import positions
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.cleansing import DAILY_BATCH_KEY, get_valid_rows
from tallyhouse.warehouse.core import Run
from tallyhouse.warehouse.dimensions import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    DIM_SECURITY,
    Dimension,
    compute_merge_outcomes,
)
from tallyhouse.warehouse.facts import FACT_TRADE, link_dimensions
from tallyhouse.warehouse.positions import attach_latest_price
from tallyhouse.warehouse.replay import (
    flag_replay_inserts,
    compute_replay_versions,
    get_valid_batches,
)
from tallyhouse.warehouse.valuation import (
    get_latest_prices,
    aggregate_position_quantities,
    build_priced_holdings,
    with_portfolio_weight,
)

_HOLDING = ["account_id", "security_id"]
_QUARTER_START = date(2024, 4, 1)


def _account_outcomes(
    spark: SparkSession, data_dir: str, since: date, outcome: str
) -> DataFrame:
    history = read_history(spark, data_dir, ACCOUNTS)
    is_prior_load = col("load_timestamp") < timestamp(since)
    current_versions = compute_replay_versions(
        DIM_ACCOUNT, history.filter(is_prior_load)
    ).filter("is_current")
    outcomes = compute_merge_outcomes(
        DIM_ACCOUNT,
        current_versions,
        get_valid_batches(history.filter(~is_prior_load), DIM_ACCOUNT),
    )
    return outcomes.filter(col("outcome") == outcome).select(
        "account_id", "effective_start_date", "effective_end_date"
    )


def ended_account_versions(
    spark: SparkSession, data_dir: str, since: date = _QUARTER_START
) -> DataFrame:
    """Return the SCD2 account versions that were current before `since` and expired by a later load."""
    return _account_outcomes(spark, data_dir, since, ENDED)


def opened_account_versions(
    spark: SparkSession, data_dir: str, since: date = _QUARTER_START
) -> DataFrame:
    """Return the SCD2 account versions inserted by loads on or after `since`."""
    return _account_outcomes(spark, data_dir, since, OPENED)


def keyed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid trade with its persisted surrogate key."""
    table = open_warehouse(spark, None).table(
        "reports.trade_keys", {"trade_sk": "bigint", "trade_id": "string"}
    )
    table.append(
        assign_surrogate_keys(valid(spark, data_dir, TRADES), "trade_sk", last_key=0),
        Run().id,
    )
    return table.read()


def conformed_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade dates and values after they are cast to the target table's schema on write."""
    columns = {"trade_id": "string", "trade_date": "date", "trade_value": TOTAL}
    table = open_warehouse(spark, None).table("reports.trade_values", columns)
    table.append(
        valid(spark, data_dir, TRADES).withColumn("trade_value", trade_value()),
        Run().id,
    )
    return table.read()


def _currently_linked(
    spark: SparkSession, data_dir: str, feed: Feed, *dimensions: Dimension
) -> DataFrame:
    warehouse = open_warehouse(spark, None)
    dimension_dfs = {
        dimension: build_dimension(warehouse, data_dir, dimension).read()
        for dimension in dimensions
    }
    return link_dimensions(
        valid(spark, data_dir, feed).withColumn("load_date", lit(date.max)),
        dimension_dfs,
    )


def price_security_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current security version for each valid price; the surrogate key is -1 if there is no match."""
    linked_df = _currently_linked(spark, data_dir, PRICES, DIM_SECURITY)
    return linked_df.select(
        "security_id", "price_date", "security_sk", "security_since"
    )


def cash_owner_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current customer version for each valid cash transaction via its account's current owner."""
    linked_df = _currently_linked(spark, data_dir, CASH, DIM_ACCOUNT, DIM_CUSTOMER)
    return linked_df.select(
        "reference_number", "account_id", "customer_sk", "customer_id", "customer_since"
    )


def trade_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trades for each load date, flagging those that are new to the insert-only fact table."""
    return flag_replay_inserts(
        FACT_TRADE, read_history(spark, data_dir, TRADES)
    ).select("trade_id", "load_date", "is_new")


def holdings_new_on_day(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the `as_of` snapshot before and after that day's load, and return the rows the second run inserts.

    A row is skipped if its (date, account version, security version) key already exists, even if its measures differ.
    """
    warehouse = open_warehouse(spark, None)
    is_prior_load = col("load_timestamp") < timestamp(as_of)
    load_gold_increment(warehouse, data_dir, is_prior_load, as_of)
    return load_gold_increment(warehouse, data_dir, ~is_prior_load, as_of)


def trade_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trade's gross amount, charges and net amount."""
    return (
        valid(spark, data_dir, TRADES)
        .select("trade_id", *alias_columns(**trade_amounts()))
        .drop("signed_quantity")
    )


def trade_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed quantity by which each valid trade changes its holding."""
    return valid(spark, data_dir, TRADES).select(
        "trade_id", *_HOLDING, signed_quantity().alias("signed_quantity")
    )


def cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid cash transaction's net amount and signed cash flow."""
    return valid(spark, data_dir, CASH).select(
        "reference_number", "transaction_type", *alias_columns(**cash_amounts())
    )


def holding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's total quantity bought, quantity sold and amount paid."""
    holdings = aggregate_position_quantities(valid(spark, data_dir, TRADES), _HOLDING)
    return holdings.withColumns(
        {name: col(name).try_cast(AMOUNT) for name in ("bought", "sold", "paid")}
    )


def latest_price_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per security in each daily price batch, as a snapshot would select it."""
    return get_latest_prices(
        get_valid_rows(read_history(spark, data_dir, PRICES), PRICES, DAILY_BATCH_KEY),
        DAILY_BATCH_KEY,
    )


def security_version_quotes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every security version with the quote a snapshot joins to its key; expired versions have no quote."""
    securities = build_dimension(
        open_warehouse(spark, None), data_dir, DIM_SECURITY
    ).read()
    versions = securities.select(
        "security_sk", "security_id", "effective_start_date", "is_current"
    )
    dated_versions = versions.withColumn("position_date", lit(as_of))
    return attach_latest_price(
        dated_versions,
        securities,
        get_latest_price_batch(spark, data_dir, as_of),
        as_of,
    ).drop("position_date")


def holding_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's average purchase price, excluding charges."""
    return positions(spark, data_dir).select(*_HOLDING, "average_buy_price")


def holding_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's cost basis and market value."""
    return positions(spark, data_dir).select(
        *_HOLDING, "cost_basis_amount", "market_value"
    )


def holding_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's unrealised gain or loss as an amount and a percentage."""
    return positions(spark, data_dir).select(
        *_HOLDING, "unrealized_gain_loss", "unrealized_gain_loss_pct"
    )


def holding_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's weight as a percentage of its account's market value."""
    priced_holdings = build_priced_holdings(
        valid(spark, data_dir, TRADES), valid(spark, data_dir, PRICES)
    )
    return with_portfolio_weight(priced_holdings, ["account_id"]).select(
        *_HOLDING, "portfolio_weight_pct"
    )
