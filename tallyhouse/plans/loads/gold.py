"""Gold layer jobs: load the star schema from feed history and apply later corrections."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit

from tallyhouse.feeds import FEEDS, PRICES, SECURITIES, TOTAL, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.checks import check_pattern
from tallyhouse.functions.dates import timestamp
from tallyhouse.operators import union_all
from tallyhouse.operators.bitsets import bitset_semi_join
from tallyhouse.plans.inputs import AS_OF, open_warehouse, valid
from tallyhouse.sources.history import read_history
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.cleansing import ISIN_PATTERN, get_valid_rows
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.corrections import (
    RELINKED_DIMENSIONS,
    get_earliest_versions,
    repair_late_links,
    restate_trades,
)
from tallyhouse.warehouse.dimensions import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    DIM_SECURITY,
    Dimension,
)
from tallyhouse.warehouse.facts import FACT_CASH, FACT_TRADE, UNLINKED, Fact
from tallyhouse.warehouse.positions import load_positions, position_table
from tallyhouse.warehouse.quarantine import release_quarantine, review_quarantine
from tallyhouse.warehouse.replay import (
    load_gold_incremental,
    replay_dimension,
    replay_silver,
    replay_with_dimensions,
)
from tallyhouse.warehouse.valuation import POSITION_MEASURES


def build_dimension(warehouse: Warehouse, data_dir: str, dimension: Dimension) -> Table:
    return replay_dimension(
        warehouse, dimension, read_history(warehouse.spark, data_dir, dimension.feed)
    )


def build_fact(warehouse: Warehouse, data_dir: str, fact: Fact) -> Table:
    """Replay a fact table after all its dimensions, since its foreign keys are resolved only once, at load time."""
    return replay_with_dimensions(
        warehouse, fact, partial(read_history, warehouse.spark, data_dir)
    )


def get_latest_price_batch(
    spark: SparkSession, data_dir: str, position_date: date
) -> DataFrame:
    """Return the latest load date's valid prices, the only ones used to value the `position_date` snapshot."""
    prices_df = read_history(spark, data_dir, PRICES)
    last_load_date = prices_df.agg(F.max("load_date")).first()[0] or position_date
    latest_batch_df = get_valid_rows(
        prices_df.filter(col("load_timestamp") >= timestamp(last_load_date)), PRICES
    )
    return latest_batch_df.withColumn("position_date", lit(position_date))


def load_gold_increment(
    warehouse: Warehouse, data_dir: str, batch_filter: Column, position_date: date
) -> DataFrame:
    """Incrementally load the feed rows matching `batch_filter` into gold and return the new snapshot rows."""
    batches_by_feed = {
        feed: read_history(warehouse.spark, data_dir, feed).filter(batch_filter)
        for feed in FEEDS
    }
    run = load_gold_incremental(warehouse, batches_by_feed, position_date)
    return to_business_keys(position_table(warehouse).changes(run.id))


def to_business_keys(fact_df: DataFrame) -> DataFrame:
    """Drop the run-dependent load timestamp and surrogate keys, leaving business keys and version start dates."""
    return fact_df.drop(
        "load_timestamp", *(name for name in fact_df.columns if name.endswith("_sk"))
    )


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking changes to email."""
    return build_dimension(
        open_warehouse(spark, warehouse_dir), data_dir, DIM_CUSTOMER
    ).read()


def dim_account(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 account dimension, tracking changes to owner, number, status and currency."""
    return build_dimension(
        open_warehouse(spark, warehouse_dir), data_dir, DIM_ACCOUNT
    ).read()


def dim_security(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 security dimension, tracking changes to ISIN and exchange."""
    return build_dimension(
        open_warehouse(spark, warehouse_dir), data_dir, DIM_SECURITY
    ).read()


def fact_trade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each trade's first valid record, with dimension references, gross amount, charges and net amount."""
    warehouse = open_warehouse(spark, warehouse_dir)
    return to_business_keys(build_fact(warehouse, data_dir, FACT_TRADE).read())


def fact_cash_transaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each cash transaction's first valid record, with dimension references, net amount and signed cash flow."""
    warehouse = open_warehouse(spark, warehouse_dir)
    return to_business_keys(build_fact(warehouse, data_dir, FACT_CASH).read())


def fact_portfolio_position(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Append the `as_of` position snapshot, built from all stored trades and valued at the latest price batch."""
    warehouse = open_warehouse(spark, warehouse_dir)
    build_fact(warehouse, data_dir, FACT_TRADE)
    load_positions(
        warehouse, get_latest_price_batch(spark, data_dir, as_of), [as_of], Run()
    )
    return to_business_keys(position_table(warehouse).read())


def incremental_gold_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build gold in three incremental runs and tag each snapshot row with the number of the run that wrote it.

    The first two both snapshot the day before `as_of`, before and after loading that day's data, so the
    second adds only new positions. The third loads all later rows and snapshots `as_of`.
    """
    warehouse = open_warehouse(spark, None)
    previous_day = as_of - timedelta(days=1)
    load_ts = col("load_timestamp")
    runs = [
        (load_ts < timestamp(previous_day), previous_day),
        (
            (load_ts >= timestamp(previous_day)) & (load_ts < timestamp(as_of)),
            previous_day,
        ),
        (load_ts >= timestamp(as_of), as_of),
    ]
    snapshots_df = union_all(
        load_gold_increment(
            warehouse, data_dir, batch_filter, position_date
        ).withColumn("run_no", lit(run_number))
        for run_number, (batch_filter, position_date) in enumerate(runs, start=1)
    )
    return snapshots_df.select(
        *snapshots_df.drop(*POSITION_MEASURES).columns, *POSITION_MEASURES
    )


def quarantine_release(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    isin_pattern: str = f"{ISIN_PATTERN}[0-9]?",
) -> DataFrame:
    """Revalidate quarantined securities against a relaxed ISIN rule and load those that pass into the dimension.

    The default pattern allows a trailing check digit. The release is dated the day after the last load.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    history_df = read_history(spark, data_dir, SECURITIES)
    replay_silver(warehouse, SECURITIES, history_df)
    replay_dimension(warehouse, DIM_SECURITY, history_df)
    rules = {"INVALID_ISIN_CODE": check_pattern("isin_code", isin_pattern)}
    release_date = history_df.agg(date_add(F.max("load_date"), 1)).first()[0]
    release_quarantine(warehouse, DIM_SECURITY, rules, release_date, Run())
    return review_quarantine(warehouse, SECURITIES, rules).select(
        "load_date",
        "security_id",
        "isin_code",
        "old_reason",
        "new_reason",
        "outcome",
        "version_since",
    )


def late_dimension_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair trade foreign keys for late-arriving accounts and securities, and list every key that was unresolved.

    `repaired_since` and `days_waited` are null if the business key is still missing from its dimension.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    original_df = build_fact(warehouse, data_dir, FACT_TRADE).read()
    repair_late_links(warehouse, Run())
    return union_all(
        original_df.filter(col(dimension.surrogate_key) == UNLINKED)
        .join(get_earliest_versions(warehouse, dimension), dimension.key, "left")
        .select(
            "trade_id",
            "load_date",
            *alias_columns(
                dimension=lit(dimension.name),
                business_id=col(dimension.key),
                repaired_since=col("first_since"),
                days_waited=datediff("first_since", "load_date"),
            ),
        )
        for dimension in RELINKED_DIMENSIONS
    )


def fact_trade_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restate stored trades with later status changes and amendments, and return their old and new values."""
    warehouse = open_warehouse(spark, warehouse_dir)
    run = Run()
    table = build_fact(warehouse, data_dir, FACT_TRADE)
    original_df = table.read()
    restate_trades(warehouse, valid(spark, data_dir, TRADES), run)
    aliases = {
        "trade_status": "status",
        "quantity": "quantity",
        "trade_price": "price",
        "net_trade_amount": "net_amount",
    }
    restated_df = table.changes(run.id)
    return (
        bitset_semi_join(original_df, restated_df, FACT_TRADE.surrogate_key)
        .alias("old")
        .join(restated_df.alias("new"), ["trade_id", "load_date"])
        .select(
            "trade_id",
            "load_date",
            *(
                col(f"{side}.{name}").alias(f"{side}_{alias}")
                for name, alias in aliases.items()
                for side in ("old", "new")
            ),
        )
        .withColumn(
            "net_difference",
            (col("new_net_amount") - col("old_net_amount")).cast(TOTAL),
        )
    )
