"""Correction jobs for the trade fact, whose regular load is insert-only. Surrogate keys are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, lit, when

from tallyhouse.functions import any_of
from tallyhouse.functions.amounts import trade_amounts
from tallyhouse.operators.bitsets import bitset_semi_join
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.session import materialise
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import (
    DIM_ACCOUNT,
    DIM_SECURITY,
    Dimension,
    dimension_table,
)
from tallyhouse.warehouse.facts import FACT_TRADE, UNLINKED, fact_table

RELINKED_DIMENSIONS = (DIM_ACCOUNT, DIM_SECURITY)

# A change in any of these columns triggers a restatement, which also replaces the dependent measures.
RESTATEMENT_COLUMNS = ("trade_status", "quantity", "trade_price", "net_trade_amount")

_TARGET_TABLE = f"gold.{FACT_TRADE.name}"


def get_earliest_versions(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return the surrogate key (`first_key`) and start date (`first_since`) of each id's earliest version."""
    versions = dimension_table(warehouse, dimension).read()
    earliest_versions = first_per_key(
        versions, [dimension.key], ["effective_start_date", dimension.surrogate_key]
    )
    return earliest_versions.select(
        dimension.key,
        col(dimension.surrogate_key).alias("first_key"),
        col("effective_start_date").alias("first_since"),
    )


def repair_late_links(warehouse: Warehouse, run: Run) -> None:
    """Link trades with a late-arriving account or security to its earliest dimension version."""
    table = fact_table(warehouse, FACT_TRADE)
    with warehouse.log.job(
        "gold.dimensions", _TARGET_TABLE, run.id, action="repair"
    ) as job:
        unlinked_conditions = {
            dimension: col(dimension.surrogate_key) == UNLINKED
            for dimension in RELINKED_DIMENSIONS
        }
        trades = (
            table.read()
            .filter(any_of(unlinked_conditions.values()))
            .withColumn("repaired", lit(False))
        )
        for dimension, is_unlinked in unlinked_conditions.items():
            is_repairable = is_unlinked & isnotnull("first_key")
            link_updates = {
                dimension.surrogate_key: when(
                    is_repairable, col("first_key")
                ).otherwise(col(dimension.surrogate_key)),
                dimension.since: coalesce(dimension.since, "first_since"),
                "repaired": col("repaired") | is_repairable,
            }
            joined_trades = trades.join(
                get_earliest_versions(warehouse, dimension), dimension.key, "left"
            )
            trades = joined_trades.withColumns(link_updates).drop(
                "first_key", "first_since"
            )
        repaired_count = table.upsert(trades.filter("repaired"), run.id)["row_count"]
        job.count(repaired_count, updated=repaired_count)


def restate_trades(warehouse: Warehouse, latest_trades: DataFrame, run: Run) -> None:
    """Update the status and amounts of stored trades from `latest_trades`, the latest valid row per trade id.

    Change detection shuffles only the compared values. Full rows are fetched only for changed trades.
    """
    table = fact_table(warehouse, FACT_TRADE)
    with warehouse.log.job(
        "silver.trades", _TARGET_TABLE, run.id, action="restate"
    ) as job:
        amounts = trade_amounts()
        update_columns = list(
            dict.fromkeys(
                [*RESTATEMENT_COLUMNS, "trade_type", "exchange_fee", *amounts]
            )
        )
        key = FACT_TRADE.surrogate_key
        existing_trades = table.read().select(
            key,
            "trade_id",
            *(col(name).alias(f"old_{name}") for name in RESTATEMENT_COLUMNS),
        )
        joined_trades = (
            latest_trades.drop(key)
            .join(existing_trades, "trade_id")
            .withColumns(amounts)
        )
        has_changed = any_of(
            ~equal_null(name, f"old_{name}") for name in RESTATEMENT_COLUMNS
        )
        updates = materialise(
            joined_trades.filter(has_changed).select(key, *update_columns)
        )
        restated_trades = (
            bitset_semi_join(table.read(), updates, key)
            .drop(*update_columns)
            .join(updates, key)
        )
        write_metrics = table.upsert(restated_trades, run.id)
        job.count(write_metrics["row_count"], updated=write_metrics["row_count"])
