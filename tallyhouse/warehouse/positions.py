"""Daily position snapshots.

A position is identified by its account, customer and security versions, so a new version splits a holding
and unlinked trades are grouped together. Positions are priced from the latest price batch only, and only
while their security version is current.

Running totals per holding are kept in a state table, which each run updates incrementally from changes to
the trade fact. A snapshot therefore reads the holdings and new trades instead of scanning all trades.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tallyhouse.feeds import TIMESTAMP, TOTAL
from tallyhouse.functions.dates import first_on_or_after, timestamp
from tallyhouse.operators.calendars import cumulative_totals_as_of
from tallyhouse.operators.merge import insert_new_only
from tallyhouse.operators.versions import assign_surrogate_keys, in_effect
from tallyhouse.sources.tables import BROADCAST_ROWS, Table, materialise_with_metrics
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import DIM_SECURITY, dimension_table
from tallyhouse.warehouse.facts import FACT_TRADE, fact_table, link_columns
from tallyhouse.warehouse.valuation import (
    POSITION_MEASURES,
    QUOTE_COLUMNS,
    holding_terms,
    get_latest_prices,
    value_positions,
    with_portfolio_weight,
)

FACT_POSITION = "fact_portfolio_position"

_SURROGATE_KEY = "portfolio_position_sk"
_DIMENSION_LINK_COLUMNS = link_columns(FACT_TRADE.dimensions)
_POSITION_GRAIN = ("position_date", "account_sk", "security_sk")
_HOLDING_KEY = [dimension.surrogate_key for dimension in FACT_TRADE.dimensions]
_HOLDING_TOTAL_COLUMNS = {
    "trades": "bigint",
    "bought": TOTAL,
    "sold": TOTAL,
    "paid": TOTAL,
}


def position_table(warehouse: Warehouse) -> Table:
    columns = {
        _SURROGATE_KEY: "bigint",
        "position_date": "date",
        **_DIMENSION_LINK_COLUMNS,
        **POSITION_MEASURES,
        "load_timestamp": TIMESTAMP,
    }
    return warehouse.table(
        f"gold.{FACT_POSITION}", columns, partition_by=["position_date"]
    )


def holdings_table(warehouse: Warehouse) -> Table:
    """Return the table of holding totals. Its summary's `fact_commit` is the last trade fact commit applied."""
    return warehouse.table(
        "state.holdings",
        _DIMENSION_LINK_COLUMNS | _HOLDING_TOTAL_COLUMNS,
        key=_HOLDING_KEY,
    )


def attach_latest_price(
    holdings: DataFrame, securities: DataFrame, prices: DataFrame, last_date: date
) -> DataFrame:
    """Join the latest quote for each row's `security_sk` and `position_date`, leaving nulls if there is none.

    `prices` holds one price batch per `position_date`. A quote applies only to the security version in effect on
    that date, or to the current version on `last_date`. Quotes are broadcast if their row count is within the
    threshold, which avoids shuffling the holdings.
    """
    is_last_date = col("position_date") == lit(last_date)
    quotes, quote_metrics = materialise_with_metrics(
        get_latest_prices(prices, ["position_date"])
        .join(securities, "security_id")
        .filter(
            when(is_last_date, col("is_current")).otherwise(in_effect("position_date"))
        )
        .select("position_date", "security_sk", "price_date", *QUOTE_COLUMNS)
    )
    join_strategy = (
        "broadcast" if quote_metrics["row_count"] <= BROADCAST_ROWS else "shuffle_merge"
    )
    return holdings.join(
        quotes.hint(join_strategy), ["position_date", "security_sk"], "left"
    )


def load_positions(
    warehouse: Warehouse, prices: DataFrame, snapshot_dates: Sequence[date], run: Run
) -> None:
    """Append position snapshots for `snapshot_dates`. The trade fact must be loaded first.

    The last snapshot includes all trades. In a catch-up run, earlier snapshots include trades loaded by their date.
    Existing rows are never updated: a rerun for the same date only inserts new account and security pairs.
    """
    table = position_table(warehouse)
    holdings = holdings_table(warehouse)
    trade_table = fact_table(warehouse, FACT_TRADE)
    if table.commit_of(run.id):
        return
    with warehouse.log.job(
        f"gold.{FACT_TRADE.name}", f"gold.{FACT_POSITION}", run.id
    ) as job:
        last_date = max(snapshot_dates)
        fact_commit = max(
            (commit.number for commit in trade_table.commits()), default=0
        )
        trade_changes = trade_table.differences(
            since=holdings.summary().get("fact_commit", 0)
        )
        changes, change_metrics = materialise_with_metrics(
            _aggregate_holding_changes(trade_changes, snapshot_dates),
            trades=F.sum(F.abs("trades")),
        )

        # If the snapshot for this date already exists, only accounts with new trades can add rows.
        is_rerun = (
            table.summary().get("position_date")
            == min(snapshot_dates).isoformat()
            == last_date.isoformat()
        )
        daily_holdings = _compute_daily_holdings(
            holdings, changes, snapshot_dates, changed_accounts_only=is_rerun
        )
        securities = dimension_table(warehouse, DIM_SECURITY).read()
        priced_holdings = attach_latest_price(
            daily_holdings.filter(col("trades") > 0), securities, prices, last_date
        )
        weighted_holdings = with_portfolio_weight(
            priced_holdings, ["position_date", "account_sk"]
        )

        # Value only positions that are not already stored. The first snapshot for a date can skip that join.
        changed_accounts = changes.select("account_sk") if is_rerun else None
        is_snapshot_date = col("position_date").isin(list(snapshot_dates))
        existing_positions = table.read(
            changed_accounts, change_metrics["row_count"]
        ).filter(is_snapshot_date)
        if not is_rerun and existing_positions.isEmpty():
            existing_positions = existing_positions.limit(0)
        positions = value_positions(
            insert_new_only(existing_positions, weighted_holdings, _POSITION_GRAIN)
        )
        new_rows = positions.withColumn("load_timestamp", timestamp(run.started_at))
        keyed_rows = assign_surrogate_keys(
            new_rows, _SURROGATE_KEY, table.summary().get("last_key", 0)
        )
        write_metrics = table.append(
            keyed_rows,
            run.id,
            last_key=F.max(_SURROGATE_KEY),
            position_date=lit(last_date),
        )

        # If the run fails here, the next run reprocesses these changes along with its own.
        totals = _compute_updated_totals(
            holdings, changes, snapshot_dates, change_metrics["row_count"]
        )
        holdings.upsert(totals, run.id, fact_commit=lit(fact_commit))
        job.count(
            processed=change_metrics["trades"] or 0, inserted=write_metrics["row_count"]
        )


def _aggregate_holding_changes(
    trade_changes: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Aggregate added and removed fact rows (`sign`) by holding and the first snapshot date that includes them."""
    linked_ids = {
        dimension.key: when(isnotnull(dimension.since), col(dimension.key))
        for dimension in FACT_TRADE.dimensions
    }
    signed_terms = {
        name: when(col("sign") > 0, term).otherwise(-term)
        for name, term in holding_terms().items()
    }
    position_date = coalesce(
        first_on_or_after("load_date", snapshot_dates), lit(max(snapshot_dates))
    )
    deltas = trade_changes.withColumns(
        linked_ids
        | signed_terms
        | {"trades": col("sign"), "position_date": position_date}
    )
    return deltas.groupBy(*_DIMENSION_LINK_COLUMNS, "position_date").agg(
        *_build_sum_expressions()
    )


def _compute_daily_holdings(
    holdings: Table,
    changes: DataFrame,
    snapshot_dates: Sequence[date],
    changed_accounts_only: bool,
) -> DataFrame:
    """Return each holding's totals as of each snapshot date: stored totals plus cumulative changes."""
    if len(snapshot_dates) == 1 and not holdings.commits():
        return changes
    existing_totals = holdings.read(
        changes.select("account_sk") if changed_accounts_only else None
    )
    movements = existing_totals.withColumn(
        "position_date", lit(min(snapshot_dates))
    ).unionByName(changes)
    sum_columns = {name: col(name) for name in _HOLDING_TOTAL_COLUMNS}
    return cumulative_totals_as_of(
        movements,
        list(_DIMENSION_LINK_COLUMNS),
        "position_date",
        snapshot_dates,
        "position_date",
        **sum_columns,
    )


def _compute_updated_totals(
    holdings: Table,
    changes: DataFrame,
    snapshot_dates: Sequence[date],
    change_count: int,
) -> DataFrame:
    """Return updated totals for the changed holdings. For a single-day initial load, these equal `changes`."""
    if len(snapshot_dates) == 1 and not holdings.commits():
        return changes
    existing_totals = holdings.read(changes.select(*_HOLDING_KEY), change_count)
    return (
        existing_totals.unionByName(changes.drop("position_date"))
        .groupBy(*_DIMENSION_LINK_COLUMNS)
        .agg(*_build_sum_expressions())
    )


def _build_sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in _HOLDING_TOTAL_COLUMNS]
