"""Tests that jobs shuffle only the rows and bytes they need, even with automatic broadcast joins disabled."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, expr, lit, sequence

from tallyhouse.feeds import ACCOUNTS, CASH, CUSTOMERS, FEEDS, PRICES, TRADES
from tallyhouse.functions.dates import weekdays
from tallyhouse.operators.bitsets import bitset_semi_join
from tallyhouse.operators.growth import compute_time_weighted_growth
from tallyhouse.plans.inputs import AS_OF, valid
from tallyhouse.plans.loads.landing import landing_parse_errors
from tallyhouse.plans.monitoring.lineage import layer_reconciliation
from tallyhouse.plans.portfolio.past_values import daily_account_value
from tallyhouse.plans.portfolio.performance import time_weighted_return
from tallyhouse.warehouse.core import Run
from tallyhouse.warehouse.corrections import restate_trades
from tallyhouse.warehouse.facts import FACT_TRADE
from tallyhouse.warehouse.positions import load_positions, position_table
from tallyhouse.warehouse.replay import (
    replay_dimension,
    replay_fact,
    replay_with_dimensions,
)
from tests.builders import (
    DEFAULT_TIMESTAMP,
    format_csv_line,
    history,
    record,
    values,
    write_data,
)
from tests.plan_checks import physical_plan, rows_moved


@pytest.fixture(autouse=True)
def nothing_looks_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_parse_errors_are_numbered_without_shuffling_valid_records(spark, tmp_path):
    # The malformed quantity is synthetic test data.
    valid_line, invalid_line = (
        format_csv_line(record(TRADES, quantity=quantity).values())
        for quantity in (10, "ten")
    )
    lines = [
        " ",
        format_csv_line(TRADES.fields),
        *(
            invalid_line if n % 211 == 0 else "" if n % 50 == 0 else valid_line
            for n in range(6000)
        ),
    ]
    file_metadata = {
        "relative_path": "Trades/a.csv",
        "last_modified": DEFAULT_TIMESTAMP,
    }
    records = [
        file_metadata | {"record_no": n + n // 100 - 3, "record_text": line}
        for n, line in enumerate(lines)
    ]
    with rows_moved(spark) as metrics:
        errors_df = landing_parse_errors(
            spark, write_data(tmp_path, landing_records=records)
        )
    expected = [
        (number, "quantity")
        for number, line in enumerate(filter(str.strip, lines))
        if line == invalid_line
    ]
    assert values(errors_df, "file_row_number", "error_field") == expected
    assert 0 < metrics["shuffled"] < len(lines) / 5


def test_time_weighted_return_does_not_shuffle_a_row_per_day(spark, tmp_path):
    trades = [record(TRADES, trade_id=f"T{n}", account_id=f"A{n}") for n in range(100)]
    data_dir = write_data(tmp_path, {TRADES: trades, PRICES: [record(PRICES)]})
    with rows_moved(spark) as metrics:
        returns = values(
            time_weighted_return(spark, data_dir),
            "trades",
            "invested_days",
            "growth_factor",
        )
    assert returns == [(1, 114, pytest.approx(6 / 5))] * 100
    assert 0 < metrics["shuffled"] < 10 * len(trades)


def test_large_amounts_cancel_across_partitions_of_skewed_portfolio(
    spark, configure, scattered
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100"})
    holding_periods = spark.range(201, numPartitions=8).selectExpr(
        "'A1' as account_id",
        "1L as trades",
        "if(id = 200, 2, 1) as first",
        "cast(case when id < 100 then 1e30BD when id < 200 then -1e30BD else 1 end as decimal(38,4)) as held",
        "if(id = 200, array(6L, 9L), array(7L, 8L, 999999999999L)) as prices",
        "cast(if(id = 200, 5, 0) as decimal(38,4)) as purchases",
        "cast(0 as decimal(38,4)) as sales",
    )
    growth_df = compute_time_weighted_growth(holding_periods, ["account_id"], 3).select(
        "trades", "invested_days", exp("log_growth")
    )
    assert list(map(tuple, growth_df.collect())) == [(201, 2, pytest.approx(9 / 5))]
    assert "skewed" in physical_plan(growth_df)


def timestamps_for_day(day):
    """Return the load timestamp and source file name for a record loaded on the given day of March 2024."""
    return {"load_timestamp": datetime(2024, 3, day), "source_file_name": f"{day}.csv"}


def replicate_rows(df, num_copies, **column_exprs):
    """Replicate each row `num_copies` times and apply SQL `column_exprs`, which can reference the copy number `n`."""
    replicated_df = df.withColumn("n", explode(sequence(lit(1), lit(num_copies))))
    column_exprs["file_row_number"] = "bigint(n)"
    return replicated_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )


def test_dimension_lookup_shuffles_only_first_occurrences(spark, warehouse):
    customer_versions = [
        record(CUSTOMERS, **timestamps_for_day(5)),
        record(CUSTOMERS, email="new@example.com", **timestamps_for_day(6)),
    ]
    for dimension in FACT_TRADE.dimensions:
        records = (
            customer_versions
            if dimension.feed is CUSTOMERS
            else [record(dimension.feed)]
        )
        replay_dimension(warehouse, dimension, history(spark, dimension.feed, *records))
    trade_records = [
        record(
            TRADES,
            trade_id=f"T{first_day}-",
            **timestamps_for_day(day) | {"source_file_name": f"{day}-{first_day}.csv"},
        )
        for first_day in (4, 5, 6)
        for day in (first_day, 7)
    ]
    trades = replicate_rows(
        history(spark, TRADES, *trade_records), 500, trade_id="trade_id || n"
    )
    with rows_moved(spark) as metrics:
        table = replay_fact(warehouse, FACT_TRADE, trades)
    counts_df = table.read().groupBy("customer_id", "customer_since").count()
    assert values(counts_df, *counts_df.columns) == [
        (None, None, 500),
        ("C1", date(2024, 3, 5), 500),
        ("C1", date(2024, 3, 6), 500),
    ]
    job_log_df = warehouse.log.read().filter("target_object = 'gold.fact_trade'")
    assert values(job_log_df, "rows_processed", "rows_inserted") == [(3000, 1500)]
    assert 0 < metrics["shuffled"] < 3000 + 3.5 * 1500


def test_hot_and_null_keys_are_deduplicated_before_shuffle(spark, warehouse):
    trades = replicate_rows(
        history(spark, TRADES, record(TRADES)),
        80_000,
        trade_id="if(n % 2 = 0, 'T1', null)",
    )
    with rows_moved(spark) as metrics:
        table = replay_fact(
            warehouse,
            FACT_TRADE,
            trades.withColumn("quantity", col("n").cast("decimal(18,4)")),
        )
    assert values(table.read(), "trade_id", "quantity") == [
        (None, 79_999),
        ("T1", 80_000),
    ]
    assert 0 < metrics["shuffled"] < 2000


def test_reconciliation_shuffles_trades_once_to_load_and_once_to_count(spark, tmp_path):
    trades = [
        record(TRADES, trade_id=f"T{n}", **timestamps_for_day(day))
        for day in (4, 5)
        for n in range(100 * day)
    ]
    with rows_moved(spark) as metrics:
        reconciliation_df = layer_reconciliation(
            spark, write_data(tmp_path, {TRADES: trades})
        )
        assert values(reconciliation_df, "received", "already_stored", "fact_rows") == [
            (400, 0, 400),
            (500, 400, 500),
        ]
    assert 0 < metrics["shuffled"] < 2.5 * len(trades)


def test_reconciliation_accounts_for_rejected_duplicate_and_null_ids(spark, tmp_path):
    batches_by_day = {
        4: [("1", 0), ("2", 1), (None, 1), (None, 1)],
        5: [("1", 1), ("2", 1), ("2", 0), (None, 1)],
        6: [("1", 1), ("2", 1), ("UNKNOWN", 1), ("", 1)],
        7: [(None, None)],
    }
    rows = [
        (key, amount, timestamps_for_day(day))
        for day, batch in batches_by_day.items()
        for key, amount in batch
    ]
    trades = [
        record(TRADES, trade_id=key, quantity=amount, **metadata)
        for key, amount, metadata in rows
    ]
    cash = [
        record(
            CASH,
            cash_transaction_id=key,
            reference_number=f"R{key}",
            amount=amount,
            **metadata,
        )
        for key, amount, metadata in rows
    ]
    reconciliation_df = layer_reconciliation(
        spark, write_data(tmp_path, {TRADES: trades, CASH: cash})
    )
    assert values(
        reconciliation_df,
        "feed",
        F.day("load_date"),
        "duplicates",
        "rejected",
        "already_stored",
        "inserted",
    ) == [
        ("cash_feed", 4, 1, 1, 0, 2),
        ("cash_feed", 5, 1, 1, 1, 1),
        ("cash_feed", 6, 0, 0, 3, 1),
        ("cash_feed", 7, 0, 1, 0, 0),
        ("trade_feed", 4, 1, 1, 0, 2),
        ("trade_feed", 5, 1, 1, 0, 2),
        ("trade_feed", 6, 0, 0, 2, 2),
        ("trade_feed", 7, 0, 1, 0, 0),
    ]


def test_validation_only_columns_are_pruned_before_shuffle(spark, tmp_path):
    price_versions = [
        record(PRICES, price_id="P2", security_id="S2", low_price=low)
        for low in (5, 99)
    ]
    prices = valid(
        spark, write_data(tmp_path, {PRICES: [record(PRICES), *price_versions]}), PRICES
    ).select("security_id")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", physical_plan(prices, "formatted")
    )
    assert exchange_inputs and not any(
        "low_price" in columns for columns in exchange_inputs
    )
    assert values(prices, "security_id") == ["S1"]


def test_restatement_shuffles_full_rows_only_for_changed_trades(spark, warehouse):
    trade = history(spark, TRADES, record(TRADES))
    trades = replicate_rows(
        trade, 3000, trade_id="'T' || n", account_id="sha2(string(n), 512)"
    )
    table = replay_fact(warehouse, FACT_TRADE, trades)
    run = Run()
    original_keys = values(
        table.read().filter("trade_id = 'T64'"), "trade_sk", "account_id"
    )
    with rows_moved(spark) as metrics:
        restate_trades(
            warehouse,
            trades.withColumn("quantity", expr("if(n = 64, 30, quantity)")),
            run,
        )
    assert values(
        table.changes(run.id), "trade_sk", "account_id", "net_trade_amount"
    ) == [(*original_keys[0], 150)]
    assert 0 < metrics["shuffled_bytes"] < 3000 * 64


@pytest.mark.parametrize("most_words", [0, 100])
def test_bitset_semi_join_returns_exactly_the_matching_rows(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr("tallyhouse.operators.bitsets.BROADCAST_WORDS", most_words)
    df = spark.range(-70, 200).union(spark.range(2**40, 2**40 + 70))
    expected_ids = [-65, -1, 0, 63, 64, 2**40 + 63]
    assert (
        values(
            bitset_semi_join(df, df.filter(col("id").isin(expected_ids)), "id"), "id"
        )
        == expected_ids
    )


def load_accounts_with_a_trade_each(warehouse, num_accounts):
    feed_dfs = {feed: history(warehouse.spark, feed, record(feed)) for feed in FEEDS}
    feed_dfs[ACCOUNTS] = replicate_rows(
        feed_dfs[ACCOUNTS],
        num_accounts,
        account_id="'A' || n",
        account_number="'N' || n",
    )
    feed_dfs[TRADES] = replicate_rows(
        feed_dfs[TRADES], num_accounts, trade_id="'T' || n", account_id="'A' || n"
    )
    replay_with_dimensions(warehouse, FACT_TRADE, feed_dfs.__getitem__)


def take_snapshot(warehouse):
    """Load a position snapshot and return the inserted rows and the shuffled row count."""
    run = Run()
    prices = history(warehouse.spark, PRICES, record(PRICES))
    with rows_moved(warehouse.spark) as metrics:
        load_positions(
            warehouse,
            prices.withColumn("position_date", col("load_date")),
            [DEFAULT_TIMESTAMP.date()],
            run,
        )
    inserted_df = position_table(warehouse).changes(run.id)
    return (
        values(inserted_df, "security_id", "market_value", "portfolio_weight_pct"),
        metrics["shuffled"],
    )


def test_snapshot_rerun_shuffles_only_changed_accounts(spark, warehouse):
    load_accounts_with_a_trade_each(warehouse, 2000)
    take_snapshot(warehouse)
    new_trades = [
        record(
            TRADES,
            trade_id=f"T-{security}",
            security_id=security,
            **timestamps_for_day(5),
        )
        for security in ("S1", "S2")
    ]
    replay_fact(warehouse, FACT_TRADE, history(spark, TRADES, *new_trades))
    inserted_rows, shuffled_count = take_snapshot(warehouse)
    assert inserted_rows == [(None, 0, 0)] and 0 < shuffled_count < 200


def test_initial_snapshot_shuffles_holdings_only_for_totals_and_weights(warehouse):
    load_accounts_with_a_trade_each(warehouse, 2000)
    inserted_rows, shuffled_count = take_snapshot(warehouse)
    assert inserted_rows == [("S1", 60, 100)] * 2000 and 0 < shuffled_count < 4.5 * 2000
