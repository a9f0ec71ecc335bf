"""Tests that incremental loads lose no data and that their cost scales with the batch size."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, format_string, lit, sequence

from tallyhouse.feeds import ACCOUNTS, CUSTOMERS, FEEDS, PRICES, SECURITIES, TRADES
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.history import read_history
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.core import Run
from tallyhouse.warehouse.corrections import repair_late_links, restate_trades
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIMENSIONS
from tallyhouse.warehouse.facts import FACT_TRADE, FACTS, fact_table
from tallyhouse.warehouse.positions import position_table
from tallyhouse.warehouse.replay import (
    load_gold_incremental,
    replay_dimension,
    replay_fact,
    get_valid_batches,
)
from tests.builders import history, record, values, write_data
from tests.plan_checks import rows_moved


def timestamps_for_day(day):
    """Return the timestamps and source file name for a record updated and loaded on the given day of March 2024."""
    return {
        "updated_at": datetime(2024, 3, day),
        "load_timestamp": datetime(2024, 3, day),
        "source_file_name": f"{day}.csv",
    }


def load_increment(warehouse, day, records_by_feed):
    """Incrementally load records into the gold layer and return the rows inserted into the day's position snapshot."""
    feed_dfs = {
        feed: history(warehouse.spark, feed, *records_by_feed.get(feed, ()))
        for feed in FEEDS
    }
    inserted_df = position_table(warehouse).changes(
        load_gold_incremental(warehouse, feed_dfs, date(2024, 3, day)).id
    )
    return values(
        inserted_df,
        "account_id",
        "security_id",
        "net_quantity",
        "market_value",
        "portfolio_weight_pct",
    )


def test_replay_after_partial_day_load_includes_all_valid_ids(
    spark, warehouse, awkward_dir
):
    def assert_all_ids_loaded(target):
        history_df = read_history(spark, awkward_dir, target.feed)
        key = target.feed.key
        replay = replay_fact if target in FACTS else replay_dimension
        is_last_day = col("load_date") == lit(
            history_df.agg(F.max("load_date")).first()[0]
        )
        replay(
            warehouse,
            target,
            history_df.filter(~is_last_day | (col("file_row_number") % 2 == 0)),
        )
        target_df = replay(warehouse, target, history_df).read()
        valid_ids = {
            target.defaults.get(key) if value is None else value
            for value in values(get_valid_batches(history_df, target), key)
        }
        assert valid_ids <= set(values(target_df, key))
        assert replay(warehouse, target, history_df).summary()["row_count"] == 0

    run_in_parallel(spark, assert_all_ids_loaded, [*DIMENSIONS, *FACTS])


def test_late_arriving_rows_load_exactly_once_after_failure(
    spark, warehouse, monkeypatch
):
    initial_trades = [
        record(TRADES, trade_id=None, **timestamps_for_day(4)),
        record(TRADES, trade_id=None, **timestamps_for_day(5)),
        record(TRADES, **timestamps_for_day(5)),
    ]
    late_trades = [
        record(TRADES, trade_id="T2", **timestamps_for_day(4)),
        record(TRADES, trade_id="T3", **timestamps_for_day(5)),
    ]
    replay_fact(warehouse, FACT_TRADE, history(spark, TRADES, *initial_trades))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tallyhouse.warehouse.replay.load_fact", lambda *_: 1 / 0)
        replay_fact(
            warehouse, FACT_TRADE, history(spark, TRADES, *initial_trades, *late_trades)
        )
    for _ in range(2):
        table = replay_fact(
            warehouse, FACT_TRADE, history(spark, TRADES, *initial_trades, *late_trades)
        )
        assert values(table.read(), "trade_id") == [None, None, "T1", "T2", "T3"]


def test_late_arriving_dimension_row_is_not_backdated_before_existing_versions(
    spark, warehouse
):
    replay_dimension(
        warehouse,
        DIM_CUSTOMER,
        history(spark, CUSTOMERS, record(CUSTOMERS, **timestamps_for_day(6))),
    )
    late_df = history(
        spark, CUSTOMERS, record(CUSTOMERS, customer_id="C2", **timestamps_for_day(4))
    )
    versions = replay_dimension(warehouse, DIM_CUSTOMER, late_df).read()
    assert values(versions, "customer_id", "effective_start_date") == [
        ("C1", date(2024, 3, 6)),
        ("C2", date(2024, 3, 6)),
    ]


def test_snapshots_reflect_new_trades_link_repairs_and_restatements(
    spark, warehouse, monkeypatch
):
    second_security = {
        "security_id": "S2",
        "isin_code": "XS000000002",
        "price_id": "P2",
    }
    initial_records = {
        feed: [record(feed), record(feed, **second_security)]
        for feed in (SECURITIES, PRICES)
    } | {TRADES: [record(TRADES)]}
    assert load_increment(warehouse, 4, initial_records) == [(None, "S1", 10, 60, 100)]
    assert (
        load_increment(
            warehouse,
            4,
            initial_records | {ACCOUNTS: [record(ACCOUNTS, **timestamps_for_day(5))]},
        )
        == []
    )

    repair_late_links(warehouse, Run())
    restate_trades(
        warehouse, history(spark, TRADES, record(TRADES, quantity=30)), Run()
    )
    original_upsert = Table.upsert

    def fail_on_holdings(table, *args, **kwargs):
        return (
            1 / 0
            if table.folder.path.endswith("holdings")
            else original_upsert(table, *args, **kwargs)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "upsert", fail_on_holdings)
        load_increment(warehouse, 5, {})
    assert load_increment(
        warehouse,
        5,
        {
            TRADES: [
                record(
                    TRADES, trade_id="T2", **second_security, **timestamps_for_day(5)
                )
            ]
        },
    ) == [("A1", "S2", 10, 60, 25)]
    stale_quote = record(PRICES, adjusted_close_price=99, **timestamps_for_day(1))
    assert load_increment(warehouse, 6, {PRICES: [stale_quote]}) == [
        ("A1", "S1", 30, 180, 75),
        ("A1", "S2", 10, 60, 25),
    ]


def test_small_incremental_load_avoids_full_fact_table_scan(spark, warehouse):
    id_columns = {
        "trade_id": format_string("T%08d", "id"),
        "file_row_number": col("id"),
    }
    trades = history(spark, TRADES, record(TRADES)).withColumn(
        "id", explode(sequence(lit(1), lit(150_000)))
    )
    feed_dfs = {feed: history(spark, feed, record(feed)) for feed in FEEDS} | {
        TRADES: trades.withColumns(id_columns)
    }
    load_gold_incremental(warehouse, feed_dfs, date(2024, 3, 4))

    duplicate_trade, new_trade = (
        record(TRADES, trade_id=trade_id, **timestamps_for_day(5))
        for trade_id in ("T00000007", "T00150001")
    )
    with rows_moved(spark) as metrics:
        assert load_increment(warehouse, 5, {TRADES: [duplicate_trade, new_trade]}) == [
            ("A1", "S1", 1_500_010, 9_000_060, 100)
        ]
    assert 0 < metrics["read"] < 150_000 / 3 and metrics["shuffled"] < 1000
    assert fact_table(warehouse, FACT_TRADE).read().count() == 150_001


def test_incremental_load_scans_each_feed_once(spark, warehouse, tmp_path):
    load_increment(warehouse, 4, {feed: [record(feed)] for feed in FEEDS})
    new_records = {
        TRADES: [
            record(TRADES, trade_id=trade_id, **timestamps_for_day(5))
            for trade_id in ("T1", "T2", "T2", None, None)
        ],
        PRICES: [record(PRICES, adjusted_close_price=7, **timestamps_for_day(5))],
    }
    data_dir = write_data(
        tmp_path,
        {
            feed: [record(feed)] * 5000 + records
            for feed, records in new_records.items()
        },
    )
    feed_dfs = {
        feed: read_history(spark, data_dir, feed).filter("load_date = '2024-03-05'")
        for feed in FEEDS
    }
    for expected in ([(30, 210)], []):
        with rows_moved(spark) as metrics:
            run = load_gold_incremental(warehouse, feed_dfs, date(2024, 3, 5))
        assert (
            values(
                position_table(warehouse).changes(run.id),
                "net_quantity",
                "market_value",
            )
            == expected
        )
        assert 0 < metrics["read"] < 2.5 * 5000


def test_initial_load_without_hot_keys_does_not_split_history_scan(
    spark, warehouse, tmp_path
):
    edge_cases = [
        record(TRADES, trade_id=trade_id, quantity=quantity)
        for trade_id in (None, "", "T1")
        for quantity in (1, 2)
    ]
    trades = [*(record(TRADES, trade_id=f"T{n}") for n in range(1000)), *edge_cases]
    history_df = read_history(spark, write_data(tmp_path, {TRADES: trades}), TRADES)
    with rows_moved(spark) as metrics:
        table = replay_fact(warehouse, FACT_TRADE, history_df)
    assert values(table.read().filter("quantity < 10"), "trade_id", "quantity") == [
        (None, 2),
        ("", 2),
        ("T1", 2),
    ]
    assert 0 < metrics["read"] < 3.5 * len(trades)
