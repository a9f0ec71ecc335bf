"""End-to-end tests of warehouse refreshes over several days, from landing CSV files to position snapshots."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.__main__ import main
from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    FEEDS,
    PRICES,
    SECURITIES,
    TRADES,
)
from tallyhouse.plans.loads.end_to_end import SimulatedOutageError, FactOutageWarehouse
from tallyhouse.plans.loads.gold import fact_trade, to_business_keys
from tallyhouse.sources.landing import list_landing_files
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.bronze import bronze_table, unparsable_table
from tallyhouse.warehouse.core import Warehouse
from tallyhouse.warehouse.dimensions import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    DIM_SECURITY,
    DIMENSIONS,
    dimension_table,
)
from tallyhouse.warehouse.facts import FACT_CASH, FACT_TRADE, FACTS, fact_table
from tallyhouse.warehouse.housekeeping import compact_tables
from tallyhouse.warehouse.positions import position_table
from tallyhouse.warehouse.refresh import ingest, refresh, refresh_from_listing
from tallyhouse.warehouse.replay import replay_dimension, replay_fact
from tallyhouse.warehouse.silver import rejected_table, silver_table
from tests.builders import history, write_landing_file, record, values
from tests.comparing import assert_same_rows

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2024, 3, day) for day in (4, 5, 6, 7))
NEWER = {"updated_at": datetime(2024, 3, 5, 8)}
OLDER = {"updated_at": datetime(2024, 3, 1, 8)}
SECOND_CUSTOMER = {"customer_id": "C2", "tax_identifier": "900-00-0002"}
SECOND_SECURITY = {"security_id": "S2", "isin_code": "XS000000002"}

DELIVERIES = {
    MONDAY: {
        CUSTOMERS: [{}, SECOND_CUSTOMER],
        ACCOUNTS: [{}],
        SECURITIES: [{}, SECOND_SECURITY],
        TRADES: [
            {"trade_status": "PENDING"},
            {"trade_id": "T2", "security_id": "S2"},
            {"trade_id": "T3", "account_id": "A2"},
            {"trade_id": "T4", "quantity": 0},
            {"trade_id": "T5", "quantity": "ten"},
        ],
        CASH: [
            {},
            {"cash_transaction_id": None, "account_id": None, "reference_number": "R2"},
        ],
        PRICES: [{}, {"price_id": "P2", "security_id": "S2"}],
    },
    TUESDAY: {
        CUSTOMERS: [
            NEWER | {"email": "new@example.com"},
            SECOND_CUSTOMER | NEWER | {"risk_profile": "HIGH"},
        ],
        ACCOUNTS: [
            {"account_status": "CLOSED"},
            {"account_id": "A2", "account_number": "N2"},
        ],
        SECURITIES: [SECOND_SECURITY | NEWER | {"exchange_code": "XNEW"}],
        TRADES: [NEWER | {"trade_status": "CANCELLED"}],
    },
    WEDNESDAY: {CASH: [OLDER | {"amount": 7}]},
    THURSDAY: {
        TRADES: [{"trade_id": "T6", "security_id": "S2"}],
        PRICES: [{"price_id": "P3", "security_id": "S2", "adjusted_close_price": 8}],
    },
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for day, rows_by_feed in DELIVERIES.items():
        for feed, rows in rows_by_feed.items():
            write_landing_file(
                landing_dir,
                feed,
                f"{day}.csv",
                day,
                *(record(feed, **overrides) for overrides in rows),
            )
    return str(landing_dir)


@pytest.fixture(scope="module")
def daily(spark, landing, tmp_path_factory):
    """Return a warehouse that has been refreshed once at the end of each day."""
    warehouse_dir = tmp_path_factory.mktemp("daily") / "not a [pattern]"
    return [refresh(spark, landing, warehouse_dir, day) for day in DELIVERIES][-1]


def collect_table_contents(warehouse):
    """Collect the rows of every data table, excluding run-specific ids, surrogate keys and timestamps."""
    table_getters = (bronze_table, unparsable_table, silver_table, rejected_table)
    tables = [
        get_table(warehouse, feed).read()
        for feed in FEEDS
        for get_table in table_getters
    ]
    tables += [dimension_table(warehouse, dimension).read() for dimension in DIMENSIONS]
    tables += [fact_table(warehouse, fact).read() for fact in FACTS] + [
        position_table(warehouse).read()
    ]
    normalized = [
        to_business_keys(df).drop("load_batch_id", "audit_job_id", "rejected_timestamp")
        for df in tables
    ]
    return [values(df, *df.columns) for df in normalized]


@pytest.fixture(scope="module")
def expected(daily):
    return collect_table_contents(daily)


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.root).rglob("*"))


def test_bronze_detects_changes_by_timestamps_only(daily):
    assert values(
        bronze_table(daily, ACCOUNTS).read(), "account_id", "account_status"
    ) == [
        ("A1", "ACTIVE"),
        ("A2", "ACTIVE"),
    ]
    assert values(
        bronze_table(daily, CASH).read(), "cash_transaction_id", "amount"
    ) == [(None, 100), ("M1", 7)]
    assert values(
        unparsable_table(daily, TRADES).read(), "file_row_number", "error_value"
    ) == [(5, "ten")]


def test_silver_keeps_latest_batch_and_quarantine_accumulates_rejects(daily):
    assert values(silver_table(daily, TRADES).read(), "trade_id") == ["T6"]
    assert values(silver_table(daily, CUSTOMERS).read(), "risk_profile") == [
        "HIGH",
        "LOW",
    ]
    assert values(
        rejected_table(daily, TRADES).read(), "trade_id", "rejection_reason"
    ) == [("T4", "INVALID_QUANTITY")]


def test_only_tracked_column_changes_create_scd2_versions(daily):
    customers = dimension_table(daily, DIM_CUSTOMER).read()
    assert values(
        customers,
        "customer_id",
        "effective_start_date",
        "effective_end_date",
        "is_current",
        "risk_profile",
    ) == [
        ("C1", MONDAY, MONDAY, False, "LOW"),
        ("C1", TUESDAY, None, True, "LOW"),
        ("C2", MONDAY, None, True, "LOW"),
    ]
    change_log = dimension_table(daily, DIM_CUSTOMER).changes()
    assert (
        len(set(values(change_log, "customer_sk")))
        == len(set(values(customers, "customer_sk")))
        == 3
    )


def test_facts_keep_first_version_and_dimension_keys(daily):
    trades = fact_table(daily, FACT_TRADE).read()
    (account_key,) = values(
        dimension_table(daily, DIM_ACCOUNT).read().filter("account_id = 'A1'"),
        "account_sk",
    )
    assert values(
        trades, "trade_id", "trade_status", "account_sk", "customer_since"
    ) == [
        ("T1", "PENDING", account_key, MONDAY),
        ("T2", "COMPLETED", account_key, MONDAY),
        ("T3", "COMPLETED", -1, None),
        ("T6", "COMPLETED", account_key, TUESDAY),
    ]
    assert len(set(values(trades, "trade_sk"))) == 4
    assert ("UNKNOWN", -1, -1) in values(
        fact_table(daily, FACT_CASH).read(),
        "cash_transaction_id",
        "account_sk",
        "customer_sk",
    )


def test_snapshots_price_current_versions_from_latest_batch(daily):
    positions = position_table(daily).read().filter("account_id = 'A1'")
    assert values(
        positions, "position_date", "security_id", "security_since", "market_value"
    ) == [
        (MONDAY, "S1", MONDAY, 60),
        (MONDAY, "S2", MONDAY, 60),
        (TUESDAY, "S1", MONDAY, 60),
        (TUESDAY, "S2", MONDAY, 0),
        (THURSDAY, "S1", MONDAY, 0),
        (THURSDAY, "S2", MONDAY, 0),
        (THURSDAY, "S2", TUESDAY, 80),
    ]


def test_audit_log_records_row_counts_and_omits_jobs_without_input(daily):
    count_columns = ("rows_processed", "rows_inserted", "rows_updated", "rows_failed")
    counts_by_target = {}
    for target, _, *counts in values(
        daily.log.read(), "target_object", "start_time", *count_columns
    ):
        counts_by_target.setdefault(target, []).append(tuple(counts))
    assert counts_by_target["bronze.trades"] == [
        (4, 4, 0, 1),
        (1, 0, 1, 0),
        (0, 0, 0, 0),
        (1, 1, 0, 0),
    ]
    assert counts_by_target["silver.trades"] == [
        (4, 3, 0, 1),
        (1, 1, 0, 0),
        (1, 1, 0, 0),
    ]
    assert counts_by_target["gold.dim_customer"] == [(2, 2, 0, 0), (2, 1, 1, 0)]
    assert counts_by_target["gold.fact_trade"] == [
        (3, 3, 0, 0),
        (1, 0, 0, 0),
        (1, 1, 0, 0),
    ]
    assert set(values(daily.log.read(), "job_status")) == {"SUCCESS"}


def test_rerun_without_new_files_is_noop(spark, landing, daily):
    files_before = list_warehouse_files(daily)
    refresh(spark, landing, daily.root, date(2024, 3, 8))
    assert list_warehouse_files(daily) == files_before


def test_cli_backfill_matches_daily_runs(landing, warehouse, expected, capsys):
    main(
        [
            "refresh",
            "--landing",
            landing,
            "--warehouse",
            warehouse.root,
            "--date",
            str(THURSDAY),
        ]
    )
    assert collect_table_contents(warehouse) == expected
    main(["status", "--warehouse", warehouse.root])
    status = capsys.readouterr().out
    assert "load_gold_fact_portfolio_position" in status and re.search(
        r"trades *\|quantity.*\|ten", status
    )


def test_cli_queries_tables_and_exports_replayable_history(
    spark, daily, tmp_path, capsys
):
    main(
        [
            "sql",
            "--warehouse",
            daily.root,
            "SELECT email FROM gold_dim_customer WHERE is_current",
        ]
    )
    assert "new@example.com" in capsys.readouterr().out
    main(["export", "--warehouse", daily.root, "--data", str(tmp_path)])
    stored = to_business_keys(fact_table(daily, FACT_TRADE).read())
    assert_same_rows(fact_trade(spark, tmp_path).toArrow(), stored.toArrow())


def test_refresh_resumes_after_interrupted_run(spark, landing, warehouse, expected):
    listing = list_landing_files(spark, landing)
    ingest(warehouse, listing, MONDAY)
    with pytest.raises(SimulatedOutageError):
        refresh_from_listing(
            FactOutageWarehouse(spark, warehouse.root), listing, THURSDAY
        )
    failed = warehouse.log.read().filter(
        (col("job_status") == "FAILED") & col("error_message").contains("drill")
    )
    assert values(failed, "target_object") == [
        "gold.fact_cash_transaction",
        "gold.fact_trade",
    ]
    keys_before = values(
        dimension_table(warehouse, DIM_CUSTOMER).read(), "customer_sk", "email"
    )

    compact_tables(warehouse, min_commits=1)
    refresh(spark, landing, warehouse.root, THURSDAY)
    assert collect_table_contents(warehouse) == expected
    assert set(keys_before) < set(
        values(dimension_table(warehouse, DIM_CUSTOMER).read(), "customer_sk", "email")
    )


def test_crash_before_each_commit_causes_no_data_loss_or_duplicates(
    spark, landing, warehouse, expected, monkeypatch
):
    original_publish = Table.publish
    crashed_paths = set()

    def crash_once(table, *args):
        if (
            table.folder.path.endswith(("trades", "_trade", "_position"))
            and table.folder.path not in crashed_paths
        ):
            crashed_paths.add(table.folder.path)
            raise ConnectionError("storage is gone")
        original_publish(table, *args)

    monkeypatch.setattr(Table, "publish", crash_once)
    for _ in range(6):
        with pytest.raises(ConnectionError):
            refresh(spark, landing, warehouse.root, THURSDAY)
    refresh(spark, landing, warehouse.root, THURSDAY)
    assert collect_table_contents(warehouse) == expected


def test_same_day_rerun_loads_only_new_files(spark, tmp_path, warehouse):
    landing = tmp_path / "landing"
    for feed in (CUSTOMERS, ACCOUNTS, TRADES):
        write_landing_file(landing, feed, "first.csv", MONDAY, record(feed))
    refresh(spark, landing, warehouse.root, MONDAY)
    write_landing_file(
        landing,
        CUSTOMERS,
        "second.csv",
        MONDAY,
        record(CUSTOMERS, **NEWER, email="new@example.com"),
    )
    write_landing_file(
        landing, TRADES, "resent/first.csv", MONDAY, record(TRADES, trade_id="ignored")
    )
    late_trades = [
        record(TRADES, trade_id="T2"),
        record(TRADES, trade_id="T3", account_id="A9"),
    ]
    write_landing_file(
        landing, TRADES, "copied_with_an_old_time.csv", date(2024, 1, 1), *late_trades
    )
    refresh(spark, landing, warehouse.root, MONDAY)

    assert values(
        fact_table(warehouse, FACT_TRADE).read(), "trade_id", "load_date"
    ) == [(f"T{n}", MONDAY) for n in (1, 2, 3)]
    assert values(position_table(warehouse).read(), "account_id", "net_quantity") == [
        (None, 10),
        ("A1", 10),
    ]
    versions = values(
        dimension_table(warehouse, DIM_CUSTOMER).read(),
        "effective_start_date",
        "effective_end_date",
    )
    assert versions == [(MONDAY, None), (MONDAY, date(2024, 3, 3))]


def test_refresh_and_replay_agree_on_null_and_literal_unknown_ids(
    spark, tmp_path, warehouse
):
    """Each feed has a valid row with the literal id UNKNOWN and a newer, rejected row with a null id."""
    invalid_overrides = {
        DIM_ACCOUNT: {"account_number": "N2", "base_currency": "?"},
        DIM_SECURITY: {"isin_code": "?"},
        FACT_CASH: {"reference_number": "R2", "amount": 0},
    }
    replay_warehouse = Warehouse(spark, tmp_path / "replayed")
    replayed_ids = {}
    for target, overrides in invalid_overrides.items():
        feed = target.feed
        rows = [
            record(feed, **{feed.key: "UNKNOWN"}),
            record(feed, **{feed.key: None}, **overrides, **NEWER),
        ]
        write_landing_file(tmp_path / "landing", feed, "file.csv", MONDAY, *rows)
        replay = replay_fact if target is FACT_CASH else replay_dimension
        replayed_ids[target] = values(
            replay(replay_warehouse, target, history(spark, feed, *rows)).read(),
            feed.key,
        )
    assert list(replayed_ids.values()) == [["UNKNOWN"], [], []]

    refresh(spark, tmp_path / "landing", warehouse.root, MONDAY)
    for target, ids in replayed_ids.items():
        get_table = fact_table if target is FACT_CASH else dimension_table
        assert values(get_table(warehouse, target).read(), target.feed.key) == ids


def test_feed_can_be_added_through_config_only(spark, tmp_path, warehouse, capsys):
    fields = {"rate": "decimal(10,4)", "code": "string"}
    config = {"name": "fees", "folder": "Fees", "history": "fee_feed", "fields": fields}
    (tmp_path / "fees.json").write_text(
        json.dumps(config | {"business_key": "code", "hashed": ["rate"]})
    )
    feed_dir = tmp_path / "landing/Fees"
    feed_dir.mkdir(parents=True)
    command = [
        "ingest",
        "--landing",
        str(feed_dir.parent),
        "--warehouse",
        warehouse.root,
    ]
    (feed_dir / "1.csv").write_text("rate,code\n1,a\n2,a\n3,b\nfree,c\n")
    main([*command, "--add-feed", str(tmp_path / "fees.json")])
    (feed_dir / "2.csv").write_text("rate,code\n4,b\n")
    main(command)
    main(command)

    main(
        [
            "sql",
            "--warehouse",
            warehouse.root,
            "SELECT feed, error_field, error_value FROM skipped_records",
        ]
    )
    assert re.search(r"fees *\|rate *\|free", capsys.readouterr().out)
    assert values(spark.table("bronze_fees"), "code", "rate") == [("a", 2), ("b", 4)]
