"""Tests for streaming jobs under restarts, failures, corrections and out-of-order data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.feeds import CASH, PRICES, TRADES
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.batches import run_available_now
from tallyhouse.streaming.live_tables import (
    HOURLY_VOLUME,
    late_trade_table,
    latest_price_table,
    read_running_positions,
    track_hourly_volume,
    track_latest_prices,
    track_positions,
)
from tallyhouse.streaming.loads import consume_changes, ingest_on_arrival
from tallyhouse.streaming.pass_through import (
    alert_table,
    match_deposits,
    watch_pass_through,
)
from tallyhouse.warehouse.bronze import bronze_table
from tallyhouse.warehouse.core import Run
from tallyhouse.warehouse.silver import rejected_table, silver_table
from tests.builders import (
    DEFAULT_TIMESTAMP,
    history,
    write_landing_file,
    record,
    values,
)
from tests.plan_checks import get_output_row_counts

NEWER = DEFAULT_TIMESTAMP + timedelta(hours=1)
OLDER = DEFAULT_TIMESTAMP - timedelta(hours=1)


def run_streaming_job(warehouse, job, feed, *records):
    """Append the records to the source table, then start the job and run it until all available data is processed."""
    input_df = history(warehouse.spark, feed, *records)
    source_table = warehouse.table("inbox.rows", dict(input_df.dtypes))
    if records:
        source_table.append(input_df, Run().id)
    run_available_now(job(warehouse, source_table.stream()))


def crash_after_commit_to(monkeypatch, table_path):
    """Simulate a process crash immediately after the next successful commit to the given table."""
    original_publish = Table.publish

    def publish_then_crash(table, *args):
        original_publish(table, *args)
        if table.folder.path.endswith(table_path):
            monkeypatch.undo()
            raise ConnectionError("the process died")

    monkeypatch.setattr(Table, "publish", publish_then_crash)


def test_bronze_changes_reach_silver_exactly_once(warehouse, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"

    def run_pipeline():
        run_available_now(ingest_on_arrival(warehouse, landing_dir))
        run_available_now(
            consume_changes(warehouse, TRADES, bronze_table(warehouse, TRADES).stream())
        )

    landing_dir.mkdir()
    run_pipeline()
    write_landing_file(
        landing_dir,
        TRADES,
        "1.csv",
        date(2024, 3, 4),
        record(TRADES),
        record(TRADES, trade_id="T2", quantity=0),
    )
    crash_after_commit_to(monkeypatch, "rejected/trades")
    with pytest.raises(StreamingQueryException):
        run_pipeline()
    write_landing_file(
        landing_dir,
        TRADES,
        "2.csv",
        date(2024, 3, 5),
        record(TRADES),
        record(TRADES, trade_id="T3"),
    )
    run_pipeline()
    logged_job_count = warehouse.log.read().count()
    bronze_table(warehouse, TRADES).compact(min_commits=1)
    run_pipeline()

    assert values(silver_table(warehouse, TRADES).read(), "trade_id") == ["T3"]
    assert values(rejected_table(warehouse, TRADES).read(), "trade_id") == ["T2"]
    assert warehouse.log.read().count() == logged_job_count


@pytest.mark.parametrize("crash_at", ["state/positions", "live/positions"])
def test_correction_retracts_original_trade_exactly_once(
    warehouse, monkeypatch, crash_at
):
    trade_ids = ["T1", "T2", None, ""]
    run_streaming_job(
        warehouse,
        track_positions,
        TRADES,
        *(
            record(TRADES, trade_id=trade_id, security_id=f"S{trade_id}")
            for trade_id in trade_ids
        ),
    )
    crash_after_commit_to(monkeypatch, crash_at)
    with pytest.raises(StreamingQueryException):
        run_streaming_job(
            warehouse,
            track_positions,
            TRADES,
            record(
                TRADES,
                trade_id="T1",
                account_id="A2",
                trade_type="SELL",
                updated_at=NEWER,
            ),
            record(TRADES, trade_id="T2", quantity=99, updated_at=OLDER),
            record(TRADES, trade_id=None, quantity=0, updated_at=NEWER),
        )
    run_streaming_job(warehouse, track_positions, TRADES)
    assert values(
        read_running_positions(warehouse),
        "account_id",
        "security_id",
        "trades",
        "net_quantity",
    ) == [
        ("A1", "S", 1, 10),
        ("A1", "ST2", 1, 10),
        ("A2", "S1", 1, -10),
    ]


def test_stale_and_invalid_quotes_do_not_overwrite_latest_price(warehouse):
    run_streaming_job(warehouse, track_latest_prices, PRICES, record(PRICES))
    stale_quote = record(
        PRICES, price_date=date(2024, 3, 1), adjusted_close_price=1, updated_at=NEWER
    )
    run_streaming_job(
        warehouse,
        track_latest_prices,
        PRICES,
        stale_quote,
        record(PRICES, adjusted_close_price=-1, updated_at=NEWER),
    )
    assert values(latest_price_table(warehouse).read(), "adjusted_close_price") == [6]


def test_trades_over_one_week_late_are_routed_to_late_table(warehouse):
    lateness_cutoff = DEFAULT_TIMESTAMP + timedelta(hours=168)
    run_streaming_job(
        warehouse,
        track_hourly_volume,
        TRADES,
        record(TRADES),
        record(TRADES, trade_id="T2"),
    )
    run_streaming_job(
        warehouse,
        track_hourly_volume,
        TRADES,
        record(TRADES, quantity=1, updated_at=NEWER, load_timestamp=lateness_cutoff),
        record(
            TRADES,
            trade_id="T2",
            quantity=99,
            updated_at=NEWER,
            load_timestamp=lateness_cutoff + timedelta(microseconds=1),
        ),
    )
    volume_df = HOURLY_VOLUME.totals_table(warehouse).read()
    assert values(volume_df, "window_start", "trades", "bought_quantity") == [
        (datetime(2024, 3, 4, 9), 2, 11)
    ]
    assert values(late_trade_table(warehouse).read(), "quantity") == [99]


def test_late_arriving_deposits_create_then_update_alert(warehouse):
    run_streaming_job(
        warehouse,
        watch_pass_through,
        CASH,
        record(CASH, transaction_type="WITHDRAWAL", amount=4500),
    )
    for deposit_time in (DEFAULT_TIMESTAMP - timedelta(hours=24), OLDER):
        run_streaming_job(
            warehouse,
            watch_pass_through,
            CASH,
            record(CASH, amount=5000, transaction_date=deposit_time),
        )
        assert values(alert_table(warehouse).read(), "deposit_time") == [deposit_time]


@pytest.mark.parametrize(
    "step",
    [timedelta(minutes=20), timedelta(microseconds=7)],
    ids=["days", "one dense moment"],
)
def test_deposit_matching_equals_brute_force_without_join_explosion(spark, step):
    rng = random.Random(7)

    def make_transaction(index, amount):
        timestamp = (
            DEFAULT_TIMESTAMP
            + step * rng.randrange(300)
            + timedelta(seconds=rng.choice([0, 0, 1]))
        )
        return record(
            CASH,
            reference_number=f"R{index:03d}",
            amount=amount,
            transaction_date=timestamp,
        )

    deposits = [
        make_transaction(i, Decimal(int(5000 * 40 ** rng.random()))) for i in range(300)
    ]
    ratios = [Decimal(ratio) for ratio in ("0.9", "0.95", "1")]
    offsets = [Decimal(n) / 10_000 for n in (-1, 0, 1)]
    withdrawals = [
        make_transaction(
            i, rng.choice(deposits)["amount"] * rng.choice(ratios) + rng.choice(offsets)
        )
        for i in range(900)
    ]
    expected = []
    for withdrawal in withdrawals:
        deposit_times = [
            deposit["transaction_date"]
            for deposit in deposits
            if deposit["amount"] * ratios[0]
            <= withdrawal["amount"]
            <= deposit["amount"]
            and timedelta(0)
            <= withdrawal["transaction_date"] - deposit["transaction_date"]
            <= timedelta(hours=24)
        ]
        expected += (
            [(withdrawal["reference_number"], max(deposit_times))]
            if deposit_times
            else []
        )
    matched_df = match_deposits(
        history(spark, CASH, *withdrawals), history(spark, CASH, *deposits)
    )
    assert (
        sorted((row.reference_number, row.deposit_time) for row in matched_df.collect())
        == expected
    )
    assert max(get_output_row_counts(matched_df, "Join")) <= 8 * len(withdrawals)
