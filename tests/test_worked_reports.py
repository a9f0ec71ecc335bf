"""Test report boundary conditions, tie-breaking and rounding on small datasets with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from tallyhouse.catalog import catalog
from tallyhouse.feeds import ACCOUNTS, CUSTOMERS, PRICES, SECURITIES, TRADES
from tallyhouse.plans.compliance.surveillance import (
    off_market_trades,
    trades_point_in_time,
)
from tallyhouse.plans.ledger.trading import unsettled_trade_aging
from tallyhouse.plans.markets.prices import price_gaps, suspect_prices
from tallyhouse.plans.markets.returns import security_market_beta, security_max_drawdown
from tallyhouse.plans.portfolio.cost_basis import fifo_realized_gains
from tallyhouse.plans.portfolio.past_values import daily_account_value
from tallyhouse.plans.portfolio.performance import (
    account_value_at_risk,
    time_weighted_return,
)
from tallyhouse.plans.portfolio.valuation import (
    snapshot_price_coverage,
    snapshot_valuation_gap,
)
from tallyhouse.plans.steps.ingestion import cash_record_lineage
from tallyhouse.plans.steps.modelling import (
    holdings_new_on_day,
    security_version_quotes,
)
from tallyhouse.session import run_in_parallel
from tests.builders import DEFAULT_TIMESTAMP, record, values, write_data

ID_COUNTER = count()


def march_date(day):
    """Return the given day of March 2024, rolling over past month end. Day 4 is a Monday."""
    return date(2024, 2, 29) + timedelta(days=day)


def at(day, hour=10):
    return datetime.combine(march_date(day), datetime.min.time()) + timedelta(
        hours=hour
    )


def timestamps_for_day(day):
    return {"load_timestamp": at(day), "updated_at": at(day)}


def trade(trade_id, day, quantity=10, price=5, **overrides):
    """Build a trade record: BUY if the quantity is positive, otherwise SELL."""
    side_fields = {
        "trade_type": "BUY" if quantity > 0 else "SELL",
        "quantity": abs(quantity),
    }
    return (
        record(
            TRADES,
            trade_id=trade_id,
            trade_date=at(day),
            trade_price=price,
            **side_fields,
        )
        | overrides
    )


def quote(day, close, security_id="S1", **overrides):
    prices = dict.fromkeys(
        (
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "adjusted_close_price",
        ),
        close,
    )
    return (
        record(
            PRICES,
            price_id=f"P{next(ID_COUNTER)}",
            security_id=security_id,
            price_date=march_date(day),
            **prices,
        )
        | overrides
    )


def make_price_series(security_id, *closes):
    return [quote(day, close, security_id) for day, close in enumerate(closes, start=1)]


def security(number, **overrides):
    return (
        record(SECURITIES, security_id=f"S{number}", isin_code=f"XS00000000{number}")
        | overrides
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda report, feeds, **options: report(
        spark, write_data(tmp_path_factory.mktemp("data"), feeds), **options
    )


def test_fifo_matches_lots_by_trade_time_then_id(run):
    trades = [
        *(trade("B2", 4, 10, 2), trade("B1", 4, 10, 1), trade("B0", 9, 10, 3)),
        *(trade("S1", 6, -10, 4), trade("S2", 7, Decimal("-10.5"), Decimal("3.0001"))),
        *(
            trade("pending", 1, trade_status="PENDING"),
            trade(None, 1),
            trade("euros", 1, trade_currency="EUR"),
        ),
    ]
    lots_df = run(fifo_realized_gains, {TRADES: trades})
    assert values(
        lots_df,
        "sell_trade_id",
        "buy_trade_id",
        "quantity",
        "realized_gain",
        "holding_days",
    ) == [
        ("S1", "B1", 10, 30, 2),
        ("S2", "B0", Decimal("0.5"), Decimal("0.0001"), -2),
        ("S2", "B2", 10, Decimal("10.0010"), 3),
    ]


@pytest.mark.parametrize(("returns", "expected"), [(20, (200, 200)), (21, (80, 140))])
def test_value_at_risk_uses_worst_five_percent_of_days_rounded_up(
    run, returns, expected
):
    """A position of 10 units priced at 40 loses 200 on a -50% daily return and 80 on a -20% daily return."""
    prices = make_price_series("S1", 100, 50, *[40] * (returns - 1)) + [
        quote(30, 1, "S2"),
        quote(35, 2, "S2"),
    ]
    risk_df = run(account_value_at_risk, {TRADES: [trade("T1", 1)], PRICES: prices})
    assert values(risk_df, "value_at_risk", "expected_shortfall") == [
        pytest.approx(expected)
    ]


def test_max_drawdown_uses_earliest_trough_and_latest_preceding_peak(run):
    prices = (
        make_price_series("S1", 10, 10, 5, 10, 20, 10, 19)
        + make_price_series("S2", 1, 1, 2)
        + make_price_series("S3", 4, 3)
    )
    result_df = run(security_max_drawdown, {PRICES: prices})
    assert values(result_df, *result_df.columns) == [
        ("S1", 0.5, march_date(2), march_date(3), march_date(4)),
        ("S2", 0, None, None, None),
        ("S3", 0.25, march_date(1), march_date(2), None),
    ]


def test_beta_uses_median_market_return_and_requires_twenty_observations(run):
    """Market returns alternate between 1 and -0.5. S2 returns are 3 and -0.75, i.e. 2.5 * market + 0.5."""
    price_cycles = {"S1": (1, 2), "S2": (1, 4), "S3": (1, 1)}
    prices = [
        row
        for security_id, closes in price_cycles.items()
        for row in make_price_series(security_id, *closes * 10, 1)
    ]
    result_df = run(
        security_market_beta, {PRICES: prices + make_price_series("S4", *(1, 2) * 10)}
    )
    assert values(
        result_df, "security_id", "observations", "beta", "alpha", "r_squared"
    ) == [
        pytest.approx(row, abs=1e-9)
        for row in [
            ("S1", 20, 1, 0, 1),
            ("S2", 20, 2.5, 0.5, 1),
            ("S3", 20, 0, 0, None),
        ]
    ]


def test_price_gap_requires_at_least_three_missing_weekdays(run):
    prices = [quote(day, 5) for day in (4, 7, 13, 18, 25)]
    gaps_df = run(price_gaps, {PRICES: prices}, as_of=march_date(21))
    assert values(
        gaps_df, "last_price_date", "next_price_date", "missing_weekdays"
    ) == [
        (march_date(7), march_date(13), 3),
        (march_date(18), None, 3),
    ]


def test_off_market_trades_deviate_over_five_percent_from_quote_at_most_five_days_old(
    run,
):
    tick = Decimal("0.000001")
    trades = [
        *(trade("at the top", 4, price=210), trade("above", 4, price=210 + tick)),
        *(trade("at the bottom", 9, price=95), trade("below", 9, price=95 - tick)),
        *(
            trade("stale", 10, price=1),
            trade("early", 3, price=1),
            trade("euros", 4, price=1, trade_currency="EUR"),
        ),
    ]
    result_df = run(
        off_market_trades, {TRADES: trades, PRICES: [quote(4, 100, high_price=200)]}
    )
    assert values(result_df, "trade_id", "side", "deviation") == [
        ("above", "ABOVE", pytest.approx(0.05)),
        ("below", "BELOW", pytest.approx(-0.05)),
    ]


def test_point_in_time_join_uses_versions_effective_on_trade_date(run):
    feeds = {
        ACCOUNTS: [
            record(ACCOUNTS, **timestamps_for_day(4)),
            record(ACCOUNTS, account_status="SUSPENDED", **timestamps_for_day(6)),
        ],
        CUSTOMERS: [record(CUSTOMERS, **timestamps_for_day(5))],
        SECURITIES: [
            security(1, **timestamps_for_day(3)),
            security(1, exchange_code="XNEW", **timestamps_for_day(5)),
        ],
        TRADES: [trade(f"T{day}", day) for day in (3, 4, 5, 6)],
    }
    result_df = run(trades_point_in_time, feeds)
    assert values(
        result_df,
        "trade_id",
        "account_status",
        "customer_email",
        "exchange_code",
        "blocked",
    ) == [
        ("T3", None, None, "XTST", False),
        ("T4", "ACTIVE", None, "XTST", False),
        ("T5", "ACTIVE", "ana@example.com", "XNEW", False),
        ("T6", "SUSPENDED", "ana@example.com", "XNEW", True),
    ]


def test_daily_account_value_forward_fills_prices_and_rolls_weekend_trades_to_monday(
    run,
):
    trades = [
        trade("T1", 7, 3),
        trade("T2", 9, -1, security_id="S2"),
        trade("T3", 12, -3),
    ]
    prices = [quote(8, 2, fx_rate_to_base="1.5"), quote(10, "0.00005", "S2")]
    result_df = run(
        daily_account_value, {TRADES: trades, PRICES: prices}, as_of=march_date(12)
    )
    assert values(
        result_df, "value_date", "holdings", "unpriced_holdings", "market_value"
    ) == [
        (march_date(7), 1, 1, 0),
        (march_date(8), 1, 0, 9),
        (march_date(11), 2, 0, Decimal("8.9999")),
        (march_date(12), 1, 0, Decimal("-0.0001")),
    ]


def test_time_weighted_return_ignores_cash_flow_size_and_timing(run):
    """Start and end values per invested day: 100 to 100, 100 to 200, 2000 to 2000, and 2000 to 1500 on liquidation."""
    trades = [trade("T1", 4, 10, 10), trade("T2", 6, 90, 20), trade("T3", 7, -100, 15)]
    edge_case_trades = [
        trade("short", 4, -1, account_id="A2"),
        trade("unpriced", 4, security_id="S2"),
    ]
    result_df = run(
        time_weighted_return,
        {TRADES: trades + edge_case_trades, PRICES: [quote(4, 10), quote(5, 20)]},
        as_of=march_date(9),
    )
    assert values(
        result_df,
        "account_id",
        "trades",
        "invested_days",
        "growth_factor",
        "daily_factor",
    ) == [
        pytest.approx(("A1", 3, 4, 1.5, 1.5**0.25)),
        ("A2", 1, 0, None, None),
    ]


def test_price_spikes_are_detected_against_rolling_median(run):
    closes = {
        "late": (10, 10, 100, 10),
        "first": (100, 10, 10, 10),
        "double": (10, 100, 100, 10, 10),
    }
    closes |= {
        "split": (100,) * 4 + (10,) * 4,
        "thrice": (10, 30, 10),
        "dip": (10, 3, 10),
        "undecided": (10, 100),
    }
    prices = [
        row
        for security_id, series in closes.items()
        for row in make_price_series(security_id, *series)
    ] + [quote(21, 10, "dip")]
    assert values(
        run(suspect_prices, {PRICES: prices}, as_of=march_date(20)),
        "security_id",
        "price_date",
        "finding",
    ) == [
        ("dip", march_date(2), "SPIKE"),
        ("dip", march_date(21), "FUTURE_DATED"),
        ("double", march_date(2), "SPIKE"),
        ("double", march_date(3), "SPIKE"),
        ("first", march_date(1), "SPIKE"),
        ("late", march_date(3), "SPIKE"),
    ]


def test_unsettled_trade_aging_buckets_have_inclusive_upper_bounds(run):
    trades = [
        trade(
            f"T{days_overdue}",
            1,
            1,
            10**exponent,
            trade_status="PENDING",
            settlement_date=march_date(40 - days_overdue),
        )
        for exponent, days_overdue in enumerate([0, 1, 7, 8, 30, 31])
    ]
    aging_df = run(
        unsettled_trade_aging,
        {TRADES: [*trades, trade("done", 1, settlement_date=march_date(2))]},
        as_of=march_date(40),
    )
    assert values(
        aging_df,
        "trades",
        "oldest_settlement_date",
        "up_to_7_days",
        "up_to_30_days",
        "over_30_days",
    ) == [(5, march_date(9), 110, 11_000, 100_000)]


# S1 is priced, S2 changes exchange after it was traded, S3 is missing from the latest price batch, and S4 is unknown.
SNAPSHOT_FEEDS = {
    ACCOUNTS: [record(ACCOUNTS)],
    SECURITIES: [
        security(1),
        security(2),
        security(3),
        security(2, exchange_code="XNEW", **timestamps_for_day(5)),
    ],
    TRADES: [
        trade(f"T{number}", 4, number, security_id=f"S{number}")
        for number in (1, 2, 3, 4)
    ],
    PRICES: [
        quote(4, 9, "S3"),
        *(
            quote(day, day, security_id, **timestamps_for_day(5))
            for day in (5, 7)
            for security_id in ("S1", "S2")
        ),
    ],
}


def test_snapshot_prices_only_current_versions_from_latest_batch(run):
    assert values(
        run(security_version_quotes, SNAPSHOT_FEEDS),
        "security_id",
        "is_current",
        "adjusted_close_price",
    ) == [
        ("S1", True, 7),
        ("S2", False, None),
        ("S2", True, 7),
        ("S3", True, None),
    ]
    assert values(
        run(snapshot_price_coverage, SNAPSHOT_FEEDS),
        "security_id",
        "net_quantity",
        "price_status",
    ) == [
        (None, 4, "UNLINKED"),
        ("S1", 1, "PRICED"),
        ("S2", 2, "EXPIRED"),
        ("S3", 3, "NO_QUOTE"),
    ]
    gaps_df = run(snapshot_valuation_gap, SNAPSHOT_FEEDS)
    assert values(gaps_df, "unpriced_positions", "snapshot_value", "gap") == [
        (3, 7, 2 * 7 + 3 * 9)
    ]


def test_second_snapshot_adds_new_versions_and_ignores_new_trades_for_existing_versions(
    run,
):
    new_trades = [
        trade(
            f"more of {security_id}",
            5,
            50,
            security_id=security_id,
            **timestamps_for_day(5),
        )
        for security_id in ("S1", "S2")
    ]
    new_holdings_df = run(
        holdings_new_on_day,
        SNAPSHOT_FEEDS | {TRADES: SNAPSHOT_FEEDS[TRADES] + new_trades},
        as_of=march_date(5),
    )
    assert values(
        new_holdings_df, "security_id", "security_since", "net_quantity", "market_value"
    ) == [("S2", march_date(5), 50, 350)]


def test_lineage_includes_source_file_row_number_batch_and_job(spark, tmp_path):
    file_metadata = {
        "relative_path": "CashTransactions/march/a.csv",
        "last_modified": DEFAULT_TIMESTAMP,
    }
    records = [
        file_metadata | {"record_no": number, "record_text": text}
        for number, text in enumerate(["id", "M1", " ", "M2"])
    ]
    lineage_df = cash_record_lineage(
        spark, write_data(tmp_path, landing_records=records)
    )
    assert values(
        lineage_df, "cash_transaction_id", "source_file_name", "file_row_number"
    ) == [("M1", "a.csv", 1), ("M2", "a.csv", 2)]
    ((batch_id, job_id),) = set(values(lineage_df, "load_batch_id", "audit_job_id"))
    assert batch_id.startswith("BATCH_") and job_id.startswith("JOB_")


def test_empty_feeds_produce_empty_results(spark, tmp_path):
    loads = [
        "audited_bronze_load",
        "onboard_new_feed",
        "incremental_gold_load",
        "quarantine_release",
    ]
    reports = [
        "cash_record_lineage",
        "snapshot_price_coverage",
        "time_weighted_return",
        "moving_average_cost",
    ]
    jobs, data_dir = catalog(), write_data(tmp_path)
    assert not any(
        run_in_parallel(
            spark, lambda name: jobs[name](spark, data_dir).collect(), loads + reports
        )
    )
