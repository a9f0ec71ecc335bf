"""Tests for column expressions: exact decimal arithmetic, field parsing and timezone-naive timestamps."""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse.feeds import AMOUNT, CASH, FX_RATE, PRICE, PRICES, TIMESTAMP, TRADES
from tallyhouse.functions.amounts import cash_amounts, trade_amounts
from tallyhouse.functions.dates import (
    epoch_micros,
    truncate_to_hour,
    business_day_index,
    weekdays,
)
from tallyhouse.functions.decimals import rounded_product
from tallyhouse.functions.hashing import attribute_hash, version_hash
from tallyhouse.functions.parsing import parse_field
from tallyhouse.warehouse.cleansing import get_valid_rows
from tallyhouse.warehouse.valuation import POSITION_MEASURES, value_portfolios
from tests.builders import make_dataframe, history, record, values


def rounded(value, scale, precision=18):
    """Round an exact value half away from zero to `scale` places, returning None if it overflows `precision`."""
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(f"{'-' * (value < 0)}{unscaled}e-{scale}")
        if unscaled < 10**precision
        else None
    )


def random_decimal(rng, max_digits, scale):
    return Decimal(rng.randrange(1, 10 ** rng.randint(1, max_digits))).scaleb(-scale)


def test_trade_amounts_are_exact_across_magnitudes(spark):
    rng = random.Random(1)
    trades = [
        record(TRADES, quantity=1, trade_price="49.5", brokerage_rate="0.000001")
    ] + [
        record(
            TRADES,
            trade_type=rng.choice(["BUY", "SELL"]),
            quantity=random_decimal(rng, 18, 4),
            trade_price=random_decimal(rng, 18, 6),
            brokerage_rate=random_decimal(rng, 10, 6) * rng.choice([1, 1, 0, -1]),
            tax_rate=random_decimal(rng, 5, 6),
            exchange_fee=random_decimal(rng, 18, 4),
        )
        for _ in range(3000)
    ]
    for row in history(spark, TRADES, *trades).withColumns(trade_amounts()).collect():
        gross, sign = Fraction(row.quantity) * Fraction(row.trade_price), (
            1 if row.trade_type == "BUY" else -1
        )
        brokerage, tax = gross * Fraction(row.brokerage_rate), gross * Fraction(
            row.tax_rate
        )
        net = gross + sign * (brokerage + tax + Fraction(row.exchange_fee))
        actual = [
            row.gross_trade_amount,
            row.brokerage_amount,
            row.tax_amount,
            row.net_trade_amount,
        ]
        assert actual == [rounded(amount, 4) for amount in (gross, brokerage, tax, net)]
        assert row.signed_quantity == sign * row.quantity


def test_rounded_product_is_exact_across_magnitudes(spark):
    rng = random.Random(2)
    rows = [
        {
            "held": random_decimal(rng, 18, 4) * rng.choice([1, -1]),
            "price": random_decimal(rng, 18, 6),
            "rate": random_decimal(rng, 18, 8),
        }
        for _ in range(3000)
    ]
    holdings = make_dataframe(
        spark, {"held": AMOUNT, "price": PRICE, "rate": FX_RATE}, rows
    )
    for quantity, price, rate, value in holdings.select(
        "*", rounded_product("held", holdings.price * holdings.rate)
    ).collect():
        assert value == rounded(
            Fraction(quantity) * Fraction(price) * Fraction(rate), 4, precision=38
        )


@pytest.mark.parametrize(
    "digits",
    [(14, 11, 11, 9), (17, 18, 18, 18)],
    ids=["large", "up to the types' limits"],
)
def test_position_measures_are_exact_for_rounding_ties_and_large_holdings(
    spark, digits
):
    rng = random.Random(3)
    trades, prices, expected = [], [], {}
    for index in range(1500):
        holding_key = {"account_id": f"A{index // 3}", "security_id": f"S{index}"}
        lot, cost_price, close, rate = (
            random_decimal(rng, max_digits, scale)
            for max_digits, scale in zip(digits, (4, 6, 6, 8))
        )
        # Selling three of six lots puts the cost basis on a rounding tie whenever the amount paid ends in an odd digit.
        bought = 6 * lot
        sold = rng.choice(
            [3 * lot, 3 * lot, 6 * lot, 7 * lot, 6 * lot - Decimal("0.0001")]
        )
        trades += [
            record(TRADES, **holding_key, quantity=bought, trade_price=cost_price),
            record(TRADES, **holding_key, quantity=sold, trade_type="SELL"),
        ]
        prices.append(
            record(
                PRICES,
                security_id=f"S{index}",
                adjusted_close_price=close,
                fx_rate_to_base=rate,
            )
        )
        average_price = Fraction(
            rounded(Fraction(bought) * Fraction(cost_price), 4, 38)
        ) / Fraction(bought)
        net_quantity = Fraction(bought - sold)
        expected[index] = (
            average_price,
            net_quantity * average_price,
            net_quantity * Fraction(close) * Fraction(rate),
        )

    for row in value_portfolios(
        history(spark, TRADES, *trades), history(spark, PRICES, *prices)
    ).collect():
        index = int(row.security_id[1:])
        average_price, cost, value = expected[index]
        account_value = sum(expected[index // 3 * 3 + offset][2] for offset in range(3))
        assert row.average_buy_price == rounded(average_price, 6)
        assert (row.cost_basis_amount, row.market_value) == (
            rounded(cost, 4),
            rounded(value, 4),
        )
        assert row.unrealized_gain_loss == rounded(value - cost, 4)
        assert row.unrealized_gain_loss_pct == (
            rounded(100 * (value - cost) / cost, 4, 10) if cost else None
        )
        assert row.portfolio_weight_pct == (
            rounded(100 * value / account_value, 4, 10) if account_value else None
        )


def test_market_value_overflow_preserves_average_price_and_weight(spark):
    large_values = {"quantity": 10**13, "trade_price": 10**11}
    trades = history(
        spark, TRADES, record(TRADES, **large_values), record(TRADES, security_id="S2")
    )
    prices = history(
        spark,
        PRICES,
        record(PRICES, adjusted_close_price=10**11),
        record(PRICES, security_id="S2"),
    )
    valuation_df = value_portfolios(trades, prices)
    assert values(
        valuation_df, "market_value", "average_buy_price", "portfolio_weight_pct"
    ) == [
        (None, 10**11, 100),
        (60, 5, 0),
    ]


def test_small_results_are_exact_with_large_intermediate_amounts(spark):
    units, price = 10**13, 10**11
    trades = [
        record(TRADES, quantity=units, trade_price=10**8),
        record(TRADES, quantity=units - 1, trade_type="SELL"),
        record(
            TRADES,
            account_id="A2",
            security_id="S2",
            quantity=units,
            trade_price=price - Decimal("0.000001"),
        ),
        record(
            TRADES, account_id="A2", security_id="S3", quantity=units, trade_type="SELL"
        ),
        record(TRADES, account_id="A2", quantity=1),
    ]
    prices = [
        record(PRICES),
        *(
            record(PRICES, security_id=security, adjusted_close_price=price)
            for security in ("S2", "S3")
        ),
    ]
    valuation_df = value_portfolios(
        history(spark, TRADES, *trades), history(spark, PRICES, *prices)
    )
    assert values(
        valuation_df,
        "account_id",
        "security_id",
        "cost_basis_amount",
        "unrealized_gain_loss",
        "portfolio_weight_pct",
    ) == [
        ("A1", "S1", 10**8, 6 - 10**8, 100),
        ("A2", "S1", 5, 1, 100),
        ("A2", "S2", None, 10**7, None),
        ("A2", "S3", None, None, None),
    ]


def test_portfolio_valuation_matches_worked_example(spark):
    trades = [
        record(
            TRADES,
            security_id=security,
            trade_type=side,
            quantity=quantity,
            trade_price=price,
            trade_status=status,
        )
        for security, side, quantity, price, status in [
            ("AAA", "BUY", 100, 10, "COMPLETED"),
            ("AAA", "BUY", 50, 13, "PENDING"),
            ("AAA", "SELL", 30, 15, "COMPLETED"),
            ("BBB", "BUY", 10, 100, "CANCELLED"),
            ("CCC", "SELL", 5, 20, "COMPLETED"),
            ("DDD", "BUY", 4, 25, "COMPLETED"),
        ]
    ]
    prices = [
        record(
            PRICES,
            security_id="AAA",
            adjusted_close_price=11,
            price_date=date(2024, 1, 2),
        ),
        record(
            PRICES,
            security_id="AAA",
            adjusted_close_price=12,
            price_date=date(2024, 1, 3),
        ),
        record(
            PRICES,
            security_id="BBB",
            adjusted_close_price=90,
            price_currency="EUR",
            fx_rate_to_base="1.1",
        ),
        record(PRICES, security_id="CCC", adjusted_close_price=18),
    ]
    valuation_df = value_portfolios(
        history(spark, TRADES, *trades), history(spark, PRICES, *prices)
    )
    assert values(valuation_df, "security_id", *POSITION_MEASURES) == [
        (
            "AAA",
            150,
            30,
            120,
            11,
            1320,
            12,
            1440,
            120,
            Decimal("9.0909"),
            Decimal("61.5385"),
            "USD",
        ),
        ("BBB", 10, 0, 10, 100, 1000, 90, 990, -10, -1, Decimal("42.3077"), "EUR"),
        ("CCC", 0, 5, -5, None, None, 18, -90, None, None, Decimal("-3.8462"), "USD"),
        ("DDD", 4, 0, 4, 25, 100, 0, 0, -100, -100, 0, None),
    ]


def test_interest_is_an_inflow_until_cleansing_maps_it_to_unknown(spark):
    cash = history(
        spark,
        CASH,
        record(
            CASH,
            cash_transaction_id="1",
            reference_number="1",
            transaction_type="deposit",
            amount=500,
            fee_amount=None,
        ),
        record(
            CASH,
            cash_transaction_id="2",
            reference_number="2",
            transaction_type="WITHDRAWAL",
            amount=200,
            fee_amount=2,
        ),
        record(
            CASH,
            cash_transaction_id="3",
            reference_number="3",
            transaction_type="INTEREST",
            amount=10,
        ),
    )
    columns = ("transaction_type", "net_cash_amount", "signed_cash_flow")
    assert ("INTEREST", 10, 10) in values(cash.withColumns(cash_amounts()), *columns)
    assert values(get_valid_rows(cash, CASH).withColumns(cash_amounts()), *columns) == [
        ("DEPOSIT", 500, 500),
        ("UNKNOWN", 10, 0),
        ("WITHDRAWAL", 198, -200),
    ]


@pytest.mark.parametrize(
    ("sql_type", "allow_iso", "parsed", "refused"),
    [
        (
            AMOUNT,
            False,
            {
                "1.00005": "1.0001",
                "-1.00005": "-1.0001",
                "+.5": "0.5000",
                "7.": "7.0000",
            },
            [
                "1,000",
                "1e3",
                " 1",
                "$1",
                "1..2",
                "NaN",
                "100000000000000",
                "99999999999999.99995",
                "١",
            ],
        ),
        (
            "date",
            False,
            {"2/29/2024": "2024-02-29", "01/02/2024": "2024-01-02"},
            ["2/30/2024", "2024-01-02", "1/2/24"],
        ),
        (
            "date",
            True,
            {"2024-01-02": "2024-01-02", "1/2/2024": "2024-01-02"},
            ["2024-1-2", "2024-01-02 9:30", "2024"],
        ),
        (
            TIMESTAMP,
            False,
            {
                "3/10/2024 2:30": "2024-03-10 02:30:00",
                "03/01/2024 00:00": "2024-03-01 00:00:00",
            },
            [
                "3/1/2024",
                "3/1/2024 24:00",
                "3/1/2024 9:60",
                "3/1/2024 9:30:15",
                "13/1/2024 9:30",
                "2024-03-01T09:30",
            ],
        ),
    ],
)
def test_parse_field(spark, sql_type, allow_iso, parsed, refused):
    input_df = make_dataframe(
        spark, {"text": "string"}, [{"text": text} for text in [*parsed, *refused]]
    )
    actual = input_df.select(
        "text", parse_field("text", sql_type, allow_iso).cast("string")
    ).collect()
    assert dict(actual) == parsed | dict.fromkeys(refused)


def test_time_functions_and_hashes_ignore_session_timezone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    trades = history(
        spark, TRADES, record(TRADES, created_at=dst_gap_time, account_id=None)
    )
    micros, hour, silver_hash, gold_hash = trades.select(
        epoch_micros("created_at"),
        truncate_to_hour("created_at").cast("string"),
        version_hash("trade_id"),
        attribute_hash(["trade_id", "account_id", "security_id"]),
    ).first()
    assert micros == (dst_gap_time - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert hour == "2024-03-10 02:00:00"
    assert (
        silver_hash
        == hashlib.md5(
            b"T1|2024-03-10 02:30:00.250|2024-03-04 09:30:00.000"
        ).hexdigest()
    )
    assert gold_hash == hashlib.md5(b"T1||S1").hexdigest()
    assert trades.select(version_hash("account_id")).first()[0] is None


def test_business_day_index_counts_weekdays_across_the_epoch(spark):
    days = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(30)]
    indexed_df = make_dataframe(
        spark, {"day": "date"}, [{"day": day} for day in days]
    ).withColumn("number", business_day_index("day"))
    indices = values(indexed_df, "number")
    assert [index - indices[0] for index in indices] == [
        len(weekdays(days[1], day)) for day in days
    ]
