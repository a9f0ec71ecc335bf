"""Tests for standardisation, the thirty data quality rules and deduplication. All contact details are synthetic."""

from datetime import date, datetime

import pytest

from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    FEEDS,
    PRICES,
    SECURITIES,
    TRADES,
)
from tallyhouse.warehouse.cleansing import (
    CLEANSERS,
    DAILY_BATCH_KEY,
    cleanse,
    standardise_and_validate,
)
from tests.builders import DEFAULT_TIMESTAMP, history, record, values

VALID_OUTCOME = ("VALID", None)
REJECTED_WITHOUT_REASON = ("REJECTED", None)
LATER = datetime(2024, 3, 5)

# Each case pairs field overrides for a valid record with the expected outcome or rejection reason.
CASES = {
    CUSTOMERS: [
        ({"email": " Ana@Example.COM "}, VALID_OUTCOME),
        ({"email": "ana@example.com\n"}, "INVALID_EMAIL"),
        ({"email": None}, REJECTED_WITHOUT_REASON),
        ({"email": None, "phone_number": "123"}, "INVALID_PHONE"),
        ({"phone_number": None}, REJECTED_WITHOUT_REASON),
        ({"tax_identifier": " 900-00-0001"}, "INVALID_TAX_ID"),
        ({"tax_identifier": None}, REJECTED_WITHOUT_REASON),
    ],
    ACCOUNTS: [
        ({"base_currency": "USD\t"}, "INVALID_BASE_CURRENCY"),
        ({"base_currency": None}, REJECTED_WITHOUT_REASON),
        ({"closed_date": date(2020, 1, 1)}, VALID_OUTCOME),
        ({"closed_date": date(2019, 12, 31)}, "INVALID_CLOSED_DATE"),
        ({"opened_date": None}, VALID_OUTCOME),
        (
            {"opened_date": None, "closed_date": date(2020, 1, 1)},
            REJECTED_WITHOUT_REASON,
        ),
        ({"account_number": "  "}, "MISSING_ACCOUNT_NUMBER"),
        ({"account_number": None}, "MISSING_ACCOUNT_NUMBER"),
        ({"account_number": "\t"}, VALID_OUTCOME),
    ],
    SECURITIES: [
        ({"isin_code": "XS1234567890"}, "INVALID_ISIN_CODE"),
        ({"isin_code": None}, REJECTED_WITHOUT_REASON),
        ({"currency": "€"}, "INVALID_CURRENCY"),
        ({"currency": None}, REJECTED_WITHOUT_REASON),
        ({"security_type": " bond"}, "MISSING_MATURITY_DATE_FOR_BOND"),
        ({"face_value": 0}, "INVALID_FACE_VALUE"),
        ({"face_value": None}, "INVALID_FACE_VALUE"),
        ({"exchange_code": None}, "MISSING_EXCHANGE_CODE"),
        ({"security_name": ""}, "MISSING_SECURITY_NAME"),
    ],
    TRADES: [
        ({"trade_type": "HOLD", "quantity": 0}, "INVALID_TRADE_TYPE"),
        ({"trade_type": None}, "INVALID_TRADE_TYPE"),
        ({"quantity": None}, "INVALID_QUANTITY"),
        ({"trade_price": -1}, "INVALID_TRADE_PRICE"),
        (
            {"settlement_date": DEFAULT_TIMESTAMP.date(), "exchange_fee": -1},
            VALID_OUTCOME,
        ),
        ({"settlement_date": date(2024, 3, 3)}, "INVALID_SETTLEMENT_DATE"),
        ({"settlement_date": None, "trade_date": None}, "INVALID_SETTLEMENT_DATE"),
        ({"trade_date": None}, REJECTED_WITHOUT_REASON),
        ({"trade_currency": "US"}, "INVALID_TRADE_CURRENCY"),
        ({"trade_currency": None, "account_id": " "}, "MISSING_ACCOUNT_ID"),
        ({"security_id": None}, "MISSING_SECURITY_ID"),
        ({"trade_status": None}, "INVALID_TRADE_STATUS"),
    ],
    CASH: [
        ({"currency": "USDT"}, "INVALID_CURRENCY"),
        ({"currency": None}, REJECTED_WITHOUT_REASON),
        ({"amount": None}, "INVALID_AMOUNT"),
        ({"transaction_status": "DONE"}, "INVALID_TRANSACTION_STATUS"),
        ({"reference_number": None}, "MISSING_REFERENCE_NUMBER"),
        (
            {"account_id": None, "transaction_date": None, "transaction_type": None},
            VALID_OUTCOME,
        ),
    ],
    PRICES: [
        ({"price_currency": ""}, "INVALID_PRICE_CURRENCY"),
        ({"price_currency": None}, REJECTED_WITHOUT_REASON),
        ({"high_price": 4}, "HIGH_PRICE_LESS_THAN_LOW_PRICE"),
        ({"low_price": None}, "HIGH_PRICE_LESS_THAN_LOW_PRICE"),
        ({"open_price": None}, "INVALID_PRICE_VALUE"),
        ({"close_price": 99, "adjusted_close_price": None}, VALID_OUTCOME),
        ({"fx_rate_to_base": 0}, "INVALID_FX_RATE"),
        ({"security_id": " "}, "MISSING_SECURITY_ID"),
        ({"price_date": None}, "MISSING_PRICE_DATE"),
    ],
}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_quality_rules_set_status_and_rejection_reason(spark, feed):
    overrides, outcomes = zip(({}, VALID_OUTCOME), *CASES[feed])
    validated_df = standardise_and_validate(
        history(spark, feed, *(record(feed, **override) for override in overrides)),
        feed,
    )
    actual = [
        row[1:]
        for row in values(
            validated_df, "file_row_number", "dq_status", "rejection_reason"
        )
    ]
    assert actual == [
        ("REJECTED", outcome) if isinstance(outcome, str) else outcome
        for outcome in outcomes
    ]
    assert set(CLEANSERS[feed].rules()) <= set(outcomes)


@pytest.mark.parametrize(
    ("feed", "delivered", "cleaned"),
    [
        (
            CUSTOMERS,
            {"phone_number": "+1 (202) 555-0143"},
            {"phone_number": "1202555014"},
        ),
        (
            CUSTOMERS,
            {"first_name": None, "risk_profile": None},
            {"first_name": "UNKNOWN", "risk_profile": "UNKNOWN"},
        ),
        (
            CUSTOMERS,
            {"customer_type": "individual", "first_name": None},
            {"first_name": None},
        ),
        (
            CUSTOMERS,
            {"customer_type": "ORGANIZATION"},
            {"organization_name": "UNKNOWN_ORG"},
        ),
        (
            ACCOUNTS,
            {"advisor_code": " ", "account_type": " loan"},
            {"advisor_code": "UNASSIGNED", "account_type": "LOAN"},
        ),
        (ACCOUNTS, {"advisor_code": " a "}, {"advisor_code": " a "}),
        (
            SECURITIES,
            {"security_symbol": " straße"},
            {"security_symbol": "STRASSE", "coupon_rate": 0},
        ),
        (SECURITIES, {"security_type": "bond "}, {"coupon_rate": None}),
    ],
)
def test_standardises_fields(spark, feed, delivered, cleaned):
    assert (
        standardise_and_validate(history(spark, feed, record(feed, **delivered)), feed)
        .select(*cleaned)
        .first()
        .asDict()
        == cleaned
    )


def test_invalid_correction_supersedes_valid_version_only_within_its_batch(spark):
    trades = history(
        spark,
        TRADES,
        record(TRADES),
        record(TRADES, quantity=0, updated_at=LATER, load_timestamp=LATER),
    )
    assert values(cleanse(trades, TRADES), "dq_status") == ["REJECTED"]
    assert values(cleanse(trades, TRADES, DAILY_BATCH_KEY), "dq_status") == [
        "REJECTED",
        "VALID",
    ]


def test_deduplication_breaks_ties_by_last_file_and_row_and_ranks_null_timestamps_last(
    spark,
):
    versions = [
        ("b.csv", DEFAULT_TIMESTAMP),
        ("b.csv", DEFAULT_TIMESTAMP),
        ("a.csv", DEFAULT_TIMESTAMP),
        ("c.csv", None),
    ]
    trades = history(
        spark,
        TRADES,
        *(
            record(TRADES, source_file_name=name, updated_at=updated_at)
            for name, updated_at in versions
        )
    )
    assert values(cleanse(trades.repartition(3), TRADES), "file_row_number") == [2]


def test_rows_with_null_secondary_key_are_deduplicated_together(spark):
    accounts = history(
        spark,
        ACCOUNTS,
        *(record(ACCOUNTS, account_id=key, account_number=None) for key in "abc")
    )
    assert values(cleanse(accounts, ACCOUNTS), "account_id", "rejection_reason") == [
        ("c", "MISSING_ACCOUNT_NUMBER")
    ]
