"""Standardisation, deduplication and data quality rules for each feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from tallyhouse.feeds import ACCOUNTS, CASH, CUSTOMERS, PRICES, SECURITIES, TRADES, Feed
from tallyhouse.functions import built_once
from tallyhouse.functions.checks import (
    check_domain,
    check_length,
    check_order,
    check_pattern,
    check_positive,
    check_required,
    check_required_when,
)
from tallyhouse.functions.cleaning import (
    PHONE_DIGITS,
    UNKNOWN,
    clean_phone,
    fill_blank,
    fill_defaults,
    fill_from,
    fill_when,
    normalize_domain,
    normalize_text,
)
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.decimals import ZERO
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.quality import classify_quality, is_valid

INVALID = "INVALID"

# Patterns must match the entire value. ISINs from this source omit the check digit.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.+-]+"
TAX_ID_PATTERN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
CURRENCY_PATTERN = r"[A-Z]{3}"
ISIN_PATTERN = r"[A-Z]{2}[A-Z0-9]{9}"

# Allowed values for each categorical field.
DOMAINS = {
    "risk_profile": ("LOW", "MEDIUM", "HIGH"),
    "account_type": ("SAVINGS", "CURRENT", "INVESTMENT", "RETIREMENT", "LOAN"),
    "account_status": ("ACTIVE", "INACTIVE", "CLOSED", "SUSPENDED"),
    "security_type": ("STOCK", "BOND", "ETF", "MUTUAL FUND", "OPTION", "FUTURE"),
    "asset_class": ("EQUITY", "FIXED INCOME", "COMMODITY", "FOREX", "DERIVATIVE"),
    "trade_type": ("BUY", "SELL"),
    "trade_status": ("COMPLETED", "PENDING", "FAILED", "CANCELLED"),
    "transaction_type": ("DEPOSIT", "WITHDRAWAL", "DIVIDEND", "FEE"),
    "transaction_status": ("SUCCESS", "FAILED", "PENDING", "CANCELLED"),
}

DAILY_BATCH_KEY = ("load_date",)
"""Pass as `per` to treat each load date as a separate batch."""


def _normalize_domains(**fallbacks: str) -> dict[str, Column]:
    return {
        name: normalize_domain(name, DOMAINS[name], fallback)
        for name, fallback in fallbacks.items()
    }


def _normalize_upper(*names: str) -> dict[str, Column]:
    return {name: normalize_text(name) for name in names}


@built_once
def _customer_fields() -> dict[str, Column]:
    is_individual, is_organisation = (
        col("customer_type") == value for value in ("INDIVIDUAL", "ORGANIZATION")
    )
    return _normalize_domains(risk_profile=UNKNOWN) | {
        "email": normalize_text("email", "lower"),
        "phone_number": clean_phone("phone_number"),
        "first_name": fill_when("first_name", is_individual, UNKNOWN),
        "last_name": fill_when("last_name", is_individual, UNKNOWN),
        "organization_name": fill_when(
            "organization_name", is_organisation, "UNKNOWN_ORG"
        ),
    }


@built_once
def _customer_rules() -> dict[str, Column]:
    return {
        "INVALID_EMAIL": check_pattern("email", EMAIL_PATTERN),
        "INVALID_PHONE": check_length("phone_number", PHONE_DIGITS),
        "INVALID_TAX_ID": check_pattern("tax_identifier", TAX_ID_PATTERN),
    }


@built_once
def _account_fields() -> dict[str, Column]:
    return (
        _normalize_domains(account_type=UNKNOWN, account_status=UNKNOWN)
        | _normalize_upper("base_currency")
        | {"advisor_code": fill_blank("advisor_code", "UNASSIGNED")}
    )


@built_once
def _account_rules() -> dict[str, Column]:
    return {
        "INVALID_BASE_CURRENCY": check_pattern("base_currency", CURRENCY_PATTERN),
        "INVALID_CLOSED_DATE": check_order(
            "closed_date", "opened_date", no_high=True, no_low=None
        ),
        "MISSING_ACCOUNT_NUMBER": check_required("account_number"),
    }


@built_once
def _security_fields() -> dict[str, Column]:
    domain_columns = _normalize_domains(security_type=UNKNOWN, asset_class=UNKNOWN)
    return (
        domain_columns
        | _normalize_upper("security_symbol", "isin_code", "currency")
        | {
            "coupon_rate": fill_when(
                "coupon_rate", domain_columns["security_type"] != "BOND", ZERO
            )
        }
    )


@built_once
def _security_rules() -> dict[str, Column]:
    return {
        "INVALID_ISIN_CODE": check_pattern("isin_code", ISIN_PATTERN),
        "INVALID_CURRENCY": check_pattern("currency", CURRENCY_PATTERN),
        "MISSING_MATURITY_DATE_FOR_BOND": check_required_when(
            "maturity_date", col("security_type") == "BOND"
        ),
        "INVALID_FACE_VALUE": check_positive("face_value"),
        "MISSING_EXCHANGE_CODE": check_required("exchange_code"),
        "MISSING_SECURITY_NAME": check_required("security_name"),
    }


@built_once
def _trade_fields() -> dict[str, Column]:
    return (
        _normalize_domains(trade_type=UNKNOWN, trade_status=INVALID)
        | _normalize_upper("trade_currency")
        | fill_defaults(
            {"brokerage_rate": ZERO, "tax_rate": ZERO, "exchange_fee": ZERO}
        )
    )


@built_once
def _trade_rules() -> dict[str, Column]:
    return {
        "INVALID_TRADE_TYPE": check_domain("trade_type", UNKNOWN),
        "INVALID_QUANTITY": check_positive("quantity"),
        "INVALID_TRADE_PRICE": check_positive("trade_price"),
        "INVALID_SETTLEMENT_DATE": check_order(
            "settlement_date",
            to_calendar_date("trade_date"),
            no_high=False,
            no_low=None,
        ),
        "INVALID_TRADE_CURRENCY": check_pattern("trade_currency", CURRENCY_PATTERN),
        "MISSING_ACCOUNT_ID": check_required("account_id"),
        "MISSING_SECURITY_ID": check_required("security_id"),
        "INVALID_TRADE_STATUS": check_domain("trade_status", INVALID),
    }


@built_once
def _cash_fields() -> dict[str, Column]:
    return (
        _normalize_domains(transaction_type=UNKNOWN, transaction_status=INVALID)
        | _normalize_upper("currency")
        | fill_defaults({"fee_amount": ZERO})
    )


@built_once
def _cash_rules() -> dict[str, Column]:
    return {
        "INVALID_CURRENCY": check_pattern("currency", CURRENCY_PATTERN),
        "INVALID_AMOUNT": check_positive("amount"),
        "INVALID_TRANSACTION_STATUS": check_domain("transaction_status", INVALID),
        "MISSING_REFERENCE_NUMBER": check_required("reference_number"),
    }


@built_once
def _price_fields() -> dict[str, Column]:
    return _normalize_upper("price_currency") | {
        "adjusted_close_price": fill_from("adjusted_close_price", "close_price")
    }


@built_once
def _price_rules() -> dict[str, Column]:
    price_columns = (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "adjusted_close_price",
    )
    return {
        "INVALID_PRICE_CURRENCY": check_pattern("price_currency", CURRENCY_PATTERN),
        "HIGH_PRICE_LESS_THAN_LOW_PRICE": check_order(
            "high_price", "low_price", no_high=False, no_low=False
        ),
        "INVALID_PRICE_VALUE": check_positive(*price_columns),
        "INVALID_FX_RATE": check_positive("fx_rate_to_base"),
        "MISSING_SECURITY_ID": check_required("security_id"),
        "MISSING_PRICE_DATE": isnotnull("price_date"),
    }


@dataclass(frozen=True)
class Cleanser:
    """Cleansing configuration for a feed.

    fields: builds the standardisation expression for each field that needs one.
    rules: builds a mapping of rejection reason to pass condition, in the order reasons are reported.
    same_record: SQL expressions for the business key, used to deduplicate rows with different ids.
    hashed_id: the id column included in the silver hash.
    """

    fields: Callable[[], dict[str, Column]]
    rules: Callable[[], dict[str, Column]]
    same_record: tuple[str, ...]
    hashed_id: str

    def record_key(self) -> list[Column]:
        return [expr(expression) for expression in self.same_record]


CLEANSERS = {
    CUSTOMERS: Cleanser(
        _customer_fields,
        _customer_rules,
        ("coalesce(tax_identifier, email)",),
        "customer_id",
    ),
    ACCOUNTS: Cleanser(
        _account_fields, _account_rules, ("account_number",), "account_id"
    ),
    SECURITIES: Cleanser(
        _security_fields, _security_rules, ("isin_code",), "security_id"
    ),
    TRADES: Cleanser(_trade_fields, _trade_rules, (), "trade_id"),
    CASH: Cleanser(
        _cash_fields, _cash_rules, ("reference_number",), "cash_transaction_id"
    ),
    PRICES: Cleanser(
        _price_fields, _price_rules, ("security_id", "price_date"), "security_id"
    ),
}


def standardise_fields(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.withColumns(CLEANSERS[feed].fields())


def standardise_and_validate(rows: DataFrame, feed: Feed) -> DataFrame:
    """Standardise and validate each row independently, without dropping any."""
    return classify_quality(standardise_fields(rows, feed), CLEANSERS[feed].rules())


def cleanse(rows: DataFrame, feed: Feed, per: Sequence[str] = ()) -> DataFrame:
    """Standardise rows, add `dq_status` and `rejection_reason`, and deduplicate by id, then by business key.

    The latest row is kept regardless of status, so an invalid correction supersedes an earlier valid version.
    The `per` columns identify batches, which are deduplicated separately. Validation runs before the shuffles
    so that columns used only by the rules can be pruned.
    """
    return _deduplicate_by_business_key(
        dedup_latest(standardise_and_validate(rows, feed), [feed.key, *per]), feed, per
    )


def cleanse_unique(rows: DataFrame, feed: Feed, per: Sequence[str] = ()) -> DataFrame:
    """Cleanse batches that already have unique ids, such as bronze changes, with one shuffle fewer than `cleanse`."""
    return _deduplicate_by_business_key(standardise_and_validate(rows, feed), feed, per)


def _deduplicate_by_business_key(
    rows: DataFrame, feed: Feed, per: Sequence[str]
) -> DataFrame:
    cleanser = CLEANSERS[feed]
    return (
        dedup_latest(rows, [*cleanser.record_key(), *per])
        if cleanser.same_record
        else rows
    )


def get_valid_rows(rows: DataFrame, feed: Feed, per: Sequence[str] = ()) -> DataFrame:
    """Run `cleanse` and return only the valid rows."""
    return (
        cleanse(rows, feed, per)
        .filter(is_valid())
        .drop("dq_status", "rejection_reason")
    )
