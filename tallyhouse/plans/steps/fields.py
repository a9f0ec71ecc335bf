"""Field standardisation and data quality check results for every source row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRICES,
    SECURITIES,
    TRADES,
    Feed,
)
from tallyhouse.functions import alias_columns
from tallyhouse.functions.cleaning import customer_display_name
from tallyhouse.functions.hashing import attribute_hash, version_hash
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.cleansing import (
    CLEANSERS,
    standardise_and_validate,
    standardise_fields,
)
from tallyhouse.warehouse.dimensions import DIM_ACCOUNT


def _select_with_lineage(
    df: DataFrame, input_columns: Sequence[str], **derived_columns: Column
) -> DataFrame:
    return df.select(
        *LINEAGE_COLUMNS, *input_columns, *alias_columns(**derived_columns)
    )


def trace_fields(
    spark: SparkSession, data_dir: str, feed: Feed, *fields: str
) -> DataFrame:
    """Return the raw `fields` alongside their standardised values in columns prefixed with `clean_`."""
    clean_exprs = CLEANSERS[feed].fields()
    return _select_with_lineage(
        read_history(spark, data_dir, feed),
        fields,
        **{f"clean_{name}": clean_exprs[name] for name in fields},
    )


def trace_rule(
    spark: SparkSession, data_dir: str, feed: Feed, rule_name: str, *fields: str
) -> DataFrame:
    """Return the standardised `fields` and whether they pass the given rule; null means the result is unknown."""
    return _select_with_lineage(
        standardise_fields(read_history(spark, data_dir, feed), feed),
        fields,
        passed=CLEANSERS[feed].rules()[rule_name],
    )


def standardised_security_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and upper-case symbols, ISINs and currencies."""
    return trace_fields(
        spark, data_dir, SECURITIES, "security_symbol", "isin_code", "currency"
    )


def standardised_trade_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trade types and statuses to their allowed values."""
    return trace_fields(spark, data_dir, TRADES, "trade_type", "trade_status")


def standardised_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate phone numbers to their first ten digits."""
    return trace_fields(spark, data_dir, CUSTOMERS, "phone_number")


def defaulted_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default missing rates and fees to 0."""
    return trace_fields(
        spark, data_dir, TRADES, "brokerage_rate", "tax_rate", "exchange_fee"
    )


def defaulted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default missing names to a placeholder where the customer type requires a name."""
    return trace_fields(
        spark, data_dir, CUSTOMERS, "first_name", "last_name", "organization_name"
    )


def defaulted_advisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default blank advisor codes to UNASSIGNED."""
    return trace_fields(spark, data_dir, ACCOUNTS, "advisor_code")


def defaulted_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default missing adjusted close prices to the close price."""
    return trace_fields(spark, data_dir, PRICES, "adjusted_close_price")


def checked_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each email address is well formed."""
    return trace_rule(spark, data_dir, CUSTOMERS, "INVALID_EMAIL", "email")


def checked_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each phone number has ten digits."""
    return trace_rule(spark, data_dir, CUSTOMERS, "INVALID_PHONE", "phone_number")


def checked_payment_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cash transaction has a payment reference."""
    return trace_rule(
        spark, data_dir, CASH, "MISSING_REFERENCE_NUMBER", "reference_number"
    )


def checked_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trade's quantity is positive."""
    return trace_rule(spark, data_dir, TRADES, "INVALID_QUANTITY", "quantity")


def checked_settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trade settles on or after its trade date."""
    return trace_rule(
        spark,
        data_dir,
        TRADES,
        "INVALID_SETTLEMENT_DATE",
        "trade_date",
        "settlement_date",
    )


def checked_maturities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bond has a maturity date."""
    return trace_rule(
        spark,
        data_dir,
        SECURITIES,
        "MISSING_MATURITY_DATE_FOR_BOND",
        "security_type",
        "maturity_date",
    )


def checked_cash_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cash transaction has a known status."""
    return trace_rule(
        spark, data_dir, CASH, "INVALID_TRANSACTION_STATUS", "transaction_status"
    )


def trade_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality status and rejection reason of every trade version, including those cleansing drops."""
    validated_df = standardise_and_validate(
        read_history(spark, data_dir, TRADES), TRADES
    )
    return _select_with_lineage(
        validated_df, ["trade_id", "dq_status", "rejection_reason"]
    )


def account_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashes that silver and the account dimension use for change detection."""
    accounts = standardise_fields(read_history(spark, data_dir, ACCOUNTS), ACCOUNTS)
    return _select_with_lineage(
        accounts,
        ["account_id"],
        silver_hash=version_hash("account_id"),
        gold_hash=attribute_hash(DIM_ACCOUNT.tracked),
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name the customer dimension would derive for each record."""
    customers = standardise_fields(read_history(spark, data_dir, CUSTOMERS), CUSTOMERS)
    return _select_with_lineage(
        customers,
        ["customer_id", "customer_type"],
        customer_display_name=customer_display_name(),
    )
