"""CSV feed schemas and landing folders. Six feeds are built in; a custom `Feed` can also be loaded into bronze."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""

AMOUNT = "decimal(18,4)"
PRICE = "decimal(18,6)"
RATE = "decimal(10,6)"
FX_RATE = "decimal(18,8)"
PERCENT = "decimal(10,4)"
TOTAL = "decimal(38,4)"
TIMESTAMP = "timestamp_ntz"

LINEAGE_COLUMNS = {"source_file_name": "string", "file_row_number": "bigint"}
"""Source file and row number, which together uniquely identify each delivery of a record."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """Ingestion configuration for a feed.

    name: table name in the bronze, silver and quarantine layers.
    folder: folder in the landing zone.
    history: table containing all typed rows delivered to date. Reports refer to the feed by this name.
    fields: field names and SQL types, in file order.
    lenient: fields that are set to null on a parse error instead of failing the record.
    iso_dates: date fields that also accept the yyyy-MM-dd format.
    business_key: field that identifies a record. Defaults to the first field.
    hashed: fields whose raw text is hashed for change detection. Defaults to the key and both timestamps.
    """

    name: str
    folder: str
    history: str
    fields: dict[str, str]
    lenient: tuple[str, ...] = ()
    iso_dates: tuple[str, ...] = ()
    business_key: str | None = None
    hashed: tuple[str, ...] = ()

    def __post_init__(self):
        if unknown_fields := {
            self.key,
            *self.hash_fields,
            *self.lenient,
            *self.iso_dates,
        } - set(self.fields):
            raise ValueError(
                f"Feed {self.name} has no field {', '.join(sorted(unknown_fields))}"
            )

    @property
    def key(self) -> str:
        """Name of the business key column."""
        return self.business_key or next(iter(self.fields))

    @property
    def hash_fields(self) -> tuple[str, ...]:
        return tuple(self.hashed) or (self.key, "created_at", "updated_at")


CUSTOMERS = Feed(
    name="customers",
    folder="Customers",
    history="customer_feed",
    fields={
        "customer_id": "string",
        "customer_type": "string",
        "first_name": "string",
        "last_name": "string",
        "organization_name": "string",
        "email": "string",
        "phone_number": "string",
        "tax_identifier": "string",
        "risk_profile": "string",
        "kyc_status": "string",
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)

ACCOUNTS = Feed(
    name="accounts",
    folder="Accounts",
    history="account_feed",
    fields={
        "account_id": "string",
        "customer_id": "string",
        "account_number": "string",
        "account_type": "string",
        "account_status": "string",
        "base_currency": "string",
        "opened_date": "date",
        "closed_date": "date",
        "advisor_code": "string",
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)

SECURITIES = Feed(
    name="securities",
    folder="Securities",
    history="security_feed",
    fields={
        "security_id": "string",
        "security_symbol": "string",
        "security_name": "string",
        "isin_code": "string",
        "security_type": "string",
        "asset_class": "string",
        "exchange_code": "string",
        "currency": "string",
        "face_value": AMOUNT,
        "coupon_rate": PERCENT,
        "maturity_date": "date",
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    lenient=("maturity_date",),
)

TRADES = Feed(
    name="trades",
    folder="Trades",
    history="trade_feed",
    fields={
        "trade_id": "string",
        "account_id": "string",
        "security_id": "string",
        "trade_date": TIMESTAMP,
        "settlement_date": "date",
        "trade_type": "string",
        "quantity": AMOUNT,
        "trade_price": PRICE,
        "brokerage_rate": RATE,
        "tax_rate": RATE,
        "exchange_fee": AMOUNT,
        "trade_currency": "string",
        "trade_status": "string",
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)

CASH = Feed(
    name="cash_transactions",
    folder="CashTransactions",
    history="cash_feed",
    fields={
        "cash_transaction_id": "string",
        "account_id": "string",
        "transaction_date": TIMESTAMP,
        "transaction_type": "string",
        "amount": AMOUNT,
        "currency": "string",
        "reference_number": "string",
        "transaction_status": "string",
        "fee_amount": AMOUNT,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)

PRICES = Feed(
    name="market_prices",
    folder="MarketPrices",
    history="price_feed",
    fields={
        "price_id": "string",
        "security_id": "string",
        "price_date": "date",
        "open_price": PRICE,
        "high_price": PRICE,
        "low_price": PRICE,
        "close_price": PRICE,
        "adjusted_close_price": PRICE,
        "price_currency": "string",
        "fx_rate_to_base": FX_RATE,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    iso_dates=("price_date",),
)

FEEDS = (CUSTOMERS, ACCOUNTS, SECURITIES, TRADES, CASH, PRICES)
