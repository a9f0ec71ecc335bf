"""Amount calculations for trades and cash transactions. The expressions expect cleansed input columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.feeds import AMOUNT
from tallyhouse.functions import ColumnOrName, built_once, to_column
from tallyhouse.functions.decimals import ZERO, HighPrecisionDecimal, rounded_product

# Cash transaction types grouped by cash flow direction.
INFLOW_TYPES = ("DEPOSIT", "DIVIDEND", "INTEREST")
OUTFLOW_TYPES = ("WITHDRAWAL", "FEE")


def is_buy() -> Column:
    return col("trade_type") == "BUY"


def is_sell() -> Column:
    return col("trade_type") == "SELL"


def sign_by_trade_side(value: ColumnOrName) -> Column:
    """Return `value` for buys, `-value` for sells, and 0 for any other trade type."""
    return (
        when(is_buy(), to_column(value))
        .when(is_sell(), -to_column(value))
        .otherwise(lit(ZERO))
    )


def signed_quantity() -> Column:
    """Return the change in position quantity caused by a trade."""
    return sign_by_trade_side("quantity")


def trade_value() -> Column:
    """Return quantity times price, preserving all ten decimal places."""
    return col("quantity") * col("trade_price")


def rounded_trade_value() -> Column:
    """Return quantity times price rounded to four decimal places, in a type wide enough for any trade."""
    return F.round(trade_value(), 4)


def _calculate_charge(rate_col: str) -> Column:
    return rounded_product("quantity", col("trade_price") * col(rate_col)).try_cast(
        AMOUNT
    )


def net_trade_amount() -> Column:
    """Return the net amount the client pays or receives. Charges are added for buys and deducted for sells."""
    charge_factor = 1 + sign_by_trade_side(col("brokerage_rate") + col("tax_rate"))
    net_amount = HighPrecisionDecimal.of(
        charge_factor
    ) * trade_value() + HighPrecisionDecimal.of(sign_by_trade_side("exchange_fee"))
    return when(is_buy() | is_sell(), net_amount.rounded(AMOUNT)).otherwise(lit(ZERO))


@built_once
def trade_amounts() -> dict[str, Column]:
    """Return the trade measures. Each is rounded once from unrounded inputs and is null on overflow."""
    return {
        "gross_trade_amount": trade_value().try_cast(AMOUNT),
        "brokerage_amount": _calculate_charge("brokerage_rate"),
        "tax_amount": _calculate_charge("tax_rate"),
        "net_trade_amount": net_trade_amount(),
        "signed_quantity": signed_quantity(),
    }


def signed_cash_flow() -> Column:
    """Return the amount for inflows, its negation for outflows, and 0 otherwise. Excludes the fee."""
    txn_type = col("transaction_type")
    amount = col("amount")
    return (
        when(txn_type.isin(*INFLOW_TYPES), amount)
        .when(txn_type.isin(*OUTFLOW_TYPES), -amount)
        .otherwise(lit(ZERO))
    )


def cash_amounts() -> dict[str, Column]:
    """Return the cash transaction measures. The net amount is amount minus fee for every transaction type."""
    return {
        "net_cash_amount": (col("amount") - col("fee_amount")).try_cast(AMOUNT),
        "signed_cash_flow": signed_cash_flow(),
    }
