"""Decimal arithmetic that avoids double rounding.

Spark reduces a wide product or quotient to scale 6, so casting it to scale 4 rounds twice: 49.5 x 0.000001
becomes 0.000050 and then 0.0001 instead of 0.0000. Since Spark never reduces the scale below 6,
`HighPrecisionDecimal` stores values multiplied by 10^12, preserving 18 decimal places for values below 10^20.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from tallyhouse.feeds import TOTAL
from tallyhouse.functions import ColumnOrName, to_column

ZERO = Decimal(0)
_SCALE_SHIFT = 12


def _power_of_ten(exponent: int) -> Column:
    return expr(f"{Decimal(10) ** exponent:f}BD")


@dataclass(frozen=True)
class HighPrecisionDecimal:
    """An intermediate result with 18 decimal places. Overflow yields null, as it would when cast to an amount.

    Supports adding another `HighPrecisionDecimal` and multiplying by a decimal column. For division, see `ratios`.
    """

    shifted: Column

    @classmethod
    def of(cls, value: ColumnOrName) -> HighPrecisionDecimal:
        return cls(
            try_multiply(value, _power_of_ten(_SCALE_SHIFT)).try_cast("decimal(38,6)")
        )

    def __add__(self, other: HighPrecisionDecimal) -> HighPrecisionDecimal:
        return HighPrecisionDecimal(try_add(self.shifted, other.shifted))

    def __mul__(self, factor: ColumnOrName) -> HighPrecisionDecimal:
        return HighPrecisionDecimal(try_multiply(self.shifted, factor))

    def rounded(self, sql_type: str) -> Column:
        """Round half away from zero to a decimal type with a scale of at most 6. Returns null on overflow."""
        scale = int(sql_type.rstrip(")").split(",")[1])
        return (
            F.round(self.shifted, scale - _SCALE_SHIFT) * _power_of_ten(-_SCALE_SHIFT)
        ).try_cast(sql_type)


def rounded_product(quantity: ColumnOrName, unit_value: ColumnOrName) -> Column:
    """Multiply a quantity by a unit value with up to 14 decimal places, rounding once to four.

    Typical operands fit types that Spark multiplies without precision loss. For larger operands, the unit value's
    integer part, which needs no rounding, is multiplied separately from its fractional part.
    """
    quantity = to_column(quantity)
    unit_value = to_column(unit_value)
    direct_product = quantity.try_cast("decimal(16,4)") * unit_value.try_cast(
        "decimal(21,14)"
    )
    fractional_part = (unit_value % 1).cast("decimal(14,14)")
    integer_part_product = try_multiply(
        quantity, (unit_value - fractional_part).cast("decimal(24,0)")
    )
    split_product = try_add(
        integer_part_product,
        (quantity.try_cast("decimal(23,4)") * fractional_part).cast(TOTAL),
    )
    return coalesce(direct_product.cast(TOTAL), split_product)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null amounts, optionally filtered by `where`. Returns 0 if there are none."""
    filtered_amount = amount if where is None else when(where, to_column(amount))
    return coalesce(F.sum(filtered_amount), lit(ZERO)).cast(TOTAL)


def relative_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `price / base - 1` as a double.

    Operands are scaled to integer millionths first, so equal ratios yield identical doubles and ties are detectable.
    """
    scaled_price, scaled_base = (
        (to_column(value) * 1_000_000).cast("bigint") for value in (price, base)
    )
    return try_divide(scaled_price - scaled_base, scaled_base)
