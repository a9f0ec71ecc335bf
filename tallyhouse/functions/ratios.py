"""Arbitrary-precision rational arithmetic on decimal columns.

Spark decimals are limited to 38 digits. Quantity times price times rate can need twice that, even when the final
difference or ratio is small, so these formulas are evaluated with Python integers over Arrow batches.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.feeds import Columns, to_ddl
from tallyhouse.session import ship_package


@dataclass(frozen=True)
class Ratio:
    """A batch of fractions stored as arrays of Python integers. A denominator of 0 represents null."""

    numerator: np.ndarray | int
    denominator: np.ndarray | int = 1

    def __add__(self, other: "Ratio") -> "Ratio":
        numerator = (
            self.numerator * other.denominator + other.numerator * self.denominator
        )
        return Ratio(numerator, self.denominator * other.denominator)

    def __sub__(self, other: "Ratio") -> "Ratio":
        return self + Ratio(-other.numerator, other.denominator)

    def __mul__(self, other: "Ratio") -> "Ratio":
        return Ratio(
            self.numerator * other.numerator, self.denominator * other.denominator
        )

    def __truediv__(self, other: "Ratio") -> "Ratio":
        return self * Ratio(
            other.denominator, other.numerator * (other.denominator != 0)
        )


def evaluate_exact(
    formula: Callable[..., Mapping[str, Ratio]],
    inputs: Sequence[Column],
    result_types: Columns,
) -> Column:
    """Apply `formula` to `inputs`, which must be non-null decimals, and return the results as a struct.

    Each result is rounded once, half away from zero, to its decimal type (precision up to 18). A result is null
    on overflow or if any step divides by zero.
    """
    ship_package(SparkSession.active())
    schema = StructType.fromDDL(to_ddl(result_types))
    fields = list(to_arrow_type(schema))

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        exact_results = formula(*map(from_decimals, columns))
        return pa.StructArray.from_arrays(
            [
                _to_decimal_array(exact_results[field.name], field.type)
                for field in fields
            ],
            fields=fields,
        )

    # Mark the UDF as nondeterministic so the optimiser does not inline it into a later filter and run it twice.
    return arrow_udf(evaluate_batch, schema).asNondeterministic()(*inputs)


def from_decimals(values: pa.Decimal128Array) -> Ratio:
    """Convert Arrow decimals (little-endian 128-bit integers) to a `Ratio`. Few values need the high 64 bits."""
    low, high = (
        np.frombuffer(values.buffers()[1], "<i8", 2 * len(values), 16 * values.offset)
        .reshape(-1, 2)
        .T
    )
    unscaled = low.astype(object)
    adjusted_high = high + (low < 0)
    unscaled[adjusted_high != 0] += (
        adjusted_high[adjusted_high != 0].astype(object) << 64
    )
    return Ratio(unscaled, 10**values.type.scale)


def _to_decimal_array(ratio: Ratio, decimal_type: pa.Decimal128Type) -> pa.Array:
    divisor = abs(ratio.denominator)
    half_units = (
        2 * 10**decimal_type.scale * abs(ratio.numerator) // (divisor + (divisor == 0))
    )
    is_valid = (divisor != 0) & (half_units < 2 * 10**decimal_type.precision - 1)
    magnitude = (np.where(is_valid, half_units, 0).astype(np.int64) + 1) // 2
    unscaled = np.where(
        (ratio.numerator < 0) != (ratio.denominator < 0), -magnitude, magnitude
    )
    data = np.column_stack([unscaled, unscaled >> 63]).astype("<i8")
    return pa.Array.from_buffers(
        decimal_type,
        len(unscaled),
        [pa.array(is_valid).buffers()[1], pa.py_buffer(data)],
    )
