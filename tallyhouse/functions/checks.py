"""Reusable checks for data quality rules.

Rules use three-valued logic: true (passed), false (failed) or null (unknown). A null result rejects the row but
is never reported as the rejection reason, so each check documents its null handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, trim, when

from tallyhouse.functions import ColumnOrName, all_of, to_column


def check_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check that the text fully matches `pattern`, with no extra trailing newline. Returns null for null input."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def check_length(text: ColumnOrName, length: int) -> Column:
    """Check that the text has exactly `length` characters. Returns null for null input."""
    return F.length(text) == length


def check_required(text: ColumnOrName) -> Column:
    """Check that the text is not null, empty or all spaces."""
    return isnotnull(text) & (trim(text) != "")


def check_positive(*values: ColumnOrName) -> Column:
    """Check that every value is greater than zero. Returns false if any is null."""
    return all_of(isnotnull(value) & (to_column(value) > 0) for value in values)


def check_order(
    high: ColumnOrName, low: ColumnOrName, *, no_high: bool, no_low: bool | None
) -> Column:
    """Check that `high >= low`. Returns `no_high` if `high` is null, otherwise `no_low` if `low` is null."""
    return (
        when(isnull(high), no_high)
        .when(isnull(low), no_low)
        .otherwise(to_column(high) >= to_column(low))
    )


def check_required_when(value: ColumnOrName, condition: Column) -> Column:
    """Check that the value is not null in rows that meet `condition`."""
    return ~condition | isnotnull(value)


def check_domain(code: ColumnOrName, fallback: str) -> Column:
    """Check that normalization did not replace the code with its fallback value."""
    return to_column(code) != fallback
