"""Text normalization and missing value handling. Trimming removes spaces only, not tabs."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)

from tallyhouse.functions import ColumnOrName, to_column
from tallyhouse.functions.checks import check_required

UNKNOWN = "UNKNOWN"
PHONE_DIGITS = 10


def normalize_text(text: ColumnOrName, case: str = "upper") -> Column:
    """Trim the text and convert it to `case`: "upper" for codes, "lower" for email addresses."""
    return {"upper": upper, "lower": lower}[case](trim(text))


def normalize_domain(
    text: ColumnOrName, allowed: Collection[str], fallback: str = UNKNOWN
) -> Column:
    """Return the trimmed, upper-cased code if it is in `allowed`. Nulls and other values map to `fallback`."""
    text, normalized = to_column(text), normalize_text(text)
    # Fast path: nearly all codes are already normalized, and comparison is much cheaper than case conversion.
    return (
        when(text.isin(*allowed), text)
        .when(normalized.isin(*allowed), normalized)
        .otherwise(fallback)
    )


def clean_phone(phone: ColumnOrName) -> Column:
    """Strip non-digits and truncate to ten digits. Numbers with a country code lose their trailing digits."""
    return substring(regexp_replace(phone, "[^0-9]", ""), 1, PHONE_DIGITS)


def fill_defaults(defaults: Mapping[str, object]) -> dict[str, Column]:
    """Build `withColumns` expressions that replace nulls with each column's default value."""
    return {name: coalesce(name, lit(value)) for name, value in defaults.items()}


def unknown_as_null(text: ColumnOrName) -> Column:
    """Replace the UNKNOWN placeholder with null."""
    return nullif(text, lit(UNKNOWN))


def fill_when(value: ColumnOrName, condition: Column, default: object) -> Column:
    """Replace null with `default`, but only in rows that meet `condition`."""
    return coalesce(value, when(condition, lit(default)))


def fill_blank(text: ColumnOrName, default: str) -> Column:
    """Replace null, empty or all-space text with `default`. Other values are not trimmed."""
    return when(check_required(text), to_column(text)).otherwise(default)


def fill_from(value: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Replace null with the value of another column."""
    return coalesce(value, fallback)


def customer_display_name() -> Column:
    """Return the full name for individuals and the organisation name for all other customer types."""
    full_name = concat_ws(
        " ", coalesce("first_name", lit("")), coalesce("last_name", lit(""))
    )
    org_name = coalesce("organization_name", lit(UNKNOWN))
    return when(col("customer_type") == "INDIVIDUAL", full_name).otherwise(org_name)
