"""Parse raw CSV fields into typed values. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from tallyhouse.feeds import TIMESTAMP
from tallyhouse.functions import ColumnOrName, to_column
from tallyhouse.functions.checks import check_pattern

# Raw field values treated as null.
NULL_TOKENS = ("", "NULL", "null")

# Source system formats: decimal literals, M/d/yyyy, M/d/yyyy H:mm and yyyy-MM-dd. Values are validated
# before casting because a cast also accepts exponents, padding and partial dates.
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
DATE_PATTERN = r"(?<month>\d\d?)/(?<day>\d\d?)/(?!0000)(?<year>\d{4})"
TIME_PATTERN = r" \d\d?:\d\d"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def normalize_null_tokens(raw: ColumnOrName) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return when(~to_column(raw).isin(*NULL_TOKENS), to_column(raw))


def parse_field(text: ColumnOrName, sql_type: str, allow_iso: bool = False) -> Column:
    """Parse `text` as `sql_type`. Extra decimal places are rounded half away from zero."""
    text = to_column(text)
    if sql_type == "string":
        return text
    if sql_type.startswith("decimal"):
        return when(check_pattern(text, NUMBER_PATTERN), text).try_cast(sql_type)
    time_pattern = TIME_PATTERN if sql_type == TIMESTAMP else ""
    # Text in any other format matches the second alternative and becomes "--", which casts to null.
    iso_text = regexp_replace(
        text,
        rf"(?s)\A(?:{DATE_PATTERN}(?<time>{time_pattern})\z|.*)",
        "${year}-${month}-${day}${time}",
    )
    if allow_iso:
        iso_text = when(check_pattern(text, ISO_DATE_PATTERN), text).otherwise(iso_text)
    return iso_text.try_cast(sql_type)
