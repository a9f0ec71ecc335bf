"""Record hashes for change detection. Each layer defines its own hash."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    md5,
    rpad,
    struct,
    substring,
    when,
)

SEPARATOR = "|"


def raw_record_hash(fields: Iterable[str]) -> Column:
    """Return the bronze hash: MD5 of the raw text of `fields`, or null if any is null."""
    return md5(concat(*fields))


def version_hash(key_col: str) -> Column:
    """Return the silver hash: MD5 of the business key and both parsed timestamps, or null if any is null."""
    separator = lit(SEPARATOR)
    return md5(
        concat(
            key_col,
            separator,
            _format_timestamp_millis("created_at"),
            separator,
            _format_timestamp_millis("updated_at"),
        )
    )


def attribute_hash(tracked_cols: Iterable[str]) -> Column:
    """Return the gold hash: MD5 of a dimension's tracked attributes, treating nulls as empty strings."""
    return md5(
        concat_ws(SEPARATOR, *(coalesce(name, lit("")) for name in tracked_cols))
    )


def version_fingerprint() -> Column:
    """Return a struct of both timestamps, or null if either is null. Used when the raw text is unavailable."""
    return when(
        isnotnull("created_at") & isnotnull("updated_at"),
        struct("created_at", "updated_at"),
    )


def _format_timestamp_millis(ts_col: str) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss.SSS, avoiding the session time zone conversion in `date_format`."""
    text = col(ts_col).cast("string")
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 3), 3, "0")
    )
