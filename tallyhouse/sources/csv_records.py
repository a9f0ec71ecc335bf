"""Split CSV records into a feed's fields, cast them to their types, and detect parse errors.

Fields are mapped by position; missing fields are null and extra fields are ignored. A double-quoted field may
contain commas, line breaks and doubled quotes. Whitespace outside quotes is trimmed. An unclosed quote fails
the entire record.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.feeds import FEEDS, Feed, to_ddl
from tallyhouse.functions import any_of, built_once, alias_columns
from tallyhouse.functions.hashing import raw_record_hash
from tallyhouse.functions.parsing import normalize_null_tokens, parse_field

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}

UNCLOSED_QUOTE = "unclosed_quote"
"""The `error_field` of a record that ends inside a quoted field. Its `error_value` is the whole record."""

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_OPEN_QUOTED_FIELD_PATTERN = rf'\s*+"{_QUOTED_CONTENT_PATTERN}'


def leaves_quote_open(text: Column) -> Column:
    """Check whether text that starts outside quotes ends inside a quoted field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!\s*+"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field ends the record.

    Returns true if it does, null if a quote is still open afterwards, and false if the line is not a valid
    continuation of the field because unexpected text follows the closing quote.
    """
    return (
        when(~line.contains('"') | line.rlike(rf"\A{_QUOTED_CONTENT_PATTERN}\z"), None)
        .when(~line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"\s*+(?:,|\z)'), False)
        .when(~leaves_quote_open(concat(lit('"'), line)), True)
    )


def build_string_schema(field_names: Iterable[str]) -> str:
    """Build an all-string DDL schema. The raw text is needed for hashing and for reporting invalid values."""
    return to_ddl(dict.fromkeys(field_names, "string"))


def split_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Split `record_text` into the feed's fields and add them as string columns."""
    return _parse_csv_fields(records, feed.fields)


def _parse_csv_fields(records: DataFrame, field_names: Iterable[str]) -> DataFrame:
    fields = from_csv("record_text", build_string_schema(field_names), CSV_OPTIONS)
    # Use a generator so each record is parsed once; a projection would be inlined into every downstream filter.
    return records.select("*", inline(array(fields)))


def _get_strict_field_formats(feed: Feed) -> dict[str, tuple[str, bool]]:
    """Map each field that fails its record when unparsable to its type and whether it accepts ISO dates."""
    return {
        name: (data_type, name in feed.iso_dates)
        for name, data_type in feed.fields.items()
        if data_type != "string" and name not in feed.lenient
    }


@built_once
def _build_parsing_steps(feed: Feed) -> tuple[dict[str, Column], ...]:
    raw_values = {
        name: col(f"_{name}_text") for name in _get_strict_field_formats(feed)
    }
    error_flags = {
        name: isnull(name) & isnotnull(raw_value)
        for name, raw_value in raw_values.items()
    }
    raw_values, error_flags = {UNCLOSED_QUOTE: col("record_text")} | raw_values, {
        UNCLOSED_QUOTE: col("_is_unclosed")
    } | error_flags
    return (
        {name: normalize_null_tokens(name) for name in feed.fields}
        | {"_is_unclosed": leaves_quote_open(col("record_text"))},
        {
            name: parse_field(name, data_type, name in feed.iso_dates)
            for name, data_type in feed.fields.items()
        }
        | {f"_{name}_text": col(name) for name in _get_strict_field_formats(feed)}
        | {"record_hash": raw_record_hash(feed.hash_fields)},
        {
            "error_field": coalesce(
                *(when(is_invalid, name) for name, is_invalid in error_flags.items())
            ),
            "error_value": coalesce(
                *(
                    when(is_invalid, raw_values[name])
                    for name, is_invalid in error_flags.items()
                )
            ),
            "bad_fields": sum(
                is_invalid.cast("int") for is_invalid in error_flags.values()
            ),
        },
    )


def parse_typed(raw_records: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's fields to their types, and add `record_hash` and the error columns.

    `error_field` names the leftmost field that fails to parse and `error_value` holds its raw text;
    both are null for a valid record. `bad_fields` counts the invalid fields.
    """
    parsed = reduce(
        lambda df, step: df.withColumns(step), _build_parsing_steps(feed), raw_records
    )
    return parsed.drop(
        "record_text",
        "_is_unclosed",
        *(f"_{name}_text" for name in _get_strict_field_formats(feed)),
    )


def parse_errors(records: DataFrame) -> DataFrame:
    """Return the invalid records of any `feed`, with the error columns that `parse_typed` would add.

    Fields are exploded into rows, so a single pass with one expression per type validates all six feeds, and
    only invalid fields are shuffled.
    """
    field_columns = [
        f"_field_{position}"
        for position in range(max(len(feed.fields) for feed in FEEDS))
    ]
    formats = sorted(
        {
            field_format
            for feed in FEEDS
            for field_format in _get_strict_field_formats(feed).values()
        }
    )

    def map_feed_fields(func: Callable[[Feed, str], object]) -> Column:
        values_by_feed = {
            feed.history: [func(feed, name) for name in (UNCLOSED_QUOTE, *feed.fields)]
            for feed in FEEDS
        }
        return coalesce(
            *(
                when(col("feed") == name, lit(values))
                for name, values in values_by_feed.items()
            )
        )

    def get_format_index(feed: Feed, name: str) -> int:
        return (
            formats.index(field_format)
            if (field_format := _get_strict_field_formats(feed).get(name))
            else -1
        )

    is_invalid = any_of(
        (get("_layouts", "_place") == index)
        & isnull(parse_field("_text", *field_format))
        for index, field_format in enumerate(formats)
    )
    unclosed_text = when(leaves_quote_open(col("record_text")), col("record_text"))
    first_error = F.min(struct("_place", "_name", "_text"))
    return (
        _parse_csv_fields(
            records.withColumn("_layouts", map_feed_fields(get_format_index)),
            field_columns,
        )
        .select(
            "*",
            posexplode(array(unclosed_text, *field_columns)).alias("_place", "_text"),
        )
        .filter(
            isnotnull(normalize_null_tokens("_text"))
            & ((col("_place") == 0) | is_invalid)
        )
        .withColumn("_name", get(map_feed_fields(lambda _, name: name), "_place"))
        .groupBy(*records.columns)
        .agg(
            *alias_columns(
                error_field=first_error["_name"],
                error_value=first_error["_text"],
                bad_fields=count("*").cast("int"),
            )
        )
    )
