"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, to_column

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(to_column(text), lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: ColumnOrName) -> Column:
    """Split text on non-alphanumeric ASCII characters and lowercase A-Z. Null yields an empty array."""
    normalised = translate(
        null_to_empty(text),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalised, " "), "")


def sha256(value: ColumnOrName) -> Column:
    return sha2(value, 256)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite join key (`id`, `text_hash`) that distinguishes documents even with null or duplicate ids."""
    return struct(
        col(id_column).alias("id"),
        xxhash64(null_to_empty(text_column)).alias("text_hash"),
    )


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element when it is used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def positions(values: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the zero-based indexes of the elements that satisfy `condition`."""
    return array_compact(
        transform(values, lambda value, index: when(condition(value), index))
    )


def exclusive_prefix_max(ends: Column) -> Column:
    """Return the maximum of the preceding elements at each index of an integer array, or -1 if there are none.

    Given the ends of spans sorted by start, this is the furthest end of any earlier span. Each step doubles the
    lookback stride, because building the array one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, index: greatest(value, get(acc, index - stride))
        )

    def scan(values: Column) -> Column:
        shifted = transform(
            values, lambda _, index: coalesce(get(values, index - 1), lit(-1))
        )
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, shifted, scan_step)

    return let(ends, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping (`start`, `end`) spans in an array and return them sorted by start."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        group_starts = array_compact(
            transform(
                sorted_spans, lambda span, i: when(span["start"] >= max_ends[i], i)
            )
        )
        return let(
            group_starts,
            lambda start_indexes: transform(
                start_indexes,
                lambda start_index, group_index: struct(
                    sorted_spans[start_index]["start"].alias("start"),
                    max_ends[
                        coalesce(
                            get(start_indexes, group_index + 1), size(sorted_spans)
                        )
                    ].alias("end"),
                ),
            ),
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            exclusive_prefix_max(array_append(sorted_spans["end"], 0)),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )
