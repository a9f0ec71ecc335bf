"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, row_number, xxhash64

from tallyhouse.functions import ColumnOrName

KEY_HASH = "_key_hash"


def build_key_window(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with a `KEY_HASH` column, and a window partitioned by `keys` (nulls compare equal).

    Spark's sort compares an eight-byte prefix of the first column before comparing whole rows, and ids often
    share that prefix. Leading with a key hash makes the prefix comparison effective. The hash must be a
    column: as an expression in the window spec, it would trigger a new shuffle each time the window is used.
    """
    return df.withColumn(KEY_HASH, xxhash64(*keys)), Window.partitionBy(KEY_HASH, *keys)


def lineage_desc_order() -> list[Column]:
    return [desc("source_file_name"), desc("file_row_number")]


def version_desc_order() -> list[Column]:
    """Return the latest-first sort order: `updated_at` (nulls last), then source file, then row number."""
    return [desc("updated_at"), *lineage_desc_order()]


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    Spark applies the limit on both sides of the shuffle (WindowGroupLimit), so even a heavily skewed key
    shuffles only `limit` rows per input partition.
    """
    hashed, window = build_key_window(df, keys)
    return (
        hashed.withColumn(rank_column, row_number().over(window.orderBy(*order)))
        .filter(f"{rank_column} <= {limit}")
        .drop(KEY_HASH)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def dedup_latest(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the latest version per key. Lineage breaks ties, and is the only sort key if `updated_at` is absent."""
    return first_per_key(
        df,
        keys,
        version_desc_order() if "updated_at" in df.columns else lineage_desc_order(),
    )
