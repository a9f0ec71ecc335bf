"""Skew-tolerant group operations that keep hot keys distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.functions import alias_columns


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` in preparation for a join on potentially skewed keys.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. An
    aggregate already partitioned by the join keys would be joined in place, preventing the split. Adding a
    hash to the grouping keys forces Spark to reshuffle the (small) aggregated result.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_spread"), *keys)
        .agg(*alias_columns(**aggregates))
        .drop("_spread")
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, or nulls if any key is null. `rows` is read twice."""
    return rows.join(
        aggregate_for_skew_join(rows, keys, **aggregates), list(keys), "left"
    )


def gather(rows: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows by key for effective partial aggregation, while allowing hot keys to be split.

    Rebalancing on the key itself would let a downstream aggregate skip its shuffle, preventing the split.
    """
    hashed = rows.withColumn("_spread", xxhash64(*keys))
    return (
        hashed.hint("rebalance", "_spread")
        .sortWithinPartitions("_spread")
        .drop("_spread")
    )
