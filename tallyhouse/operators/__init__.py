"""Storage-agnostic DataFrame operators.

Any key may be heavily skewed, so window functions are applied only to groups that are reduced before the
shuffle, split into slices, or bounded by the date range (one row per key and day).
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
