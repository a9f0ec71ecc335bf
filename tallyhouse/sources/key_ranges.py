"""Build range filters from a batch's keys, so that scans can skip data using Parquet statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, left, length, lit

from tallyhouse.functions import any_of

MAX_RANGES = 48

# Keys that differ only in this many trailing characters are grouped into the same range.
_KEY_SUFFIX_LENGTH = 4
_DATE_PREFIX_LENGTH = 10


def build_key_range_filter(keys: DataFrame, column: str) -> tuple[int, Column]:
    """Return the row count of `keys` and a range predicate covering all non-null values of `column`.

    Each key prefix, or each day for dates and timestamps, gets its own range, so a correction to one old
    record does not widen the scan to all later data. Beyond `MAX_RANGES`, the smallest keys share one range.
    """
    data_type = dict(keys.dtypes)[column]
    key_string = col(column).cast("string")
    prefix_length = (
        lit(_DATE_PREFIX_LENGTH)
        if data_type.startswith(("date", "timestamp"))
        else length(key_string) - _KEY_SUFFIX_LENGTH
    )
    prefix_stats = keys.rollup(left(key_string, prefix_length)).agg(
        grouping_id().alias("is_total"),
        count("*").alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    top_stats = prefix_stats.orderBy(desc("is_total"), desc("high")).limit(
        1 + MAX_RANGES
    )
    stats_rows = top_stats.selectExpr("rows", "string(low)", "string(high)").collect()
    if not stats_rows:
        return 0, lit(False)
    (row_count, min_key, _), *ranges = stats_rows
    bounds = [(low, high) for _, low, high in ranges]
    if len(bounds) == MAX_RANGES:
        bounds[-1] = (min_key, bounds[-1][1])
    return row_count, any_of(
        col(column).between(*(lit(bound).cast(data_type) for bound in key_range))
        for key_range in bounds
    )
