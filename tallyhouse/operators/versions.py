"""SCD Type 2 operators: version merging, surrogate key assignment and point-in-time lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    equal_null,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.functions import ColumnOrName, to_column
from tallyhouse.operators.dedup import KEY_HASH
from tallyhouse.operators.groups import aggregate_for_skew_join
from tallyhouse.operators.merge import IS_STORED, next_non_null, build_merge_timeline

OPENED = "OPENED"
ENDED = "ENDED"
UNCHANGED = "UNCHANGED"


def merge_scd2(current_df: DataFrame, batches_df: DataFrame, key: str) -> DataFrame:
    """Merge daily batches into a dimension's current SCD Type 2 versions in a single pass.

    A batch row starts a new version on its `load_date` if its key is null or new, or if its `record_hash`
    differs from the preceding version, which expires the day before. Duplicate keys within a day resolve to
    the latest row. The result contains every batch row and the expired stored versions, labelled by `outcome`:

    OPENED: a new version, with its effective dates. `replaces` indicates whether it superseded another.
    ENDED: an expired stored version, with its new end date.
    UNCHANGED: a duplicate or unchanged batch row, which is ignored.
    """
    timeline_df, window = build_merge_timeline(
        current_df.drop("effective_end_date", "is_current"), batches_df, key
    )
    has_key = isnotnull(key)
    is_duplicate = (
        has_key
        & equal_null(lag("load_date").over(window), "load_date")
        & ~col(IS_STORED)
    )
    previous_hash = when(
        has_key, expr("lag(if(_repeated, null, record_hash)) ignore nulls").over(window)
    )
    is_new_version = (
        ~col(IS_STORED)
        & ~col("_repeated")
        & ~equal_null("_previous_hash", "record_hash")
    )
    next_start_date = when(has_key, next_non_null("_opened_on", window))
    versioned_df = (
        timeline_df.withColumn("_repeated", is_duplicate)
        .withColumn("_previous_hash", previous_hash)
        .withColumn("_opened_on", when(is_new_version, col("load_date")))
        .withColumn("effective_end_date", date_sub(next_start_date, 1))
    )
    labelled_df = versioned_df.filter(
        ~col(IS_STORED) | isnotnull("effective_end_date")
    ).withColumns(
        {
            "effective_start_date": coalesce("effective_start_date", "_opened_on"),
            "is_current": isnull("effective_end_date"),
            "outcome": when(col(IS_STORED), ENDED)
            .when(is_new_version, OPENED)
            .otherwise(UNCHANGED),
            "replaces": is_new_version & isnotnull("_previous_hash"),
        }
    )
    return labelled_df.drop(
        IS_STORED, KEY_HASH, "_repeated", "_previous_hash", "_opened_on"
    )


def assign_surrogate_keys(df: DataFrame, name: str, last_key: int) -> DataFrame:
    """Assign a unique surrogate key greater than `last_key` to each row that has none in column `name`.

    Keys are generated per partition, which avoids a sort or shuffle but leaves gaps. They are
    non-deterministic until written: write the result, then read the keys back from the table.
    """
    new_key = monotonically_increasing_id() + lit(last_key + 1)
    return df.withColumn(
        name, coalesce(name, new_key) if name in df.columns else new_key
    )


def in_effect(day: ColumnOrName) -> Column:
    """Return whether a version is effective on `day`. Bounds are inclusive; a null end date is open-ended."""
    return to_column(day).between(
        col("effective_start_date"), coalesce("effective_end_date", day)
    )


def lookup_version(
    df: DataFrame, versions_df: DataFrame, key: str, day: str, **wanted: str
) -> DataFrame:
    """Add attributes from the version of `key` effective on `day`, or nulls if no version matches.

    `wanted` maps output column names to version columns. This is an equi-join, so adaptive query execution
    can split skewed keys. Each row is compared with all versions of its key, which grow by at most one a day.
    """
    lookup_df = versions_df.select(
        col(key).alias("_version_of"),
        "effective_start_date",
        "effective_end_date",
        *(col(source).alias(alias) for alias, source in wanted.items()),
    )
    joined_df = df.join(
        lookup_df, (col(key) == col("_version_of")) & in_effect(day), "left"
    )
    return joined_df.drop("_version_of", "effective_start_date", "effective_end_date")


def with_version_list(
    df: DataFrame, versions_df: DataFrame, key: str, name: str, **wanted: str
) -> DataFrame:
    """Add all versions of `key` as array column `name`: the `lookup_version` join without the date filter."""
    attributes = struct(*(col(source).alias(alias) for alias, source in wanted.items()))
    version_list = collect_list(
        struct("effective_start_date", "effective_end_date", attributes.alias("wanted"))
    )
    return df.join(
        aggregate_for_skew_join(
            versions_df.filter(isnotnull(key)), [key], **{name: version_list}
        ),
        key,
        "left",
    )


def select_version_as_of(df: DataFrame, name: str, day: str) -> DataFrame:
    """Replace array column `name` with the attributes of the version effective on `day`, or nulls if none is."""

    def is_effective(version: Column) -> Column:
        return col(day).between(
            version["effective_start_date"],
            coalesce(version["effective_end_date"], day),
        )

    as_of_df = df.withColumn(name, explode_outer(F.filter(name, is_effective)))
    return as_of_df.select("*", f"{name}.wanted.*").drop(name)
