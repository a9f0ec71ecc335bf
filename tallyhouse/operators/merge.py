"""Change detection for merging a series of batches into a target table.

`batches` may span many load dates (`load_date`), each already deduplicated to one row per key. A key's target
row and batch rows are ordered in a single window with one row per day. Backfilling a year therefore costs
one shuffle, the same as loading a single day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    equal_null,
    expr,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.operators.dedup import (
    KEY_HASH,
    build_key_window,
    lineage_desc_order,
    version_desc_order,
)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

IS_STORED = "_stored"


def build_merge_timeline(
    target: DataFrame, batches: DataFrame, key: str
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of target and batch rows, flagged by `IS_STORED`, and a window that orders them per key."""
    combined = batches.withColumn(IS_STORED, lit(False)).unionByName(
        target.withColumn(IS_STORED, lit(True)), allowMissingColumns=True
    )
    hashed, window = build_key_window(combined, [key])
    intraday_order = (
        version_desc_order()
        if "updated_at" in combined.columns
        else lineage_desc_order()
    )
    return hashed, window.orderBy(desc(IS_STORED), "load_date", *intraday_order)


def next_non_null(column: str, window: WindowSpec) -> Column:
    """Return the first non-null value of `column` after the current row."""
    return expr(f"lead({column}) ignore nulls").over(window)


def merge_upsert(
    target: DataFrame, batches: DataFrame, key: str, fingerprint: Column
) -> DataFrame:
    """Label each batch row with its `change_type`: INSERT, UPDATE, or null for a no-op.

    New and null keys are inserted. An existing row is updated only when both fingerprints are non-null and
    differ, even if the incoming version is older; `replaced_fingerprint` then holds the previous value. A row
    stored with a null fingerprint is therefore never updated. `superseded` flags rows overwritten by a later batch.
    """
    timeline, window = build_merge_timeline(
        target.select(key, fingerprint.alias("_fingerprint")),
        batches.withColumn("_fingerprint", fingerprint),
        key,
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_updatable = first("_fingerprint").over(preceding_window).isNotNull()
    compared = timeline.withColumns(
        {
            "_is_new": isnull(key) | (row_number().over(window) == 1),
            "_held": when(
                is_updatable,
                last("_fingerprint", ignorenulls=True).over(preceding_window),
            ),
        }
    )
    is_update = ~col("_is_new") & (col("_held") != col("_fingerprint"))
    return (
        compared.filter(~col(IS_STORED))
        .withColumn("change_type", when(col("_is_new"), INSERT).when(is_update, UPDATE))
        .withColumns(
            {
                "replaced_fingerprint": when(is_update, col("_held")),
                "superseded": isnotnull(key)
                & next_non_null("change_type", window).isNotNull(),
            }
        )
        .drop(IS_STORED, KEY_HASH, "_fingerprint", "_is_new", "_held")
    )


def mark_new(
    target: DataFrame,
    batches: DataFrame,
    key: str,
    count_as: str | None = None,
    among: Column | None = None,
) -> DataFrame:
    """Add an `is_new` flag for an insert-only table: true for a key's first occurrence and for every null key.

    Column `count_as` holds the number of batch rows each new row represents, so duplicates can be dropped
    without a separate count. Batch rows that fail the `among` predicate are not new and do not count as an
    occurrence of their key.
    """
    timeline, window = build_merge_timeline(target.select(key), batches, key)
    new_columns = {"is_new": isnull(key) | (row_number().over(window) == 1)}
    if among is not None:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_columns["is_new"] = among & (
            isnull(key)
            | (count_if(col(IS_STORED) | among).over(cumulative_window) == 1)
        )
    if count_as:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_columns[count_as] = when(isnull(key), 1).otherwise(
            count_if(~col(IS_STORED)).over(unbounded_window)
        )
    flagged = timeline.withColumns(new_columns)
    return flagged.filter(~col(IS_STORED)).drop(IS_STORED, KEY_HASH)


def insert_new_only(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose keys are not in the target. Null keys never match."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Find the inserts, updates and deletes between two table snapshots, each of which must be unique on `key`.

    Returns the key, `change_type`, each side's compared columns as structs `old` and `new`, and a
    `changed_fields` array for updates. Column comparisons are null-safe.
    """
    old = before.select(key, struct(*compare_columns).alias("old"))
    new = after.select(key, struct(*compare_columns).alias("new"))
    change_type = (
        when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    )
    changed_fields = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in compare_columns
    ]
    return (
        old.join(new, key, "full")
        .filter(~equal_null("old", "new"))
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_fields",
            when(col("change_type") == UPDATE, array_compact(array(*changed_fields))),
        )
    )
