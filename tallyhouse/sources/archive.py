"""The landing area archive, which stores one row per CSV record.

It can be parsed in place for reports, or restored to files so that a warehouse can be rebuilt from it.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    concat,
    length,
    lit,
    substring,
    when,
)

from tallyhouse.feeds import Feed
from tallyhouse.functions import alias_columns
from tallyhouse.functions.checks import check_required
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.bitsets import count_set_bits_from, build_bitset, word_index
from tallyhouse.operators.ordered import OrderedGroups, RunningAggregate
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import RESTORED_SUFFIX, encode_restored_path
from tallyhouse.sources.tables import materialise_with_metrics

# File systems limit names to about 255 characters, so longer labels are split across nested folders.
_MAX_NAME_LENGTH = 200


def filter_feed_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the archived records under the feed's folder."""
    return records.filter(col("relative_path").startswith(f"{feed.folder}/"))


def add_file_row_numbers(
    records: DataFrame, extra_columns: Sequence[str] = ("record_text",)
) -> DataFrame:
    """Drop blank records and each file's header, and add a 1-based `file_row_number`."""
    non_blank = records.filter(check_required("record_text")).select(
        "relative_path", "record_no", *extra_columns
    )
    numbered = OrderedGroups.of(
        non_blank, ["relative_path"], ["record_no"]
    ).with_running(_place=RunningAggregate(F.sum, lit(1)))
    return (
        numbered.rows.filter(col("_place") > 1)
        .withColumn("file_row_number", col("_place") - 1)
        .drop("_place")
    )


def add_subset_row_numbers(subset: DataFrame, records: DataFrame) -> DataFrame:
    """Add `file_row_number`, relative to all `records`, to a `subset` that must contain no blank records.

    Headers are dropped. The other records are only counted in a bitset, which avoids sorting or joining them.
    """
    bitset = build_bitset(
        records.filter(check_required("record_text")),
        "record_no",
        per=["relative_path"],
    )
    running_counts = OrderedGroups.of(bitset, ["relative_path"], ["word"]).with_running(
        _through=RunningAggregate(F.sum, bit_count("bits"))
    )
    # Force a sort-merge join: the bitset compresses so well that Spark would broadcast it at any size.
    return (
        subset.withColumn("word", word_index("record_no"))
        .join(running_counts.rows.hint("shuffle_merge"), ["relative_path", "word"])
        .select(
            *subset.columns,
            (col("_through") - count_set_bits_from("record_no")).alias(
                "file_row_number"
            ),
        )
        .filter(col("file_row_number") > 0)
    )


def restore_landing_files(records: DataFrame, root: str) -> list[date]:
    """Atomically restore archived records as CSV files under `root` and return their landing dates.

    Records are partitioned evenly across executors, so a large file is written as several part files.
    """
    landing_time = F.max("last_modified")
    labels = records.groupBy("relative_path").agg(
        *alias_columns(
            label=encode_restored_path(landing_time), day=to_calendar_date(landing_time)
        )
    )
    files, metrics = materialise_with_metrics(
        labels, days=collect_set("day"), longest=F.max(length("label"))
    )
    landing = Folder(records.sparkSession, root)
    landing.make()
    if not metrics["row_count"]:
        return []

    partition_columns = {
        f"name{level}": concat(
            lit("x"), substring("label", start + 1, _MAX_NAME_LENGTH)
        )
        for level, start in enumerate(range(0, metrics["longest"], _MAX_NAME_LENGTH))
    }
    # A trailing carriage return would be read as part of the line ending, so append another to preserve it.
    text = col("record_text")
    line = when(text.endswith("\r"), concat(text, lit("\r"))).otherwise(text)
    partitioned = records.join(files, "relative_path").repartitionByRange(
        "relative_path", "record_no"
    )
    lines = (
        partitioned.withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, "record_no")
        .select(*partition_columns, line.alias("line"))
    )
    with landing.staging() as staging_path:
        lines.write.option("maxRecordsPerFile", 0).partitionBy(*partition_columns).text(
            staging_path, compression="none"
        )
        landing.move_in(staging_path, f"{uuid.uuid4().hex}{RESTORED_SUFFIX}")
    return sorted(metrics["days"])
