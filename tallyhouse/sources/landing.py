"""List files in the landing area, map them to feeds, and detect new deliveries.

The top-level folder of a path identifies the feed. Two naming conventions handle special cases. A very large
file may be delivered as a `NAME.parts` folder of numbered part files. Names are treated as percent-encoded,
since Spark ignores those that start with `_` or `.`.

Files restored from the archive arrive in a single `NAME.restored` folder. Each is a subfolder of part files whose
name encodes its landing time and path, so executors can write them all and a single rename publishes them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    try_url_decode,
    unhex,
    when,
)

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import epoch_micros, to_utc_timestamp_ntz
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.merge import insert_new_only
from tallyhouse.sources.files import Folder, escape_glob

PIECES_SUFFIX = ".parts"
RESTORED_SUFFIX = ".restored"
FILE_KEY = ("feed", "source_file_name")

# Metadata that readers need for each physical part of a delivered file.
PIECES_TYPE = "array<struct<path:string,uri:string,bytes:bigint>>"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per physical file under `root`, with `relative_path`, `last_modified` (UTC) and `piece`."""
    return _load_listing(spark.read, Folder(spark, root).path)


def watch_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the same listing as `list_landing_files`, emitting each file once."""
    return _load_listing(
        spark.readStream.option("maxFileAge", "36500d"), Folder(spark, root).path
    )


def _load_listing(reader, root: str) -> DataFrame:
    """Load file metadata. No file is opened, because the content column is never selected."""
    file_reader = (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    subpath = substr("path", lit(len(root) + 2))
    encoded_path = regexp_replace(subpath, rf"{re.escape(PIECES_SUFFIX)}/[^/]+\z", "")
    decoded_path = try_url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    partition_path = regexp_extract(
        subpath,
        rf"\A[^/]+{re.escape(RESTORED_SUFFIX)}((?:/name\d+=x[^/]*)+)/[^/]+\z",
        1,
    )
    label_parts = split(
        nullif(regexp_replace(partition_path, r"/name\d+=x", ""), lit("")), "_"
    )
    return file_reader.load(escape_glob(root)).select(
        *alias_columns(
            relative_path=coalesce(
                unhex(label_parts[1]).cast("string"), decoded_path, encoded_path
            ),
            last_modified=to_utc_timestamp_ntz(
                coalesce(
                    timestamp_micros(label_parts[0].cast("bigint")), "modificationTime"
                )
            ),
            piece=struct(
                "path",
                col("_metadata.file_path").alias("uri"),
                col("length").alias("bytes"),
            ),
        )
    )


def encode_restored_path(landing_time: Column) -> Column:
    """Build a restored file's subfolder label from its landing time and hex-encoded `relative_path`."""
    return concat_ws("_", epoch_micros(landing_time), F.hex("relative_path"))


def feed_from_path(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Map `relative_path` to its feed's history table name, or to null for an unrecognised folder."""
    return coalesce(
        *(
            when(col("relative_path").startswith(f"{feed.folder}/"), feed.history)
            for feed in feeds
        )
    )


def get_delivered_files(listing: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Aggregate a listing or archive to one row per `relative_path`, with `feed`, base name and `landing_time`."""
    part_aggregates = (
        [collect_set("piece").alias("pieces")] if "piece" in listing.columns else []
    )
    return (
        listing.groupBy("relative_path")
        .agg(F.max("last_modified").alias("landing_time"), *part_aggregates)
        .withColumns(
            {
                "feed": feed_from_path(feeds),
                "source_file_name": substring_index("relative_path", "/", -1),
            }
        )
    )


def deduplicate_deliveries(files: DataFrame) -> DataFrame:
    """Keep the earliest delivery for each feed and base name, breaking ties by the smallest path."""
    return first_per_key(
        files.filter(isnotnull("feed")), FILE_KEY, ["landing_time", "relative_path"]
    )


def find_new_files(
    files: DataFrame, loaded_files: DataFrame, watermark: Column | None = None
) -> DataFrame:
    """Return deduplicated deliveries not in `loaded_files`, optionally only those that landed after a watermark.

    The warehouse passes no watermark, since a file that lands during a load would fall behind it and be missed.
    """
    new_files = insert_new_only(loaded_files, deduplicate_deliveries(files), FILE_KEY)
    return (
        new_files
        if watermark is None
        else new_files.filter(col("landing_time") > watermark)
    )
