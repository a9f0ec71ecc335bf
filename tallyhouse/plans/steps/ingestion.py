"""Landing-to-bronze ingestion steps."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRICES,
    SECURITIES,
    TRADES,
    Feed,
)
from tallyhouse.functions.hashing import version_fingerprint
from tallyhouse.functions.parsing import normalize_null_tokens
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.merge import merge_upsert
from tallyhouse.plans.inputs import open_warehouse
from tallyhouse.plans.loads.landing import get_loaded_files, restore_landing_dir
from tallyhouse.session import materialise
from tallyhouse.sources.archive import add_file_row_numbers, filter_feed_records
from tallyhouse.sources.csv_files import read_landing_csv
from tallyhouse.sources.csv_records import parse_typed, split_fields
from tallyhouse.sources.history import (
    read_history,
    read_job_events,
    read_landing_records,
)
from tallyhouse.sources.landing import (
    get_delivered_files,
    list_landing_files,
    find_new_files,
)
from tallyhouse.sources.tables import create_empty_dataframe
from tallyhouse.streaming.loads import ingest_on_arrival
from tallyhouse.streaming.replays import replay_files
from tallyhouse.warehouse.audit import aggregate_job_events, compute_load_watermark
from tallyhouse.warehouse.bronze import bronze_table, read_records_with_lineage
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.refresh import ingest

_FILE_METADATA_COLUMNS = ("relative_path", "source_file_name", "feed", "landing_time")


def _parse_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = add_file_row_numbers(
        filter_feed_records(read_landing_records(spark, data_dir), feed)
    )
    return parse_typed(split_fields(records, feed), feed)


def _read_change_feed(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return (
        bronze_table(warehouse, feed)
        .changes()
        .select(feed.key, "load_date", "change_type", *LINEAGE_COLUMNS)
    )


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the landing directory with their feed and landing time."""
    landing_dir, _ = restore_landing_dir(read_landing_records(spark, data_dir))
    return get_delivered_files(list_landing_files(spark, landing_dir)).select(
        *_FILE_METADATA_COLUMNS
    )


def files_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files the next load would ingest: the first delivery of each file name not yet in any history."""
    files = get_delivered_files(read_landing_records(spark, data_dir))
    return find_new_files(files, get_loaded_files(spark, data_dir)).select(
        *_FILE_METADATA_COLUMNS
    )


def source_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each source directory or table was last read by a successful job."""
    jobs = aggregate_job_events(
        read_job_events(spark, data_dir), ["job_status", "source_object"]
    )
    return compute_load_watermark(jobs, by="source_object")


def customer_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer CSV fields as strings, before type casting."""
    landing_dir, _ = restore_landing_dir(
        filter_feed_records(read_landing_records(spark, data_dir), CUSTOMERS)
    )
    files = get_delivered_files(list_landing_files(spark, landing_dir)).select(
        "relative_path", "pieces"
    )
    string_columns = (
        normalize_null_tokens(name).alias(name) for name in CUSTOMERS.fields
    )
    return read_landing_csv(files, CUSTOMERS).select(
        *string_columns, "relative_path", "file_row_number"
    )


def typed_security_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security record's numeric and date fields, and the field that failed to parse, if any."""
    typed_columns = [
        name for name, data_type in SECURITIES.fields.items() if data_type != "string"
    ]
    return _parse_archive(spark, data_dir, SECURITIES).select(
        "relative_path", "file_row_number", *typed_columns, "error_field"
    )


def cash_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage an audited job adds to each cash record: file, row, hash, batch, job and load time."""
    landing_dir, _ = restore_landing_dir(
        filter_feed_records(read_landing_records(spark, data_dir), CASH)
    )
    files = get_delivered_files(list_landing_files(spark, landing_dir)).select(
        "relative_path", "source_file_name", "pieces"
    )
    run = Run()
    with open_warehouse(spark, None).log.job(
        f"{CASH.folder}/", f"bronze.{CASH.name}", run.id, action="trace"
    ) as job:
        audit_columns = (
            "record_hash",
            "load_batch_id",
            "audit_job_id",
            "load_timestamp",
        )
        return materialise(
            read_records_with_lineage(files, CASH, run, job).select(
                CASH.key, "relative_path", *LINEAGE_COLUMNS, *audit_columns
            )
        )


def daily_newest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each daily price batch to the latest row per key, giving the input to the upsert."""
    batches = dedup_latest(
        read_history(spark, data_dir, PRICES), [PRICES.key, "load_date"]
    )
    return batches.select(PRICES.key, "load_date", *LINEAGE_COLUMNS)


def trade_merge_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert action for each trade and load date: insert, update, or null if the row is ignored."""
    batches = dedup_latest(
        read_history(spark, data_dir, TRADES), [TRADES.key, "load_date"]
    )
    merged_df = merge_upsert(
        create_empty_dataframe(spark, TRADES.fields),
        batches,
        TRADES.key,
        version_fingerprint(),
    )
    return merged_df.select(TRADES.key, "load_date", "change_type")


def account_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the account files and return the bronze change feed consumed by silver."""
    warehouse = open_warehouse(spark, None)
    landing_dir, last_landing_date = restore_landing_dir(
        filter_feed_records(read_landing_records(spark, data_dir), ACCOUNTS)
    )
    ingest(
        warehouse, list_landing_files(spark, landing_dir), last_landing_date, [ACCOUNTS]
    )
    return _read_change_feed(warehouse, ACCOUNTS)


def streamed_price_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price files on arrival and return the bronze change feed consumed by silver."""
    warehouse = replay_files(
        filter_feed_records(read_landing_records(spark, data_dir), PRICES),
        ingest_on_arrival,
    )
    return _read_change_feed(warehouse, PRICES)
