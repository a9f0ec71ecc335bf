"""Readers for the data folder, which stores the data the brokerage has received as Parquet tables.

Six `<feed>_feed` tables hold every typed row ever loaded, `landing_records` is an archive of the CSV files
in the landing area, and `job_events` is the load jobs' event log.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import LINEAGE_COLUMNS, TIMESTAMP, Columns, Feed, to_ddl
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.sources.files import read_parquet

LANDING_RECORD_COLUMNS = {
    "relative_path": "string",
    "record_no": "bigint",
    "last_modified": TIMESTAMP,
    "record_text": "string",
}

JOB_EVENT_COLUMNS = {
    "job_id": "string",
    "job_name": "string",
    "layer_name": "string",
    "source_object": "string",
    "target_object": "string",
    "event_time": TIMESTAMP,
    "job_status": "string",
    "rows_processed": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "rows_failed": "bigint",
    "error_message": "string",
    "load_batch_id": "string",
}


def _read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Columns
) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table}.parquet", to_ddl(columns))


def read_history(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's full, uncleaned history with its lineage columns and a derived `load_date`."""
    df = _read_table(
        spark,
        data_dir,
        feed.history,
        {**feed.fields, **LINEAGE_COLUMNS, "load_timestamp": TIMESTAMP},
    )
    return df.withColumn("load_date", to_calendar_date("load_timestamp"))


def read_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "landing_records", LANDING_RECORD_COLUMNS)


def read_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "job_events", JOB_EVENT_COLUMNS)
