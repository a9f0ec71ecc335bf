"""Test data builders. All people, firms, contact details and tax IDs are fictitious."""

import csv
import io
import os
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    FEEDS,
    LINEAGE_COLUMNS,
    PRICES,
    SECURITIES,
    TIMESTAMP,
    TRADES,
    to_ddl,
)
from tallyhouse.sources.history import JOB_EVENT_COLUMNS, LANDING_RECORD_COLUMNS

DEFAULT_TIMESTAMP = datetime(2024, 3, 4, 9, 30)

VALID_RECORDS = {
    CUSTOMERS: (
        "C1",
        "INDIVIDUAL",
        "Ana",
        "Test",
        None,
        "ana@example.com",
        "2025550143",
        "900-00-0001",
        "LOW",
        "VERIFIED",
    ),
    ACCOUNTS: (
        "A1",
        "C1",
        "N1",
        "INVESTMENT",
        "ACTIVE",
        "USD",
        date(2020, 1, 1),
        None,
        "ADV1",
    ),
    SECURITIES: (
        "S1",
        "AAA",
        "Test Share",
        "XS000000001",
        "STOCK",
        "EQUITY",
        "XTST",
        "USD",
        1,
        None,
        None,
    ),
    TRADES: (
        "T1",
        "A1",
        "S1",
        DEFAULT_TIMESTAMP,
        date(2024, 12, 31),
        "BUY",
        10,
        5,
        0,
        0,
        0,
        "USD",
        "COMPLETED",
    ),
    CASH: ("M1", "A1", DEFAULT_TIMESTAMP, "DEPOSIT", 100, "USD", "R1", "SUCCESS", 0),
    PRICES: ("P1", "S1", DEFAULT_TIMESTAMP.date(), 6, 7, 5, 6, 6, "USD", 1),
}


def record(feed, **overrides):
    """Build a record from valid defaults, applying the given field overrides."""
    return (
        dict(
            zip(
                feed.fields,
                (*VALID_RECORDS[feed], DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
                strict=True,
            )
        )
        | overrides
    )


def make_arrow_table(columns, rows):
    arrow_types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "double": pa.float64(),
        "date": pa.date32(),
    }
    arrays = {}
    for name, dtype in columns.items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            arrays[name] = pa.array(
                decimals, pa.decimal128(*map(int, dtype[8:-1].split(",")))
            )
        else:
            arrays[name] = pa.array(
                values, pa.timestamp("us") if dtype == TIMESTAMP else arrow_types[dtype]
            )
    return pa.table(arrays)


def make_dataframe(spark, columns, rows):
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def _build_feed_rows(feed, records):
    lineage = {"source_file_name": "file.csv", "load_timestamp": DEFAULT_TIMESTAMP}
    rows = [
        lineage | {"file_row_number": row_number} | row
        for row_number, row in enumerate(records, start=1)
    ]
    return {**feed.fields, **LINEAGE_COLUMNS, "load_timestamp": TIMESTAMP}, rows


def history(spark, feed, *records):
    """Build a feed history DataFrame from the records, numbered in input order."""
    df = make_dataframe(spark, *_build_feed_rows(feed, records))
    return df.withColumn("load_date", df.load_timestamp.cast("date"))


def write_data(data_dir, records_by_feed=None, landing_records=(), job_events=()):
    """Write the input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    tables = {
        feed.history: _build_feed_rows(feed, (records_by_feed or {}).get(feed, ()))
        for feed in FEEDS
    }
    tables["landing_records"] = (LANDING_RECORD_COLUMNS, landing_records)
    tables["job_events"] = (JOB_EVENT_COLUMNS, job_events)
    for name, (columns, rows) in tables.items():
        pq.write_table(
            make_arrow_table(columns, rows), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def format_csv_line(values):
    date_formats = {datetime: "%m/%d/%Y %H:%M", date: "%m/%d/%Y"}
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        (
            value.strftime(date_formats[type(value)])
            if type(value) in date_formats
            else value
        )
        for value in values
    )
    return buffer.getvalue().removesuffix("\r\n")


def write_landing_file(landing_dir, feed, file_name, landing_date, *records):
    """Write a CSV landing file with its modification time set to 22:00 UTC on `landing_date`."""
    path = Path(landing_dir, feed.folder, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        format_csv_line(feed.fields),
        *(format_csv_line(row[field] for field in feed.fields) for row in records),
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    mtime = datetime(
        landing_date.year, landing_date.month, landing_date.day, 22, tzinfo=UTC
    ).timestamp()
    os.utime(path, (mtime, mtime))


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as scalars for a single column. Nulls sort first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows
