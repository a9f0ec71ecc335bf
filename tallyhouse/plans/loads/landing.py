"""Load CSV files from the landing area into the bronze layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    sort_array,
    substring_index,
    when,
)

from tallyhouse.feeds import (
    ACCOUNTS,
    AMOUNT,
    CASH,
    CUSTOMERS,
    FEEDS,
    LINEAGE_COLUMNS,
    PRICE,
    PRICES,
    SECURITIES,
    TIMESTAMP,
    TRADES,
    Feed,
)
from tallyhouse.functions import alias_columns
from tallyhouse.functions.checks import check_required
from tallyhouse.functions.dates import to_calendar_date, timestamp
from tallyhouse.functions.hashing import version_fingerprint
from tallyhouse.operators import union_all
from tallyhouse.plans.inputs import open_warehouse
from tallyhouse.session import create_local_dataframe, new_scratch_path, materialise
from tallyhouse.sources.archive import (
    add_subset_row_numbers,
    filter_feed_records,
    restore_landing_files,
)
from tallyhouse.sources.csv_records import parse_errors
from tallyhouse.sources.history import (
    read_history,
    read_job_events,
    read_landing_records,
)
from tallyhouse.sources.landing import (
    FILE_KEY,
    get_delivered_files,
    feed_from_path,
    deduplicate_deliveries,
    list_landing_files,
    find_new_files,
)
from tallyhouse.warehouse.audit import (
    INITIAL_WATERMARK,
    aggregate_job_events,
    compute_load_watermark,
)
from tallyhouse.warehouse.bronze import (
    bronze_table,
    claimed_files_table,
    load_files,
    seed_bronze,
)
from tallyhouse.warehouse.core import Run
from tallyhouse.warehouse.refresh import ingest

_PARSE_ERROR_COLUMNS = {
    "relative_path": "string",
    "file_row_number": "bigint",
    "feed": "string",
    "error_field": "string",
    "error_value": "string",
    "bad_fields": "int",
    "record_text": "string",
}

# An additional feed defined entirely by configuration, with no feed-specific code in the library.
TRADE_TICKETS = Feed(
    name="trade_tickets",
    folder="TradesArchive",
    history="ticket_feed",
    fields={
        "ticket_id": "string",
        "book_id": "string",
        "instrument_id": "string",
        "executed_at": TIMESTAMP,
        "settles_on": "date",
        "side": "string",
        "units": AMOUNT,
        "unit_price": PRICE,
    },
    business_key="ticket_id",
    hashed=("ticket_id", "units", "unit_price"),
)


def restore_landing_dir(records: DataFrame) -> tuple[str, date]:
    """Restore archived records to a new landing directory and return its path and latest landing date."""
    landing_dir = new_scratch_path(records.sparkSession, "landing")
    return landing_dir, max(
        restore_landing_files(records, landing_dir), default=date.today()
    )


def run_bronze_load(
    spark: SparkSession, data_dir: str, feed: Feed, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a feed's CSV files, one batch per landing day, and return its bronze table.

    Files are first restored from the archive to a landing directory, then deduplicated by base name.
    Unparsable records are skipped. An existing row is updated when the hash of its id and timestamps changes.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    landing_dir, last_day = restore_landing_dir(
        filter_feed_records(read_landing_records(spark, data_dir), feed)
    )
    ingest(warehouse, list_landing_files(spark, landing_dir), last_day, [feed])
    return (
        bronze_table(warehouse, feed)
        .read()
        .select(*feed.fields, *LINEAGE_COLUMNS, "record_hash", "load_date")
    )


def bronze_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Customers/ into bronze and return the current typed row per customer id, with lineage."""
    return run_bronze_load(spark, data_dir, CUSTOMERS)


def bronze_load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Accounts/ into bronze and return the current typed row per account id, with lineage."""
    return run_bronze_load(spark, data_dir, ACCOUNTS)


def bronze_load_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Securities/ and return the current row per security id. Unparsable maturity dates become null."""
    return run_bronze_load(spark, data_dir, SECURITIES)


def bronze_load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Trades/ into bronze and return the current typed row per trade id, with lineage."""
    return run_bronze_load(spark, data_dir, TRADES)


def bronze_load_cash_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CashTransactions/ into bronze and return the current typed row per transaction id, with lineage."""
    return run_bronze_load(spark, data_dir, CASH)


def bronze_load_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load MarketPrices/ and return the current row per price id. ISO-format price dates are also accepted."""
    return run_bronze_load(spark, data_dir, PRICES)


def onboard_new_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = TRADE_TICKETS,
) -> DataFrame:
    """Load a configuration-only feed from the shared landing directory and return its bronze table."""
    warehouse = open_warehouse(spark, warehouse_dir)
    landing_dir, last_day = restore_landing_dir(read_landing_records(spark, data_dir))
    ingest(warehouse, list_landing_files(spark, landing_dir), last_day, [feed])
    return (
        bronze_table(warehouse, feed)
        .read()
        .select(*feed.fields, *LINEAGE_COLUMNS, "record_hash", "load_date")
    )


def audited_bronze_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all feeds into bronze, one run per landing day, and return the audit log for jobs with input files.

    Each entry has the inserted, updated and failed row counts, and lists the first field to fail in each file.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    landing_dir = new_scratch_path(spark, "landing")
    days = restore_landing_files(read_landing_records(spark, data_dir), landing_dir)
    listing = list_landing_files(spark, landing_dir)
    for day in days:
        ingest(warehouse, listing, day)

    claims_table = claimed_files_table(warehouse)
    claims = {
        commit.run_id: claims_table.summary(commit.run_id)
        for commit in claims_table.commits()
    }
    batches = [
        (
            feed.history,
            date.fromisoformat(claim["run_date"]),
            run_id,
            f"bronze.{feed.name}",
        )
        for run_id, claim in claims.items()
        for feed in FEEDS
        if feed.history in claim["feeds"]
    ]
    return (
        create_local_dataframe(
            spark,
            batches,
            "feed string, load_date date, load_batch_id string, target_object string",
        )
        .join(warehouse.log.read(), ["load_batch_id", "target_object"])
        .select(
            *(
                "feed",
                "load_date",
                "job_id",
                "load_batch_id",
                "job_status",
                "start_time",
                "end_time",
            ),
            *(
                "rows_processed",
                "rows_inserted",
                "rows_updated",
                "rows_failed",
                "error_message",
            ),
        )
    )


def get_loaded_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the distinct source file base names in each feed's history."""
    return union_all(
        read_history(spark, data_dir, feed).select(
            lit(feed.history).alias("feed"), "source_file_name"
        )
        for feed in feeds
    ).distinct()


def new_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file as NO_FEED, LOADED, REPEAT, BEHIND_WATERMARK or NEW.

    BEHIND_WATERMARK files have never been loaded, but a purely timestamp-based incremental load would miss them.
    """
    files = get_delivered_files(read_landing_records(spark, data_dir))
    first_deliveries = deduplicate_deliveries(files).select(
        "relative_path", lit(True).alias("is_first")
    )
    loaded_files = get_loaded_files(spark, data_dir).withColumn("is_loaded", lit(True))
    jobs = aggregate_job_events(
        read_job_events(spark, data_dir), ["job_status", "source_object"]
    )
    file_status = (
        when(isnull("feed"), "NO_FEED")
        .when(col("is_loaded"), "LOADED")
        .when(isnull("is_first"), "REPEAT")
        .when(col("landing_time") <= col("watermark"), "BEHIND_WATERMARK")
        .otherwise("NEW")
    )
    return (
        files.join(first_deliveries, "relative_path", "left")
        .join(loaded_files, list(FILE_KEY), "left")
        .withColumn(
            "source_object", concat(substring_index("relative_path", "/", 1), lit("/"))
        )
        .join(compute_load_watermark(jobs, by="source_object"), "source_object", "left")
        .withColumn(
            "watermark",
            when(
                isnotnull("feed"), coalesce("watermark", timestamp(INITIAL_WATERMARK))
            ),
        )
        .select(
            "relative_path",
            "source_file_name",
            "feed",
            "landing_time",
            "watermark",
            file_status.alias("verdict"),
        )
    )


def _get_unparsable_records(records: DataFrame) -> DataFrame:
    """Return the archived records that fail to parse, including header rows."""
    return parse_errors(
        records.select(
            "relative_path", "record_no", "record_text", feed_from_path().alias("feed")
        )
    )


def count_parse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `good` and `failed` records per file with data rows, and report the first field that fails to parse."""
    records = read_landing_records(spark, data_dir).filter(feed_from_path().isNotNull())
    record_counts = materialise(
        records.filter(check_required("record_text"))
        .groupBy("relative_path")
        .agg(*alias_columns(header=F.min("record_no"), records=count("*") - 1))
    )
    failures = (
        _get_unparsable_records(records)
        .join(record_counts, "relative_path")
        .filter(col("record_no") > col("header"))
        .groupBy("relative_path")
        .agg(
            *alias_columns(
                failed=count("*"), first_error=min_by("error_field", "record_no")
            )
        )
    )
    return (
        record_counts.filter(col("records") > 0)
        .join(failures, "relative_path", "left")
        .fillna({"failed": 0})
        .select(
            "relative_path",
            (col("records") - col("failed")).alias("good"),
            "failed",
            "first_error",
        )
    )


def landing_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise deduplicated files, loaded and failed rows, and first errors per feed and landing day."""
    return (
        deduplicate_deliveries(
            get_delivered_files(read_landing_records(spark, data_dir))
        )
        .join(count_parse_results(spark, data_dir), "relative_path", "left")
        .groupBy("feed", to_calendar_date("landing_time").alias("landing_day"))
        .agg(
            *alias_columns(
                files=count("*"),
                rows_loaded=coalesce(F.sum("good"), lit(0)),
                rows_failed=coalesce(F.sum("failed"), lit(0)),
                first_errors=nullif(
                    array_join(sort_array(collect_set("first_error")), "; "), lit("")
                ),
            )
        )
    )


def landing_parse_errors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine unparsable records with their raw text and failing field, for the data provider to review."""
    table = open_warehouse(spark, warehouse_dir).table(
        "reports.parse_errors", _PARSE_ERROR_COLUMNS, partition_by=["feed"]
    )
    records = read_landing_records(spark, data_dir)
    failed_records = _get_unparsable_records(
        records.filter(check_required("record_text"))
    )
    table.replace(add_subset_row_numbers(failed_records, records), Run().id)
    return table.read()


def bronze_upsert_delta(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the bronze trades table from history, then upsert the files not yet in that history as one batch.

    Returns the inserted and updated trades. The history has no raw file text, so versions are compared by their
    parsed timestamps. Rows without an id are dropped to keep the upsert idempotent.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    run = Run()
    seed_bronze(warehouse, TRADES, read_history(spark, data_dir, TRADES), Run())
    table = bronze_table(warehouse, TRADES)
    previous_trades = table.read().select(
        TRADES.key,
        *alias_columns(
            old_trade_status=col("trade_status"), old_updated_at=col("updated_at")
        ),
    )

    landing_dir, last_day = restore_landing_dir(
        filter_feed_records(read_landing_records(spark, data_dir), TRADES)
    )
    files = get_delivered_files(list_landing_files(spark, landing_dir))
    new_files = find_new_files(
        files, get_loaded_files(spark, data_dir, [TRADES])
    ).withColumn("load_date", lit(last_day))
    load_files(
        warehouse,
        TRADES,
        materialise(new_files),
        run,
        fingerprint=version_fingerprint(),
        require_id=True,
    )

    output_cols = (
        TRADES.key,
        "change_type",
        "trade_status",
        "quantity",
        "trade_price",
        "updated_at",
        *LINEAGE_COLUMNS,
    )
    changes = table.changes(run.id).select(*output_cols)
    return changes.join(
        previous_trades.join(changes, TRADES.key, "left_semi"), TRADES.key, "left"
    )
