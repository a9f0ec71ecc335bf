"""Bronze layer: the current row per business key, typed but otherwise raw, with lineage columns."""

import json
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    date_add,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
)

from tallyhouse.feeds import FEEDS, LINEAGE_COLUMNS, TIMESTAMP, Feed, to_ddl
from tallyhouse.functions import ColumnOrName, to_column
from tallyhouse.functions.cleaning import UNKNOWN
from tallyhouse.functions.dates import to_calendar_date, timestamp
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.merge import INSERT, UPDATE, merge_upsert
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.csv_files import read_landing_csv
from tallyhouse.sources.csv_records import parse_typed
from tallyhouse.sources.files import Folder, read_parquet
from tallyhouse.sources.landing import PIECES_TYPE, get_delivered_files, find_new_files
from tallyhouse.sources.tables import (
    APPEND,
    Table,
    conform_to_schema,
    write_with_metrics,
)
from tallyhouse.warehouse.audit import Job
from tallyhouse.warehouse.core import Run, Warehouse

_LOAD_COLUMNS = {
    "load_batch_id": "string",
    "audit_job_id": "string",
    "load_timestamp": TIMESTAMP,
    "load_date": "date",
}


def bronze_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the feed's bronze table.

    Each run's commit contains exactly the rows it inserted or updated, which form the next silver batch.
    """
    change_columns = {"change_type": "string", "superseded": "boolean"}
    columns = {
        **feed.fields,
        **LINEAGE_COLUMNS,
        "record_hash": "string",
        **_LOAD_COLUMNS,
        **change_columns,
    }
    return warehouse.table(
        f"bronze.{feed.name}", columns, key=[feed.key], cluster_by=feed.key
    )


def unparsable_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that stores the source location and parse error of each skipped record."""
    columns = {
        **LINEAGE_COLUMNS,
        "error_field": "string",
        "error_value": "string",
        "bad_fields": "int",
        **_LOAD_COLUMNS,
    }
    return warehouse.table(f"unparsable.{feed.name}", columns)


def claimed_files_table(warehouse: Warehouse) -> Table:
    """Return the control table of files claimed by each run.

    It ensures that each file name is loaded only once and that a resumed run sees the same files.
    """
    columns = {
        "feed": "string",
        "source_file_name": "string",
        "relative_path": "string",
        "landing_time": TIMESTAMP,
        "load_date": "date",
        "pieces": PIECES_TYPE,
    }
    return warehouse.table("control.claimed_files", columns)


def list_feeds(warehouse: Warehouse) -> list[Feed]:
    """Return the built-in feeds and any custom feeds registered in this warehouse."""
    folder = _feed_settings_folder(warehouse)
    return [
        *FEEDS,
        *(
            Feed(**json.loads(folder.read_text(name)))
            for name in folder.names()
            if name.endswith(".json")
        ),
    ]


def register_feed(warehouse: Warehouse, feed: Feed) -> None:
    """Persist a new feed's settings in the warehouse so its tables are included in listings and maintenance."""
    if feed not in FEEDS and not _feed_settings_folder(warehouse).has(
        f"{feed.name}.json"
    ):
        _feed_settings_folder(warehouse).write_text(
            f"{feed.name}.json", json.dumps(asdict(feed))
        )


def get_last_claim_run(warehouse: Warehouse, feed: Feed) -> Run | None:
    """Return the latest run that claimed files for the feed, if any."""
    run_id = claimed_files_table(warehouse).summary().get(f"last run of {feed.history}")
    return Run(run_id) if run_id else None


def claim_files(
    warehouse: Warehouse,
    listing_df: DataFrame,
    run_date: date,
    run: Run,
    feeds: Sequence[Feed] = FEEDS,
) -> int:
    """Assign the feeds' new files that landed on or before `run_date` to `run` and return the file count.

    Each file gets the load date it would have had if a run had executed at the end of every day since the last
    one. A one-week backfill therefore gives the same result as seven daily runs. Load dates never decrease.
    """
    claims_table = claimed_files_table(warehouse)
    landing_date = load_date = to_calendar_date("landing_time")
    new_files_df = find_new_files(
        get_delivered_files(listing_df, feeds).filter(landing_date <= lit(run_date)),
        claims_table.read(),
    )
    if last_run_date := claims_table.summary().get("run_date"):
        run_date = max(run_date, date.fromisoformat(last_run_date))
        load_date = least(
            greatest(landing_date, date_add(lit(last_run_date), 1)), lit(run_date)
        )
    with claims_table.folder.staging() as staging_path:
        claims_df = conform_to_schema(
            new_files_df.withColumn("load_date", load_date), claims_table.columns
        )
        summary = write_with_metrics(
            claims_df, staging_path, (), feeds=collect_set("feed")
        )
        if summary["row_count"]:
            last_runs = {f"last run of {feed}": run.id for feed in summary["feeds"]}
            claims_table.publish(
                staging_path,
                run.id,
                APPEND,
                summary | last_runs | {"run_date": run_date},
            )
    return summary["row_count"]


def with_lineage(df: DataFrame, run: Run, job_id: str) -> DataFrame:
    """Add audit columns for the run id, job id and load timestamp."""
    return df.withColumns(
        {
            "load_batch_id": lit(run.id),
            "audit_job_id": lit(job_id),
            "load_timestamp": timestamp(run.started_at),
        }
    )


def read_records_with_lineage(
    files_df: DataFrame, feed: Feed, run: Run, job: Job
) -> DataFrame:
    """Read the files as typed records with source file, row number, hash, parse errors, run id and job id."""
    return with_lineage(
        parse_typed(read_landing_csv(files_df, feed), feed), run, job.job_id
    )


def load_bronze(warehouse: Warehouse, feed: Feed, run: Run) -> None:
    """Load the feed's files claimed by `run`. If there are none, the job succeeds as a no-op."""
    claims_table = claimed_files_table(warehouse)
    if feed.history in claims_table.summary(run.id).get("feeds", ()):
        load_files(
            warehouse,
            feed,
            claims_table.changes(run.id).filter(col("feed") == feed.history),
            run,
        )
    else:
        with _audit_job(warehouse, feed, run) as job:
            job.count()


def load_files(
    warehouse: Warehouse,
    feed: Feed,
    files_df: DataFrame,
    run: Run,
    fingerprint: ColumnOrName = "record_hash",
    require_id: bool = False,
) -> None:
    """Upsert files into bronze, one batch per `load_date`. Unparsable records are skipped, counted and recorded.

    Only existing rows matching the incoming keys are read, and only changed rows are written. Changes are
    detected by comparing `fingerprint`. Rows with a null key are always inserted, unless `require_id` is set.
    The audit log counts parsable records as processed and lists the field of each file's first parse error.
    """
    table = bronze_table(warehouse, feed)
    error_table = unparsable_table(warehouse, feed)
    if table.commit_of(run.id):
        return
    with _audit_job(
        warehouse, feed, run
    ) as job, table.folder.staging() as staging_path:
        records = read_records_with_lineage(
            files_df.select("source_file_name", "load_date", "pieces"), feed, run, job
        )
        # Stage as Parquet so the CSV is parsed only once: the merge reads the batch twice and needs its size.
        parsed_df = records.withColumn("failed", isnotnull("error_field"))
        parse_metrics = write_with_metrics(
            parsed_df, staging_path, ["failed"], failed=count_if("failed")
        )
        error_table.publish(
            f"{staging_path}/failed=true",
            run.id,
            APPEND,
            {"row_count": parse_metrics["failed"]},
        )

        def merge_records() -> dict:
            staged_df = read_parquet(
                warehouse.spark,
                staging_path,
                to_ddl({**table.columns, "failed": "boolean"}),
            )
            valid_df = (
                staged_df.dropna(subset=feed.key) if require_id else staged_df
            ).filter(~col("failed"))
            existing_df = table.read(matching=valid_df.select(feed.key))
            deduped_df = dedup_latest(valid_df, [feed.key, "load_date"])
            change_type = col("change_type")
            changes_df = merge_upsert(
                existing_df, deduped_df, feed.key, to_column(fingerprint)
            ).filter(change_type.isNotNull())
            change_counts = {
                "inserted": count_if(change_type == INSERT),
                "updated": count_if(change_type == UPDATE),
            }
            unknown_id_count = count_if(col(feed.key).cast("string") == UNKNOWN)
            return table.upsert(
                changes_df, run.id, **change_counts, unknown_ids=unknown_id_count
            )

        def summarise_errors() -> str | None:
            return (
                _summarise_first_errors(error_table.changes(run.id))
                if parse_metrics["failed"]
                else None
            )

        merge_metrics, job.error_message = run_in_parallel(
            warehouse.spark, lambda step: step(), [merge_records, summarise_errors]
        )
        job.count(
            parse_metrics["row_count"] - parse_metrics["failed"],
            merge_metrics["inserted"],
            merge_metrics["updated"],
            parse_metrics["failed"],
        )


def seed_bronze(
    warehouse: Warehouse, feed: Feed, history_df: DataFrame, run: Run
) -> None:
    """Seed an empty bronze table with the latest row per business key from the feed's history.

    The history has no raw text to hash, so later loads must detect changes with `version_fingerprint`.
    """
    table = bronze_table(warehouse, feed)
    if table.commits():
        return
    with warehouse.log.job(
        feed.history, f"bronze.{feed.name}", run.id, action="seed"
    ) as job:
        latest_df = with_lineage(
            dedup_latest(history_df.dropna(subset=feed.key), [feed.key]),
            run,
            job.job_id,
        )
        inserts_df = latest_df.withColumns(
            {
                "record_hash": lit(None),
                "change_type": lit(INSERT),
                "superseded": lit(False),
            }
        )
        job.count(
            history_df.count(), inserted=table.replace(inserts_df, run.id)["row_count"]
        )


def _audit_job(
    warehouse: Warehouse, feed: Feed, run: Run
) -> AbstractContextManager[Job]:
    return warehouse.log.job(f"{feed.folder}/", f"bronze.{feed.name}", run.id)


def _feed_settings_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, warehouse.path("control.feeds"))


def _summarise_first_errors(unparsable_df: DataFrame) -> str:
    first_errors_df = unparsable_df.groupBy("source_file_name").agg(
        min_by("error_field", "file_row_number").alias("field")
    )
    return "; ".join(sorted(first_errors_df.agg(collect_set("field")).first()[0]))
