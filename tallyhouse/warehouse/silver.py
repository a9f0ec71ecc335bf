"""Silver layer: valid rows from each feed's latest batch. Rejected rows are appended to a quarantine table."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from tallyhouse.feeds import LINEAGE_COLUMNS, TIMESTAMP, Feed
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.hashing import version_hash
from tallyhouse.operators.quality import REJECTED, VALID, is_valid
from tallyhouse.sources.tables import (
    APPEND,
    REPLACE,
    Table,
    conform_to_schema,
    write_with_metrics,
)
from tallyhouse.warehouse.cleansing import CLEANSERS, DAILY_BATCH_KEY, cleanse
from tallyhouse.warehouse.core import Run, Warehouse

_JOB_COLUMNS = {
    **LINEAGE_COLUMNS,
    "load_date": "date",
    "audit_job_id": "string",
    "dq_status": "string",
}


def silver_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the feed's silver table, which holds the rows for the latest load date.

    A run's changes cover all of its load dates and are the input batches for gold.
    """
    columns = {
        **feed.fields,
        **_JOB_COLUMNS,
        "record_hash": "string",
        "load_timestamp": TIMESTAMP,
        "superseded": "boolean",
    }
    return warehouse.table(f"silver.{feed.name}", columns)


def rejected_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the quarantine table: rejected rows from all batches, with standardised values and reasons."""
    columns = {
        **feed.fields,
        **_JOB_COLUMNS,
        "rejection_reason": "string",
        "rejected_timestamp": TIMESTAMP,
    }
    return warehouse.table(f"rejected.{feed.name}", columns)


def get_batch_dates(silver: Table, run_id: str) -> list[date]:
    """Return the sorted load dates of a run's batches, including batches with no valid rows."""
    return sorted(map(date.fromisoformat, silver.summary(run_id).get("load_dates", ())))


def run_audited_transform(
    warehouse: Warehouse,
    feed: Feed,
    batches: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    run: Run,
) -> None:
    """Run a cleansing job with audit logging, overwrite the silver table and append to the quarantine table.

    `transform` returns the output rows with `dq_status` and `rejection_reason` columns. They are computed once
    and written partitioned by status. An empty batch leaves both tables unchanged. The silver table is published
    last, so a retry either skips the completed job or reruns it without duplicating rejected rows.
    """
    silver = silver_table(warehouse, feed)
    rejected = rejected_table(warehouse, feed)
    if silver.commit_of(run.id):
        return
    with warehouse.log.job(f"bronze.{feed.name}", f"silver.{feed.name}", run.id) as job:
        input_count, load_dates = batches.agg(
            count("*"), collect_set("load_date")
        ).first()
        if not input_count:
            job.count()
            return
        audited_df = transform(batches).withColumns(
            {
                "audit_job_id": lit(job.job_id),
                "record_hash": version_hash(CLEANSERS[feed].hashed_id),
                "load_timestamp": timestamp(run.started_at),
                "rejected_timestamp": timestamp(run.started_at),
                "superseded": col("load_date") < lit(max(load_dates)),
            }
        )
        output_df = conform_to_schema(
            audited_df, {**silver.columns, **rejected.columns}
        ).withColumn("status", col("dq_status"))
        with silver.folder.staging() as staging_dir:
            metrics = write_with_metrics(
                output_df, staging_dir, ["status"], valid=count_if(is_valid())
            )
            rejected_count = metrics["row_count"] - metrics["valid"]
            rejected.publish(
                f"{staging_dir}/status={REJECTED}",
                run.id,
                APPEND,
                {"row_count": rejected_count},
            )
            silver.publish(
                f"{staging_dir}/status={VALID}",
                run.id,
                REPLACE,
                {"row_count": metrics["valid"], "load_dates": load_dates},
            )
        job.count(input_count, inserted=metrics["valid"], failed=rejected_count)


def load_silver(warehouse: Warehouse, feed: Feed, batches: DataFrame, run: Run) -> None:
    """Cleanse each `load_date` as a separate batch and write the results to silver and quarantine."""
    run_audited_transform(
        warehouse, feed, batches, lambda df: cleanse(df, feed, DAILY_BATCH_KEY), run
    )
