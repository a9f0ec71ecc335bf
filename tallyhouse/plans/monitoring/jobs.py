"""Job monitoring reports: audit log, load watermarks and job health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trunc, when

from tallyhouse.feeds import TIMESTAMP
from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import to_calendar_date, epoch_micros
from tallyhouse.operators.ordered import order_statistics, percentile_position
from tallyhouse.plans.inputs import open_warehouse
from tallyhouse.session import checkpoint, materialise
from tallyhouse.sources.history import read_job_events
from tallyhouse.warehouse.audit import (
    FAILED,
    SUCCESS,
    aggregate_job_events,
    is_end_event,
    compute_load_watermark,
)
from tallyhouse.warehouse.core import Run

_AUDIT_LOG_COLUMNS = {
    "job_id": "string",
    "job_name": "string",
    "layer_name": "string",
    "source_object": "string",
    "target_object": "string",
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "rows_processed": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "rows_failed": "bigint",
    "job_status": "string",
    "error_message": "string",
    "load_batch_id": "string",
}


def job_audit_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate start and end events into an audit table with one row per job."""
    table = open_warehouse(spark, warehouse_dir).table(
        "reports.job_audit_log", _AUDIT_LOG_COLUMNS
    )
    table.replace(aggregate_job_events(read_job_events(spark, data_dir)), Run().id)
    return table.read()


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and job of each table's last successful load, and the number of failed jobs since."""
    jobs = aggregate_job_events(
        read_job_events(spark, data_dir), ["job_status", "target_object"]
    )
    watermarks = materialise(compute_load_watermark(jobs))
    failures = (
        jobs.filter(col("job_status") == FAILED)
        .join(watermarks, "target_object")
        .filter(col("end_time") > col("watermark"))
        .groupBy("target_object")
        .agg(count("*").alias("failed_since"))
    )
    return watermarks.join(failures, "target_object", "left").fillna(
        {"failed_since": 0}
    )


def job_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status counts, row counts and exact run time percentiles per job name and week."""
    group_keys = ["job_name", "week_start"]
    elapsed_micros = epoch_micros("end_time") - epoch_micros("start_time")
    aggregated_events = aggregate_job_events(
        read_job_events(spark, data_dir),
        ["job_name", "job_status", "rows_processed", "rows_failed"],
    )
    jobs = checkpoint(
        aggregated_events.withColumns(
            {
                "week_start": trunc(
                    to_calendar_date(coalesce("start_time", "end_time")), "week"
                ),
                "seconds": when(elapsed_micros >= 0, elapsed_micros / 1e6),
            }
        ).drop("job_id", "start_time", "end_time")
    )
    is_success = col("job_status") == SUCCESS
    counts = jobs.groupBy(*group_keys).agg(
        *alias_columns(
            jobs=count("*"),
            succeeded=count_if(is_success),
            failed=count_if(col("job_status") == FAILED),
            unfinished=count_if(~is_end_event()),
            rows_processed=coalesce(
                F.sum(when(is_success, col("rows_processed"))), lit(0)
            ),
            rows_failed=coalesce(F.sum(when(is_success, col("rows_failed"))), lit(0)),
        )
    )
    run_times = order_statistics(
        jobs,
        group_keys,
        "seconds",
        median_seconds=percentile_position(1, 2),
        p95_seconds=percentile_position(19, 20),
        max_seconds=percentile_position(1, 1),
    )
    return counts.join(run_times, group_keys, "left")
