"""Job audit log: every job records a start event and an end event."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from tallyhouse.feeds import to_ddl
from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import epoch_micros, timestamp
from tallyhouse.sources.files import Folder, escape_glob
from tallyhouse.sources.history import JOB_EVENT_COLUMNS

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# The watermark of a table that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)

JOB_DETAIL_COLUMNS = tuple(
    name for name in JOB_EVENT_COLUMNS if name not in ("job_id", "event_time")
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Job:
    """Audit record for a running job. The job sets its row counts, which are logged when it ends."""

    job_id: str
    job_name: str
    layer_name: str
    source_object: str
    target_object: str
    load_batch_id: str
    rows_processed: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_failed: int | None = None
    error_message: str | None = None

    def count(
        self, processed: int = 0, inserted: int = 0, updated: int = 0, failed: int = 0
    ) -> None:
        self.rows_processed, self.rows_inserted = processed, inserted
        self.rows_updated, self.rows_failed = updated, failed


class JobLog:
    """Audit log with one small JSON file per event. Writes need no executor, so failures can always be logged."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @contextmanager
    def job(
        self, source: str, target: str, run_id: str, action: str = "load"
    ) -> Iterator[Job]:
        """Log start and end events for a job on table `target`. Exceptions are logged and re-raised."""
        layer, table = target.split(".")
        job = Job(
            f"JOB_{uuid.uuid4()}",
            f"{action}_{layer}_{table}",
            layer.upper(),
            source,
            target,
            run_id,
        )
        self._record(job, "RUNNING" if layer == "bronze" else "STARTED")
        try:
            yield job
        except BaseException as error:
            job.error_message = f"{type(error).__name__}: {error}"
            self._record(job, FAILED)
            raise
        self._record(job, SUCCESS)

    def events(self) -> DataFrame:
        self.folder.make()
        return self.spark.read.schema(to_ddl(JOB_EVENT_COLUMNS)).json(
            escape_glob(self.folder.path)
        )

    def read(self) -> DataFrame:
        """Return the audit log with one row per job."""
        return aggregate_job_events(self.events())

    def _record(self, job: Job, status: str) -> None:
        event = asdict(job) | {
            "event_time": utc_now().isoformat(),
            "job_status": status,
        }
        self.folder.write_text(f"{job.job_id}-{status}.json", json.dumps(event))


def is_end_event() -> Column:
    return col("job_status").isin(SUCCESS, FAILED)


def aggregate_job_events(
    events: DataFrame, detail_columns: Sequence[str] = JOB_DETAIL_COLUMNS
) -> DataFrame:
    """Aggregate events to one row per job with its earliest start, latest end and `detail_columns`.

    Details come from the latest end event, or the earliest start event if the job has not ended. Ties are broken
    by ascending status, so FAILED takes precedence over SUCCESS. Duplicates and arrival order have no effect.
    """
    is_end = is_end_event()
    event_time = col("event_time")
    micros = epoch_micros("event_time")
    precedence = struct(~is_end, when(is_end, -micros).otherwise(micros), "job_status")
    jobs_df = events.groupBy("job_id").agg(
        *alias_columns(
            start_time=F.min(when(~is_end, event_time)),
            end_time=F.max(when(is_end, event_time)),
            deciding=min_by(struct(*detail_columns), precedence),
        )
    )
    return jobs_df.select("job_id", "start_time", "end_time", "deciding.*")


def compute_load_watermark(jobs_df: DataFrame, by: str = "target_object") -> DataFrame:
    """Return the end time (`watermark`) and id (`last_job_id`) of the last successful job per value of `by`."""
    last_success = F.max(
        when(col("job_status") == SUCCESS, struct("end_time", "job_id"))
    )
    return jobs_df.groupBy(by).agg(
        *alias_columns(
            watermark=coalesce(last_success["end_time"], timestamp(INITIAL_WATERMARK)),
            last_job_id=last_success["job_id"],
        )
    )
