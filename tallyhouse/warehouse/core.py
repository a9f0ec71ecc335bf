"""Warehouse table access and pipeline run metadata."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.feeds import Columns
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.audit import JobLog, utc_now


def _new_run_id() -> str:
    return f"BATCH_{utc_now():%Y%m%d%H%M%S}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Run:
    """A pipeline run. Each table accepts one commit per run id, so retries with the same id are idempotent."""

    id: str = field(default_factory=_new_run_id)
    started_at: datetime = field(default_factory=utc_now)


class Warehouse:
    """The tables and job log under a root directory. Table `layer.name` is stored at `<root>/layer/name`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.log = JobLog(spark, f"{root}/control/job_events")

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str, columns: Columns, **table_options) -> Table:
        """Return the named table, forwarding `table_options` to `Table`."""
        return Table(self.spark, self.path(name), columns, **table_options)

    def periodic_table(self, name: str, columns: Columns, period_column: str) -> Table:
        """Return a table partitioned by `period_column`. Upserts overwrite matching partitions and keep the rest."""
        return self.table(
            name, columns, key=[period_column], partition_by=[period_column]
        )
