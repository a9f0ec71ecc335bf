"""Incremental aggregation with retractions, for records that may be corrected later."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tallyhouse.feeds import LINEAGE_COLUMNS, TIMESTAMP
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.core import Run, Warehouse

_VERSION_COLUMNS = {"updated_at": TIMESTAMP, **LINEAGE_COLUMNS}


@dataclass(frozen=True)
class RetractableAggregate:
    """Running sums per group over the latest version of each record.

    A streaming aggregate cannot retract an earlier version's contribution. Instead, a state table stores each
    record's current and previous contribution, and the delta is applied to a totals table. Only rows changed
    by a batch are written to either table, and skewed groups are partially aggregated before the shuffle.

    identity: non-null columns that uniquely identify a record. A batch reads only matching ranges of the first.
    group: grouping columns, which must be non-null for any record that contributes to the totals.
    measures: columns to sum per group. Records with null measures are excluded.
    """

    name: str
    identity: dict[str, str]
    group: dict[str, str]
    measures: dict[str, str]

    def totals_table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            f"live.{self.name}", self.group | self.measures, key=list(self.group)
        )

    def versions_table(self, warehouse: Warehouse) -> Table:
        contribution_columns = self.group | self.measures
        replaced_columns = {
            f"replaced_{name}": dtype for name, dtype in contribution_columns.items()
        }
        columns = (
            self.identity | _VERSION_COLUMNS | contribution_columns | replaced_columns
        )
        key_columns = list(self.identity)
        return warehouse.table(
            f"state.{self.name}", columns, key=key_columns, cluster_by=key_columns[0]
        )

    def tables(self, warehouse: Warehouse) -> tuple[Table, Table]:
        return self.versions_table(warehouse), self.totals_table(warehouse)

    def narrow(self, records: DataFrame) -> DataFrame:
        """Select only the columns `apply` needs. Spark cannot prune columns across the `foreachBatch` boundary."""
        return records.select(
            *(self.identity | _VERSION_COLUMNS | self.group | self.measures)
        )

    def apply(self, warehouse: Warehouse, records: DataFrame, run: Run) -> None:
        """Apply a batch of record versions to the totals. Both writes are idempotent per run, so retries are safe."""
        versions, totals = self.tables(warehouse)
        revision_count = versions.upsert(
            self._newer_versions(versions, records), run.id
        )["row_count"]
        revisions_df = versions.changes(run.id)
        retractions_df = revisions_df.select(
            *(col(f"replaced_{name}") for name in self.group),
            *(-col(f"replaced_{name}") for name in self.measures),
        )
        deltas_df = (
            revisions_df.select(*self.group, *self.measures)
            .union(retractions_df)
            .dropna(subset=list(self.measures))
        )
        affected_totals_df = totals.read(
            matching=deltas_df.select(*self.group).distinct(),
            at_most=2 * revision_count,
        )
        sum_exprs = (F.sum(name).alias(name) for name in self.measures)
        totals.upsert(
            deltas_df.union(affected_totals_df).groupBy(*self.group).agg(*sum_exprs),
            run.id,
        )

    def _newer_versions(self, versions: Table, records: DataFrame) -> DataFrame:
        """Return each record's latest version if newer than the stored one, along with the contribution it replaces."""
        key_columns = list(self.identity)
        existing_df = versions.read(matching=records.select(*key_columns)).select(
            *key_columns,
            struct(*_VERSION_COLUMNS).alias("counted_version"),
            *(
                col(name).alias(f"replaced_{name}")
                for name in (*self.group, *self.measures)
            ),
        )
        is_newer = isnull("counted_version") | (
            struct(*_VERSION_COLUMNS) > col("counted_version")
        )
        return (
            dedup_latest(records, key_columns)
            .join(existing_df, key_columns, "left")
            .filter(is_newer)
        )
