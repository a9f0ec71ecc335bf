"""Full warehouse rebuild from the landing archive, and a failure recovery drill."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import Columns
from tallyhouse.plans.inputs import open_warehouse
from tallyhouse.plans.loads.gold import to_business_keys
from tallyhouse.plans.loads.landing import restore_landing_dir
from tallyhouse.sources.history import read_landing_records
from tallyhouse.sources.landing import list_landing_files
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse.core import Warehouse
from tallyhouse.warehouse.housekeeping import get_data_tables, count_table_rows
from tallyhouse.warehouse.positions import position_table
from tallyhouse.warehouse.refresh import refresh, refresh_from_listing


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all landing files through the bronze, silver and gold layers and return the daily position snapshots."""
    landing_dir, last_load_date = restore_landing_dir(
        read_landing_records(spark, data_dir)
    )
    warehouse = refresh(
        spark, landing_dir, open_warehouse(spark, warehouse_dir).root, last_load_date
    )
    return to_business_keys(position_table(warehouse).read())


class SimulatedOutageError(OSError):
    """Raised to abort a run during a recovery drill."""


class _FailingTable(Table):
    def append(self, df: DataFrame, run_id: str, **metrics) -> dict:
        raise SimulatedOutageError(
            f"Recovery drill: {self.folder.path} cannot be written"
        )


class FactOutageWarehouse(Warehouse):
    """A warehouse whose fact tables fail on append, so a run aborts after loading its dimensions."""

    def table(self, name: str, columns: Columns, **layout) -> Table:
        table_cls = _FailingTable if name.startswith("gold.fact_") else Table
        return table_cls(self.spark, self.path(name), columns, **layout)


def refresh_warehouse_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: fail the last day's run before it writes facts, restart it and return table row counts.

    The restart is a regular refresh. It has no knowledge of the failure and relies only on persisted state.
    """
    root = open_warehouse(spark, warehouse_dir).root
    landing_dir, last_load_date = restore_landing_dir(
        read_landing_records(spark, data_dir)
    )
    refresh(spark, landing_dir, root, last_load_date - timedelta(days=1))
    with suppress(SimulatedOutageError):
        refresh_from_listing(
            FactOutageWarehouse(spark, root),
            list_landing_files(spark, landing_dir),
            last_load_date,
        )
    return count_table_rows(
        get_data_tables(refresh(spark, landing_dir, root, last_load_date))
    )
