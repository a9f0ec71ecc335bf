"""Test the physical plan properties that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyhouse.feeds import ACCOUNTS, TRADES
from tallyhouse.operators.groups import gather, with_group_totals
from tallyhouse.operators.merge import merge_upsert
from tallyhouse.operators.ordered import OrderedGroups, RunningAggregate
from tallyhouse.plans.inputs import valid
from tallyhouse.plans.portfolio.cost_basis import fifo_realized_gains
from tallyhouse.sources.history import read_history
from tallyhouse.sources.tables import create_empty_dataframe
from tallyhouse.warehouse.dimensions import DIM_ACCOUNT, compute_merge_outcomes
from tests.plan_checks import physical_plan, rows_moved


@pytest.fixture
def as_if_large(configure):
    """Simulate large data by disabling automatic broadcast joins and lowering the AQE skew threshold to 20 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


def make_skewed_dataframe(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 999)
    return spark.range(90_000, numPartitions=16).withColumn("key", key)


def test_group_totals_split_hot_key_across_partitions(spark, as_if_large):
    df = make_skewed_dataframe(spark)
    totals = with_group_totals(df, ["key"], total=F.sum("id")).withColumn(
        "task", spark_partition_id()
    )
    hot_rows_per_task = totals.toPandas().query("key == -1").groupby("task").size()
    assert hot_rows_per_task.sum() == 30_000 and hot_rows_per_task.max() < 10_000


def test_gather_before_aggregation_still_splits_hot_key(spark, as_if_large):
    sums = gather(make_skewed_dataframe(spark), "key").groupBy("key").sum("id")
    assert len(sums.collect()) == 667
    assert "skewed" in physical_plan(sums)


def test_running_totals_split_hot_key_and_shuffle_other_keys_once(spark, scattered):
    with rows_moved(spark) as metrics:
        numbered = OrderedGroups.of(
            make_skewed_dataframe(spark), ["key"], ["id"]
        ).with_running(place=RunningAggregate(F.sum, lit(1)))
        hot_rows = (
            numbered.rows.withColumn("task", spark_partition_id())
            .toPandas()
            .query("key == -1")
        )
    assert (hot_rows.place == hot_rows.id // 3 + 1).all() and hot_rows.groupby(
        "task"
    ).size().max() < 15_000
    assert metrics["shuffled"] < 1.4 * 90_000


def test_fifo_shuffles_less_than_three_times_its_input(spark, data_dir):
    with rows_moved(spark) as metrics:
        fifo_realized_gains(spark, data_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    assert 0 < metrics["shuffled"] < 3 * read_history(spark, data_dir, TRADES).count()


def test_versions_are_deduplicated_before_shuffle_and_unused_columns_are_pruned(
    spark, awkward_dir
):
    plan = physical_plan(
        valid(spark, awkward_dir, TRADES).select("account_id"), "formatted"
    )
    assert re.search(r"Exchange \(\d+\)\n.*WindowGroupLimit", plan)
    assert "brokerage_rate" not in re.search("ReadSchema: .*", plan)[0]


def test_multi_day_merge_uses_one_shuffle(spark, awkward_dir):
    batches = read_history(spark, awkward_dir, ACCOUNTS)
    upserted = merge_upsert(batches, batches, ACCOUNTS.key, col("updated_at"))
    versioned = compute_merge_outcomes(
        DIM_ACCOUNT, create_empty_dataframe(spark, DIM_ACCOUNT.columns), batches
    )
    assert [physical_plan(df).count("Exchange ") for df in (upserted, versioned)] == [
        1,
        1,
    ]


def test_lookup_is_broadcast_only_within_row_threshold(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.tables.BROADCAST_ROWS", 3)
    table = warehouse.table("state.table", {"id": "bigint"}, key=["id"])
    table.append(spark.range(10_000), "first")
    small, large = (table.read(matching=spark.range(count)) for count in (3, 4))
    assert (
        "Exchange hashpartitioning" not in physical_plan(small) and small.count() == 3
    )
    assert "Broadcast" not in physical_plan(large) and large.count() == 4
