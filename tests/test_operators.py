"""Test the distributed operators against plain Python references, with a hot key spanning many partitions."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.feeds import AMOUNT, LINEAGE_COLUMNS, TIMESTAMP
from tallyhouse.operators.calendars import aggregate_trailing_window
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.merge import mark_new, merge_upsert
from tallyhouse.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    order_statistics,
    percentile_position,
    with_rank,
)
from tallyhouse.operators.versions import assign_surrogate_keys, merge_scd2
from tests.builders import make_dataframe, values

pytestmark = pytest.mark.usefixtures("scattered")

SERIES_COLUMNS = {"key": "string", "step": "bigint", "value": "bigint"}
BATCH_COLUMNS = {
    "id": "string",
    "load_date": "date",
    "record_hash": "string",
    "updated_at": TIMESTAMP,
    **LINEAGE_COLUMNS,
}
DAYS = [date(2024, 1, day) for day in (1, 3, 5, 7)]


@pytest.fixture
def series():
    rng = random.Random(5)
    keys = ["hot"] * 10 + [None] * 4 + list("abcxyz")
    return [
        {"key": rng.choice(keys), "step": step, "value": rng.randint(-9, 9)}
        for step in range(400)
    ]


def test_running_totals_carry_across_partitions(spark, series):
    groups = OrderedGroups.of(
        make_dataframe(spark, SERIES_COLUMNS, series), ["key"], ["step"]
    )
    totals = groups.with_running(
        sum=RunningAggregate(F.sum, "value"),
        least=RunningAggregate(F.min, "value"),
        all=RunningAggregate(F.sum, "value", whole_group=True),
    ).rows
    for row in totals.collect():
        group_rows = [item for item in series if item["key"] == row.key]
        prefix = [item["value"] for item in group_rows if item["step"] <= row.step]
        assert (row.sum, row.least, row.all) == (
            sum(prefix),
            min(prefix),
            sum(item["value"] for item in group_rows),
        )
    partition_sizes = values(
        totals.withColumn("task", spark_partition_id()).groupBy("task").count(), "count"
    )
    assert (
        sum(partition_sizes) == len(series) and max(partition_sizes) < len(series) / 5
    )


def test_recurrence_carries_across_batches_and_partitions(spark, series):
    groups = OrderedGroups.of(
        make_dataframe(spark, SERIES_COLUMNS, series), ["key"], ["step"]
    )
    actual = groups.with_recurrence(
        "level", factor=1 - col("step") % 3 / 100, term=col("value")
    ).rows
    levels, expected = {}, []
    for row in series:
        levels[row["key"]] = (1 - row["step"] % 3 / 100) * levels.get(
            row["key"], 0
        ) + row["value"]
        expected.append(levels[row["key"]])
    assert [level for _, level in values(actual, "step", "level")] == pytest.approx(
        expected
    )


def test_rank_is_one_plus_count_of_greater_values(spark, series):
    ranked = with_rank(
        make_dataframe(spark, SERIES_COLUMNS, series), "rank", "value", ["step"]
    )
    expected = [
        (row["step"], 1 + sum(other["value"] > row["value"] for other in series))
        for row in series
    ]
    assert values(ranked, "step", "rank") == expected


def test_order_statistics_are_exact(spark, series):
    actual = order_statistics(
        make_dataframe(spark, SERIES_COLUMNS, series),
        ["key"],
        "value",
        median=percentile_position(1, 2),
        p95=percentile_position(19, 20),
    )
    for key, median, p95 in actual.collect():
        sorted_values = sorted(row["value"] for row in series if row["key"] == key)
        assert (median, p95) == tuple(
            sorted_values[math.ceil(len(sorted_values) * q) - 1] for q in (0.5, 0.95)
        )


def test_trailing_window_bounds_are_inclusive(spark):
    rng = random.Random(6)
    duration = timedelta(minutes=30)
    rows = [
        {
            "key": rng.choice("aaab"),
            "time": datetime(2024, 3, 10)
            + timedelta(
                minutes=10 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
            ),
            "amount": rng.randrange(5),
        }
        for _ in range(200)
    ]
    events = make_dataframe(
        spark, {"key": "string", "time": TIMESTAMP, "amount": AMOUNT}, rows
    )
    expected = []
    for key, time in sorted({(row["key"], row["time"]) for row in rows}):
        if window := [
            row
            for row in rows
            if row["key"] == key
            and row["amount"] > 1
            and time - duration <= row["time"] <= time
        ]:
            times = [row["time"] for row in window]
            expected.append(
                (
                    key,
                    time,
                    len(window),
                    sum(row["amount"] for row in window),
                    min(times),
                    max(times),
                )
            )
    actual = aggregate_trailing_window(
        events, ["key"], "time", duration, col("amount") > 1, "amount"
    )
    assert values(actual, *actual.columns) == expected


def compute_reference_components(edges):
    labels = {node: node for a, b in edges if a != b for node in (a, b)}
    while unconverged_edges := [
        (a, b) for a, b in edges if a != b and labels[a] != labels[b]
    ]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(labels.items())


def check_components(spark, edges):
    edges_df = make_dataframe(
        spark,
        {"left": "string", "right": "string"},
        [{"left": a, "right": b} for a, b in edges],
    )
    components = connected_components(
        edges_df, "left", "right", edges_per_task=max(len(edges) // 6, 4)
    )
    assert values(components, "node", "component") == compute_reference_components(
        edges
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    check_components(
        spark,
        [(f"n{n:03d}", f"n{n + 1:03d}") for n in range(60)]
        + [("hub", f"leaf{n}") for n in range(60)],
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(edges=st.lists(st.tuples(*[st.sampled_from("abcdefghéZ")] * 2), max_size=12))
def test_connected_components_on_arbitrary_small_graphs(spark, edges):
    check_components(spark, edges)


def generate_all_histories(spark, hashes):
    """Generate one id for every daily sequence of `hashes` and absences ("-").

    Return all rows, the first day as the stored DataFrame, and the remaining days as the incoming batches.
    """
    histories = {
        "".join(sequence): sequence
        for sequence in itertools.product("-" + hashes, repeat=len(DAYS))
    }
    histories[None] = "aaba"
    rows = [
        {"id": key, "load_date": day, "record_hash": None if symbol == "?" else symbol}
        for key, sequence in histories.items()
        for day, symbol in zip(DAYS, sequence)
        if symbol != "-"
    ]
    df = make_dataframe(spark, BATCH_COLUMNS, rows)
    return (
        rows,
        df.filter(col("load_date") == DAYS[0]),
        df.filter(col("load_date") > DAYS[0]),
    )


def test_multi_day_upsert_matches_sequential_daily_upserts(spark):
    rows, stored, batches = generate_all_histories(spark, "ab?")
    table, expected = {}, {}
    for row in rows:
        existing, change_type = table.get(row["id"]), None
        if row["id"] is None or existing is None:
            change_type = "INSERT"
        elif (
            existing["record_hash"]
            and row["record_hash"]
            and existing["record_hash"] != row["record_hash"]
        ):
            change_type = "UPDATE"
        table[row["id"]] = row if change_type else existing
        if row["load_date"] > DAYS[0]:
            expected[row["id"], row["load_date"]] = change_type
    merged = merge_upsert(stored, batches, "id", col("record_hash")).collect()
    assert {(row.id, row.load_date): row.change_type for row in merged} == expected
    for row in merged:
        assert row.superseded == (
            row.id is not None and table[row.id]["load_date"] > row.load_date
        )
    inserts = {
        (row.id, row.load_date)
        for row in mark_new(stored, batches, "id").filter("is_new").collect()
    }
    assert inserts == {
        row for row, change_type in expected.items() if change_type == "INSERT"
    }


def test_multi_day_scd2_merge_matches_sequential_daily_merges(spark):
    rows, stored, batches = generate_all_histories(spark, "ab")
    current, end_dates = {}, {}
    for row in rows:
        existing = current.get(row["id"]) if row["id"] else None
        if existing is None or existing["record_hash"] != row["record_hash"]:
            if existing:
                end_dates[existing["id"], existing["load_date"]] = row[
                    "load_date"
                ] - timedelta(days=1)
            current[row["id"]], end_dates[row["id"], row["load_date"]] = row, None
    merged = merge_scd2(
        stored.withColumnRenamed("load_date", "effective_start_date"), batches, "id"
    )
    actual = {
        (row.id, row.effective_start_date): row.effective_end_date
        for row in merged.filter("outcome != 'UNCHANGED'").collect()
    }
    assert actual == {
        (key, start): end
        for (key, start), end in end_dates.items()
        if end or start > DAYS[0]
    }


def test_assigns_unique_surrogate_keys_and_preserves_existing_keys(spark):
    df = spark.range(100, numPartitions=5).withColumn(
        "key", when(col("id") < 10, col("id") + 1)
    )
    keys = [
        key
        for _, key in values(assign_surrogate_keys(df, "key", last_key=10), "id", "key")
    ]
    assert (
        keys[:10] == list(range(1, 11))
        and min(keys[10:]) > 10
        and len(set(keys)) == 100
    )
