"""Tests for table commits and the shared scratch directory."""

from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when

from tallyhouse.session import run_in_parallel, get_scratch_root
from tallyhouse.sources.key_ranges import build_key_range_filter
from tallyhouse.sources.tables import COMPACTION_THRESHOLD, Table
from tests.builders import make_dataframe, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        tmp_path / "table",
        {"id": "string", "amount": "decimal(5,1)"},
        key=["id"],
    )


def rows(table, *pairs):
    schema = {"amount": "decimal(9,2)", "id": "string"}
    return make_dataframe(
        table.spark, schema, [{"id": key, "amount": amount} for key, amount in pairs]
    )


def test_upsert_replaces_by_key_and_appends_null_keys(table):
    assert table.read().isEmpty()
    table.append(rows(table, ("a", 1), ("b", 1), (None, 1)), "first")
    snapshot_df = table.read()
    table.upsert(rows(table, ("a", 2), (None, 2)), "second")
    table.upsert(rows(table, ("a", 3), ("c", 3)), "third")
    assert values(table.read(), "id", "amount") == [
        (None, 1),
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 3),
    ]
    assert values(
        table.read(matching=rows(table, ("a", 0)).select("id")), "amount"
    ) == [3]
    assert values(table.changes("second"), "id") == [None, "a"]
    assert values(snapshot_df, "amount") == [1, 1, 1]


def test_append_is_idempotent_per_run_and_casts_to_schema(table):
    assert table.append(rows(table, ("a", "-1.25")), "run") == table.append(
        rows(table, ("b", 1), ("c", 1)), "run"
    )
    assert values(table.read(), "id", "amount") == [("a", Decimal("-1.3"))]


def test_failed_write_leaves_no_partial_output(table):
    table.append(rows(table, ("a", 1)), "first")
    with pytest.raises(PySparkException):
        table.replace(rows(table, ("b", 1), ("too large", 10**6)), "second")
    assert values(table.read(), "id") == ["a"]
    assert len(table.folder.names()) == 1


def test_empty_commit_preserves_watermarks(table):
    table.append(rows(table, ("a", 1)), "first", last_id=F.max("id"))
    table.replace(rows(table), "second", last_id=F.max("id"))
    assert table.read().isEmpty()
    assert table.summary() == {"row_count": 0, "last_id": "a"}


def test_compaction_preserves_rows_and_change_feed(table):
    table.append(rows(table, ("a", 1), ("b", 1)), "first")
    table.upsert(rows(table, ("a", 2)), "second")
    table.compact(min_commits=3)
    assert len(table.live_commits()) == 2
    table.compact(min_commits=2)
    assert len(table.live_commits()) == 1
    table.upsert(rows(table, ("b", 3)), "third")
    assert values(table.read(), "id", "amount") == [("a", 2), ("b", 3)]
    assert values(table.changes(), "amount") == [1, 1, 2, 3]


def test_compaction_rewrites_only_small_commits(spark, tmp_path):
    table = Table(spark, tmp_path, {"id": "bigint", "batch": "int"}, key=["id"])
    table.append(
        spark.range(200_000, numPartitions=1).withColumn("batch", lit(-1)), "large"
    )
    for batch in range(40):
        table.upsert(
            spark.range(batch, batch + 2, numPartitions=1).withColumn(
                "batch", lit(batch)
            ),
            f"small{batch}",
        )
        table.compact()
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
    )
    assert (
        rows_written < 200_000 + 4 * 80
        and len(table.live_commits()) <= COMPACTION_THRESHOLD
    )
    assert table.read().count() == 200_000
    assert values(table.read().filter("id < 42"), "id", "batch") == [
        *zip(range(40), range(40)),
        (40, 39),
        (41, -1),
    ]


def test_differences_retract_replaced_rows_across_compaction(table):
    table.append(rows(table, ("a", 1), ("b", 1)), "first")
    table.upsert(rows(table, ("a", 2), ("c", 2)), "second")
    table.compact(min_commits=2)
    table.upsert(rows(table, ("c", 3)), "third")
    assert values(table.differences(since=1), "id", "amount", "sign") == [
        ("a", 1, -1),
        ("a", 2, 1),
        ("c", 3, 1),
    ]
    assert values(table.differences(since=0), "id", "amount", "sign") == [
        ("a", 2, 1),
        ("b", 1, 1),
        ("c", 3, 1),
    ]
    assert table.differences(since=4).isEmpty()


@pytest.mark.parametrize("step", [1, 7919])
def test_key_range_filter_covers_dense_and_sparse_keys(spark, step):
    keys_df = spark.range(0, 300 * step, step).select(
        when(col("id") > 0, format_string("T%d", "id")).alias("key")
    )
    row_count, range_filter = build_key_range_filter(keys_df, "key")
    assert (row_count, keys_df.filter(range_filter).count()) == (300, 299)
    assert build_key_range_filter(keys_df.limit(0), "key")[0] == 0


def test_scratch_root_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_root(spark)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="yarn"),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_parallel_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
