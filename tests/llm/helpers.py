"""DataFrame builders and assertions for the text operator tests."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallyhouse.session import create_local_dataframe
from tests.plan_checks import physical_plan

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    *(
        "id",
        "key",
        "row",
        "group",
        "value",
        "label",
        "count",
        "features",
        "window",
        "fingerprint",
        "score",
        "token",
    ),
    *(
        "_hash",
        "_WORD",
        "_bits",
        "_possible",
        "_unwanted",
        "_other",
        "_rank",
        "_key_hash",
        "_blocks",
        "_candidates",
    ),
    *("_spans", "_scan", "_round_trip", "with.dot", "with space"),
)


def documents(spark, rows):
    """Build a (doc_id, text) DataFrame. Plain strings use their zero-based index as the ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, rows_with_ids, "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def collect_filtered_rows(operator, df):
    """Apply a filter, assert that other columns pass through unchanged, and return a Counter of (doc_id, text)."""
    input_df = with_clashing_columns(df)
    result_df = operator(input_df)
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(tuple(row)[2:] == CLASHING_NAMES for row in rows)
    return Counter(tuple(row)[:2] for row in rows)


def read_rows(corpus_dir, table_name):
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def assert_native(df):
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df))


def assert_no_shuffle(df):
    plan = physical_plan(df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1, plan
