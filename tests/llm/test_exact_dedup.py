from collections import Counter
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql.functions import lower, trim

from tallyhouse.llm.bloom import MAX_WORDS
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.reports import exact_duplicates
from tallyhouse.sql_definitions import build_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.llm.helpers import (
    assert_native,
    documents,
    collect_filtered_rows,
    with_clashing_columns,
)

LONG_TEXT = "word " * 300_000
EDGE_CASE_ROWS = [
    *((1, "same"), (7, "same"), (None, "same"), (2, "Same"), (3, "same ")),
    *(
        (4, None),
        (5, ""),
        (6, "twice"),
        (6, "twice"),
        (None, "no id"),
        (8, f"{LONG_TEXT}a"),
        (9, f"{LONG_TEXT}b"),
    ),
]


def test_report_matches_sql_definition(spark, corpus_dir):
    report_df = exact_duplicates(spark, corpus_dir)
    assert_same_rows(
        report_df.toArrow(),
        run_sql(build_sql_definition("exact_duplicates"), corpus_dir),
    )
    assert_native(report_df)


@pytest.mark.parametrize("filter_words", [MAX_WORDS, 1])
def test_groups_edge_case_rows_by_exact_text(spark, filter_words):
    actual_df = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        filter_words=filter_words,
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        matching_ids = [
            other_id
            for other_id, other_text in EDGE_CASE_ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(filter(None, matching_ids), default=None)
        expected.append(
            (
                doc_id,
                keep_id,
                len(matching_ids),
                doc_id == keep_id,
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_keeps_one_row_per_distinct_text(spark):
    dropped = Counter([(1, "same"), (None, "same"), (4, None), (6, "twice")])
    assert (
        collect_filtered_rows(drop_exact_duplicates, documents(spark, EDGE_CASE_ROWS))
        == Counter(EDGE_CASE_ROWS) - dropped
    )


def test_deduplicates_on_normalised_text(spark):
    deduplicate = partial(
        drop_exact_duplicates, normalise=lambda text: lower(trim(text))
    )
    assert collect_filtered_rows(
        deduplicate, documents(spark, EDGE_CASE_ROWS[:5])
    ) == Counter([(7, "same")])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )
