import math
from collections import Counter
from functools import partial
from random import Random

import pytest

from tallyhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.reports import benchmark_overlap
from tallyhouse.session import create_local_dataframe
from tallyhouse.sql_definitions import build_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.llm.helpers import (
    collect_by_id,
    documents,
    collect_filtered_rows,
    with_clashing_columns,
)

PASSAGE = "one two three four five six seven eight nine ten"
EDGE_CASE_ITEMS = [
    (1, f"{PASSAGE} eleven"),
    (1, f"{PASSAGE} eleven"),
    (2, PASSAGE),
    (3, None),
    (4, "?!"),
    (None, "No id"),
]
CLEAN_ROWS = [
    (1, None),
    (2, ""),
    (3, PASSAGE.removesuffix(" ten")),
    (None, "fine"),
    (4, "fine"),
    (4, "fine"),
]
CONTAMINATED_ROWS = [
    (4, "no ID"),
    (None, PASSAGE.upper().replace(" ", ",\n")),
    *[(5, "word " * 100_000 + f"{PASSAGE} eleven")] * 2,
]


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def find_overlaps_brute_force(text, items, config):
    """Return the matched word positions and item IDs by comparing every benchmark window at every text offset."""

    def sliding_windows(words, length):
        return [
            words[start : start + length]
            for start in range(max(len(words) - length + 1, 1))
        ]

    words = text.split()
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        for window in sliding_windows(item_text.split(), config.window_words):
            for start in range(len(words) - len(window) + 1):
                shingle_lists = (
                    sliding_windows(sequence, config.shingle_words)
                    for sequence in (window, words[start : start + len(window)])
                )
                matches = [
                    item_shingle == doc_shingle
                    for item_shingle, doc_shingle in zip(*shingle_lists)
                ]
                if sum(matches) >= math.ceil(config.containment * len(matches)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return sorted(hit_positions), sorted(matched_item_ids)


def test_report_matches_sql_definition(spark, corpus_dir):
    report_table = benchmark_overlap(spark, corpus_dir).toArrow()
    assert_same_rows(
        report_table, run_sql(build_sql_definition("benchmark_overlap"), corpus_dir)
    )
    assert any(report_table["contaminated"].to_pylist())


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(window_words=12, shingle_words=2, containment=0.75),
    ],
)
def test_matches_brute_force_on_small_vocabulary(spark, scattered, overlap):
    rng = Random(3)
    items = [
        (item_id, " ".join(rng.choices("aab", k=size)))
        for item_id, size in enumerate([6, 9, 10, 11, 25, 40])
    ]
    items += [(10, "c"), (11, "b c b"), (12, "a b " * 8)]
    texts = [
        " ".join(rng.choices("abc", [40, 20, 1], k=size)) for size in range(70)
    ] + ["b a " * 5]
    results_by_id = collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items), overlap)
    )
    for doc_id, text in enumerate(texts):
        row = results_by_id[doc_id]
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        ]
        assert (hit_positions, row.item_ids) == find_overlaps_brute_force(
            text, items, overlap
        )
        assert (row.n_words, row.n_hit) == (len(text.split()), len(hit_positions))


def test_returns_one_result_per_edge_case_row(spark):
    docs_df = with_clashing_columns(documents(spark, CLEAN_ROWS + CONTAMINATED_ROWS))
    actual = find_contamination(
        docs_df, with_clashing_columns(benchmark(spark, EDGE_CASE_ITEMS))
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in actual
    ) == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 9, 0),
            (None, 1, 0),
            (4, 1, 0),
            (4, 1, 0),
            (4, 2, 2),
            (None, 10, 10, 1, 2),
        ]
        + [(5, 100_011, 11, 1, 2)] * 2
    )


def test_only_contaminated_rows_are_dropped(spark):
    decontaminate = partial(
        drop_contaminated, benchmark=benchmark(spark, EDGE_CASE_ITEMS)
    )
    assert collect_filtered_rows(
        decontaminate, documents(spark, CLEAN_ROWS + CONTAMINATED_ROWS)
    ) == Counter(CLEAN_ROWS)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, [PASSAGE]), benchmark(spark, [])
    ).collect() == [(0, 10, 0, [], [])]
