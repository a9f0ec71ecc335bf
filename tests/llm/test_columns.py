import re
from random import Random

from pyspark.sql.functions import col

from tallyhouse.llm.bloom import BloomFilter, bloom_anti_join
from tallyhouse.llm.columns import exclusive_prefix_max, merge_spans, split_words
from tallyhouse.session import create_local_dataframe
from tests.llm.helpers import documents


def test_split_words_returns_runs_of_alphanumeric_and_non_ascii_characters(spark):
    texts = [
        "".join(f"a{chr(codepoint)}" for codepoint in range(300)),
        "ÉCOLE İ K’s\u00a0x_y",
        "",
        " .",
        None,
    ]
    actual = [
        row[0] for row in documents(spark, texts).select(split_words("text")).collect()
    ]
    lowercased = [(text or "").encode().lower().decode() for text in texts]
    assert actual == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]


def test_exclusive_prefix_max_matches_brute_force(spark):
    rng = Random(1)
    arrays = [[rng.randrange(100) for _ in range(size)] for size in range(40)] + [
        [99] + [0] * 64
    ]
    actual = (
        create_local_dataframe(spark, zip(arrays), "ends array<int>")
        .select(exclusive_prefix_max(col("ends")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [max(ends[:i], default=-1) for i in range(len(ends))] for ends in arrays
    ]


def test_merges_overlapping_but_not_adjacent_spans(spark):
    input_spans = [
        [(5, 9), (0, 3), (1, 2), (2, 5), (6, 7), (20, 21)],
        [],
        [(0, 9), (0, 9)],
    ]
    spans_df = create_local_dataframe(
        spark, zip(input_spans), "spans array<struct<start: int, end: int>>"
    )
    merged = [
        list(map(tuple, row[0]))
        for row in spans_df.select(merge_spans(col("spans"))).collect()
    ]
    assert merged == [[(0, 5), (5, 9), (20, 21)], [], [(0, 9)]]


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(5000).union(spark.range(100)).repartition(7)
    unique_df, candidates_df = BloomFilter.of_repeats(keys_df, "id").split(
        keys_df, "id"
    )
    assert (
        candidates_df.filter("id < 100").count() == 200 and candidates_df.count() < 230
    )
    assert unique_df.count() + candidates_df.count() == 5100


def test_bloom_filter_size_is_capped_and_anti_join_is_exact(spark):
    assert BloomFilter.of(spark.range(5000), "id", max_words=4).words.count() == 4
    unmatched_df = bloom_anti_join(spark.range(300), col("id"), spark.range(0, 900, 3))
    assert sorted(row.id for row in unmatched_df.collect()) == [
        key for key in range(300) if key % 3
    ]
