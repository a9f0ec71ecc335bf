"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Benchmark items are split into sliding windows of words, each represented as a set of shingles. A document
matches a window if enough of those shingles appear at the expected offsets: by default all of them, which is a
verbatim match. If at most k may be missing, any k + 1 must include one that is present (Chaudhuri, Ganti and
Kaushik, 2006). So only a window's k + 1 rarest shingles, its prefix, are joined with the corpus:

1. Hash the corpus's shingles in one scan and prefilter them with a Bloom filter of the benchmark's shingles.
2. Rank each window's shingles by corpus frequency, rarest first.
3. Join the prefixes with the corpus's shingles. The window must be no longer than the document (length filter)
   and, once aligned by the shingle's offset, lie inside it (positional filter).
4. Fetch only the documents that still have a candidate and verify them word by word.

Words come from `split_words`; null or empty text has none, so it never matches. An item shorter than the window
size forms a single window. Duplicate items count once, and an item with a null id produces hits but is not listed
in `item_ids`. Every document row gets its own result, even with a null or duplicate id. Other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_mod,
    xxhash64,
    zip_with,
)

from tallyhouse.functions import alias_columns
from tallyhouse.llm.bloom import BloomFilter, bloom_anti_join
from tallyhouse.llm.columns import document_key, let, merge_spans, split_words
from tallyhouse.session import materialise


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination matching settings. `containment` is the fraction of a window's shingles that must match."""

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word at least, and containment lies above 0 and up to 1"
            )

    def shingles(self, window: Column) -> Column:
        """Return the number of shingles in a window. A window shorter than a shingle counts as one."""
        return greatest(size(window) - self.shingle_words + 1, lit(1))

    def may_miss(self, window: Column) -> Column:
        """Return the maximum number of a window's shingles that may be missing from a match."""
        return self.shingles(window) - ceil(
            F.round(self.shingles(window) * self.containment, 9)
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_words`, `n_hit`, `hit_spans` and the sorted `item_ids` that it matches.

    `benchmark` has the columns `item_id` and `text`. `hit_spans` are the word ranges (zero-based `start`,
    exclusive `end`) covered by any matched window, and `n_hit` is the number of words in them.
    """
    item_windows = _build_benchmark_windows(benchmark, overlap)
    texts = _select_keyed_texts(documents, id_column, text_column)
    word_counts, matches = _find_window_matches(texts, item_windows, overlap)

    span = struct("start", (col("start") + size("window")).alias("end"))
    matched_spans = matches.select("key", span.alias("span"))
    matched_items = (
        matches.select("key", "window")
        .distinct()
        .join(item_windows, "window")
        .select("key", "item_id")
    )
    hits_by_doc = matched_spans.unionByName(
        matched_items, allowMissingColumns=True
    ).groupBy("key")
    hits_by_doc = hits_by_doc.agg(
        *alias_columns(spans=collect_set("span"), items=collect_set("item_id"))
    )

    joined = word_counts.join(hits_by_doc, "key", "left").withColumn(
        "hit_spans", merge_spans(coalesce("spans", array()))
    )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("bigint"),
        lambda total, hit: total + hit["end"] - hit["start"],
    )
    return joined.select(
        col("key.id").alias(id_column),
        *alias_columns(n_words=col("n_words").cast("bigint"), n_hit=n_hit),
        "hit_spans",
        sort_array(coalesce("items", array())).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that match any benchmark window, leaving all columns unchanged."""
    texts = _select_keyed_texts(documents, id_column, text_column)
    _, matches = _find_window_matches(
        texts, _build_benchmark_windows(benchmark, overlap), overlap
    )
    return bloom_anti_join(
        documents, document_key(id_column, text_column), matches.select("key")
    )


def _select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        *alias_columns(key=document_key(id_column, text_column), text=col(text_column))
    )


def _runs(words: Column, length: int) -> Column:
    """Return all n-grams of `length` words. Shorter input yields a single n-gram of all its words."""

    def build_ngrams(word_array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(word_array) - length + 1, lit(1)))
        return transform(starts, lambda start: F.slice(word_array, start, length))

    return let(words, build_ngrams)


def _shingle_hashes(words: Column, lengths: Sequence[int]) -> Column:
    """Hash the shingle starting at each word, concatenating the results for all `lengths`. Words are hashed once."""

    def hash_shingles(word_hashes: Column, length: int) -> Column:
        def hash_shingle_at(shingle_hash: Column, index: Column) -> Column:
            for offset in range(1, length):
                next_hash = coalesce(get(word_hashes, index + offset), lit(0))
                shingle_hash = shingle_hash.bitwiseXOR(
                    shiftrightunsigned(next_hash, offset)
                )
            return shingle_hash

        return transform(word_hashes, hash_shingle_at)

    hashed_words = transform(words, lambda word: xxhash64(word))
    return let(
        hashed_words,
        lambda word_hashes: concat(
            *(hash_shingles(word_hashes, length) for length in lengths)
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    windows = benchmark.select(
        "item_id",
        explode(_runs(split_words("text"), overlap.window_words)).alias("window"),
    )
    return materialise(windows.filter(size("window") > 0).distinct())


def _find_window_matches(
    texts: DataFrame, item_windows: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts (`key`, `n_words`) and window matches (`key`, `start`, `window`)."""
    windows = item_windows.select("window").distinct()
    hashes = F.slice(
        _shingle_hashes(col("window"), [overlap.shingle_words]),
        1,
        overlap.shingles(col("window")),
    )
    length = least(size("window"), lit(overlap.shingle_words))
    shingles = materialise(
        windows.select(
            "window",
            length.alias("length"),
            posexplode(hashes).alias("offset", "shingle"),
        )
    )

    corpus_shingles = _scan(texts, shingles)
    postings = corpus_shingles.filter("is_known")
    start = col("position") - col("offset")
    window_size = size("window")
    length_filter = window_size <= col("n_words")
    position_filter = (start >= 0) & (start + window_size <= col("n_words"))
    joined = postings.join(
        _select_prefix_shingles(shingles, postings, overlap), "shingle"
    ).filter(length_filter & position_filter)
    candidates = joined.groupBy("key").agg(
        collect_set(struct(start.alias("start"), "window")).alias("candidates")
    )
    return corpus_shingles.filter("is_first").select(
        "key", "n_words"
    ), _verify_candidates(texts, materialise(candidates), overlap)


def _scan(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return shingles that pass the benchmark's Bloom filter (`is_known`), plus one `is_first` row per text.

    Only items shorter than a full shingle add extra shingle lengths, so there are few lengths to hash.
    """
    lengths = shingles.agg(collect_set("length")).first()[0] or [1]
    hashed = texts.select(
        "key", _shingle_hashes(split_words("text"), lengths).alias("hashes")
    )
    with_word_counts = hashed.withColumn(
        "n_words", (size("hashes") / len(lengths)).cast("int")
    )
    exploded = with_word_counts.select(
        "key", "n_words", posexplode_outer("hashes").alias("number", "shingle")
    )
    flagged = BloomFilter.of(shingles, "shingle").mark(exploded, "shingle", "is_known")
    filtered = flagged.withColumn("is_first", coalesce("number", lit(0)) == 0).filter(
        "is_known or is_first"
    )
    return materialise(
        filtered.withColumn("position", try_mod("number", "n_words")).drop("number")
    )


def _select_prefix_shingles(
    shingles: DataFrame, postings: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number allowed to be missing."""
    with_counts = shingles.join(postings.groupBy("shingle").count(), "shingle", "left")
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = with_counts.withColumn("rarer", row_number().over(by_frequency) - 1)
    prefixes = ranked.filter(
        (col("rarer") <= overlap.may_miss(col("window"))) & isnotnull("count")
    )
    return materialise(prefixes.select("shingle", "offset", "window"))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Verify candidates against the actual words, so hash collisions cannot cause false positives."""

    def is_contained(words: Column, candidate: Column) -> Column:
        window = candidate["window"]
        doc_slice = F.slice(words, candidate["start"] + 1, size(window))
        doc_shingles, window_shingles = (
            _runs(word_array, overlap.shingle_words)
            for word_array in (doc_slice, window)
        )
        n_missing = size(
            array_remove(
                zip_with(doc_shingles, window_shingles, lambda a, b: a == b), True
            )
        )
        return (doc_slice == window) | (n_missing <= overlap.may_miss(window))

    _, candidate_texts = BloomFilter.of(candidates, "key").split(texts, "key")
    verified = let(
        split_words("text"),
        lambda words: F.filter(
            "candidates", lambda candidate: is_contained(words, candidate)
        ),
    )
    return materialise(
        candidate_texts.join(candidates, "key").select("key", inline(verified))
    )
