"""Two-pass exact deduplication with a Bloom filter.

The first pass builds a filter of hashes that may occur more than once. The second probes it: rows not in the
filter are unique and skip the shuffle, so only candidate duplicates are shuffled and compared by SHA-256.

Texts are duplicates if they are byte-identical after `normalise`, which defaults to the identity. Null text is
treated as empty. The row with the largest id in each duplicate group is kept, and null ids rank lowest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, xxhash64

from tallyhouse.llm.bloom import MAX_WORDS, BloomFilter
from tallyhouse.llm.columns import sha256, null_to_empty
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.session import materialise


def _identity(text: Column) -> Column:
    return text


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = _identity,
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return each row's id, `keep_id` (the id retained for its group), `group_size`, `kept` and `text_sha256`.

    Other columns are ignored. Identical rows all count towards `group_size` and are all `kept` if their id is the
    largest. The text is read once; both passes run over its digests. Empty input yields an empty result.
    """
    digest = sha256(normalise(null_to_empty(text_column)))
    digests = materialise(
        documents.select(col(id_column).alias("id"), digest.alias("text_sha256"))
    )
    unique, candidates = BloomFilter.of_repeats(
        digests, "text_sha256", filter_words
    ).split(digests, "text_sha256")
    singletons = unique.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("bigint")}
    )
    grouped = with_group_totals(
        candidates, ["text_sha256"], keep_id=F.max("id"), group_size=count("*")
    )
    is_kept = col("id").eqNullSafe(col("keep_id"))
    return singletons.unionByName(grouped).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = _identity,
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Keep exactly one row per distinct text, even among identical rows, leaving all columns unchanged."""
    text = normalise(null_to_empty(text_column))
    unique, candidates = BloomFilter.of_repeats(documents, text, filter_words).split(
        documents, text
    )
    return unique.union(
        deduplicate_by_max(candidates, sha256(text), largest=col(id_column))
    )


def deduplicate_by_max(df: DataFrame, group_key: Column, largest: Column) -> DataFrame:
    """Keep the row with the maximum value of `largest` per group, deduplicating map-side before the shuffle.

    Ties are broken by a hash of the whole row, so the result does not depend on partitioning.
    """
    packed = df.select(
        group_key.alias("group"), largest.alias("value"), struct("*").alias("row")
    )
    tiebreaker = xxhash64(col("row").cast("string"))
    return first_per_key(packed, ["group"], [desc("value"), tiebreaker]).select("row.*")
