"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two texts match if their 64-bit fingerprints are within a small Hamming distance, and groups are the connected
components of the match graph. When split into more blocks than the maximum distance, matching fingerprints must
share whole blocks, so the blocks serve as join keys and the distance is verified only within each bucket.

Fingerprints are deduplicated before comparison. Skewed buckets are split into chunks, with one row per chunk pair.
Each comparison emits a spanning forest instead of all matching pairs, which preserves connectivity.

Null or blank texts have fingerprint zero, which is matched like any other. Null ids are ignored when choosing a
group's smallest id. Other columns have no effect, regardless of their names. Empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, alias_columns
from tallyhouse.llm.batches import map_slices
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.columns import document_key, temp_column_name, null_to_empty
from tallyhouse.llm.exact_dedup import deduplicate_by_max
from tallyhouse.operators.graph import connected_components, compute_component_labels
from tallyhouse.operators.groups import aggregate_for_skew_join, with_group_totals
from tallyhouse.session import ship_package, materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CHUNK_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 18


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, `fingerprint`, `component_id` (the smallest id in its group) and `group_size`."""
    groups = _cluster_documents(
        documents, id_column, text_column, shingle_words, max_distance
    )
    return groups.select(
        col("key.id").alias(id_column), "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group, chosen by smallest id and then by smallest text hash.

    A Bloom filter lets documents without duplicates bypass the shuffle.
    """
    groups = _cluster_documents(
        documents, id_column, text_column, shingle_words, max_distance
    )
    members = materialise(
        groups.filter(col("group_size") > 1).select("key", "is_first")
    )
    key = document_key(id_column, text_column)
    duplicate_key_column = temp_column_name(documents, "other")
    singletons, candidates = BloomFilter.of(members, "key").split(documents, key)
    duplicate_keys = members.filter(~col("is_first")).select(
        col("key").alias(duplicate_key_column)
    )
    representatives = candidates.join(
        duplicate_keys, key == col(duplicate_key_column), "left_anti"
    )
    return singletons.union(
        deduplicate_by_max(representatives, key, largest=col(id_column))
    )


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint, by strict majority vote on each bit of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text_bytes, shingle_words)
            for text_bytes in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_slices(
        null_to_empty(text).cast("binary"), compute_fingerprints, "bigint"
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Given distinct `fingerprint` values, return edges (`a`, `b`) that preserve the match graph's components."""
    ship_package(fingerprints.sparkSession)
    masks = block_masks(
        fingerprints.count(), max_distance, bucket_size=max(chunk_size // 4, 1)
    )
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )

    skewed_buckets = aggregate_for_skew_join(
        bucketed, ["bucket"], chunks=ceil(F.count("*") / chunk_size)
    ).filter("chunks > 1")
    chunk_id = pmod(xxhash64("fingerprint"), coalesce("chunks", lit(1)))
    chunks = (
        bucketed.join(materialise(skewed_buckets), "bucket", "left")
        .groupBy("bucket", chunk_id.alias("chunk"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    left = chunks.toDF("bucket", "our_chunk", "ours")
    right = chunks.toDF("bucket", "their_chunk", "theirs")
    has_pairs = expr(
        "our_chunk < their_chunk or (our_chunk = their_chunk and size(ours) > 1)"
    )
    chunk_pairs = (
        left.join(right, "bucket")
        .filter(has_pairs)
        .hint("rebalance", "bucket", "our_chunk", "their_chunk")
    )
    # A retried task may produce a different forest. Materialise before any shuffle so attempts are never mixed.
    verify = partial(_verify_chunk_pairs, max_distance=max_distance)
    return materialise(
        chunk_pairs.select("ours", "theirs").mapInArrow(verify, "a bigint, b bigint")
    )


def block_masks(
    num_fingerprints: int, max_distance: int, bucket_size: int
) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` are equal under at least one mask.

    With `max_distance + k` blocks, at least k match, so each mask is a combination of k blocks. A larger k gives
    more but wider masks; k is increased until random collisions put at most `bucket_size` fingerprints in a bucket.
    For distance 4 and bucket size 256, that is 5 masks up to a million fingerprints, 15 up to 268 million and
    35 up to 34 billion.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(
            "max_distance must be from 0 to 31: unrelated texts differ in about 32 bits"
        )
    for blocks_per_mask in count(1):
        num_blocks = max_distance + blocks_per_mask
        blocks = [
            sum(1 << bit for bit in range(first_bit, 64, num_blocks))
            for first_bit in range(num_blocks)
        ]
        masks = [
            sum(combination) for combination in combinations(blocks, blocks_per_mask)
        ]
        if num_fingerprints <= bucket_size << min(mask.bit_count() for mask in masks):
            return np.array(masks, np.uint64).view(np.int64).tolist()


def _cluster_documents(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return `key`, `fingerprint`, `component_id`, `group_size` and `is_first` (the group's first key) per row."""
    key = document_key(id_column, text_column)
    fingerprinted = materialise(
        documents.select(
            *alias_columns(key=key, fingerprint=fingerprint(text_column, shingle_words))
        )
    )
    sort_key = struct(isnull("key.id").alias("lacks_id"), "key")
    fingerprint_stats = materialise(
        fingerprinted.groupBy("fingerprint").agg(
            *alias_columns(first=F.min(sort_key), size=F.count("*"))
        )
    )

    components = connected_components(
        build_similarity_edges(fingerprint_stats, max_distance), "a", "b"
    )
    duplicates = fingerprint_stats.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    duplicates = duplicates.filter("size > 1 or root is not null").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_group_totals(
        materialise(duplicates),
        ["root"],
        leader=F.min("first")["key"],
        total=F.sum("size"),
    )

    representative_key = coalesce("leader", "key")
    return fingerprinted.join(
        groups.select("fingerprint", "leader", "total"), "fingerprint", "left"
    ).select(
        "key",
        "fingerprint",
        *alias_columns(
            component_id=representative_key["id"],
            group_size=coalesce("total", lit(1)),
            is_first=representative_key == col("key"),
        ),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _verify_chunk_pairs(
    meetings: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints in each chunk pair and yield a spanning forest of the matches."""
    forests, num_buffered_edges = [], 0
    for batch in meetings:
        for left_chunk, right_chunk in zip(batch["ours"], batch["theirs"]):
            left = left_chunk.values.to_numpy()
            right = right_chunk.values.to_numpy()
            distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            i, j = np.nonzero((distance <= max_distance) & (distance > 0))
            if len(i):
                forests.append(
                    _build_spanning_forest(
                        np.concatenate([left, right]), i, j + len(left)
                    )
                )
                num_buffered_edges += len(forests[-1])
            if num_buffered_edges >= _EDGE_BATCH_SIZE:
                yield _merge_forests(forests)
                forests, num_buffered_edges = [], 0
    if forests:
        yield _merge_forests(forests)


def _build_spanning_forest(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return at most one edge per node, preserving the connectivity of the edges between indices `src` and `dst`."""
    edges = np.column_stack(
        [nodes, nodes[compute_component_labels(src, dst, len(nodes))]]
    )
    return edges[edges[:, 0] != edges[:, 1]]


def _merge_forests(forests: list[np.ndarray]) -> pa.RecordBatch:
    nodes, indices = np.unique(np.concatenate(forests), return_inverse=True)
    src, dst = _build_spanning_forest(nodes, *indices.reshape(-1, 2).T).T
    return pa.record_batch({"a": src, "b": dst})
