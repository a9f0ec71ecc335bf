"""DataFrame-backed Bloom filters for pre-filtering rows before a shuffle.

A key's hash selects one 64-bit word and a few bits within it, so a probe is a single broadcast join. Only
non-zero words are stored, up to `MAX_WORDS`, which bounds the broadcast size.
A saturated filter has a higher false positive rate. Callers then shuffle more rows, but results remain exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.columns import temp_column_name
from tallyhouse.session import materialise

# 268 million bits, enough for 20 million keys at a false positive rate of about 1%.
MAX_WORDS = 1 << 22

# Offsets in the hash from which a key's bit positions are read. The low-order bits select the word.
_HASH_SHIFTS = (58, 52, 46)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. `words` has columns `word` (an index below `size`) and `bits`. `size` is a power of 2."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: ColumnOrName, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key in `df`."""
        hashes_df = df.select(xxhash64(key).alias("hash"))
        return cls._from_bits(
            hashes_df.select("hash", _hash_mask(col("hash")).alias("bits")), max_words
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: ColumnOrName, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every duplicate key in `df`.

        Keys are first added to a counting Bloom filter with at least 64 cells per row. The counting filter stays
        distributed, and counts are aggregated map-side before the shuffle. Cells with a count above one
        then become the set bits of the result.
        """
        num_words = 1 << df.count().bit_length()
        cells_df = df.select(xxhash64(key).alias("hash")).select(
            _word_index(col("hash"), num_words).alias("word"),
            explode(array(*_bit_positions(col("hash")))).alias("cell"),
        )
        duplicate_cells_df = (
            cells_df.groupBy("word", "cell").count().filter(col("count") > 1)
        )
        bits_df = duplicate_cells_df.select(
            col("word").alias("hash"), _single_bit_mask(col("cell")).alias("bits")
        )
        return cls._from_bits(bits_df, min(num_words, max_words))

    @classmethod
    def _from_bits(cls, bits_df: DataFrame, max_words: int) -> BloomFilter:
        num_words = 1 << (max_words.bit_length() - 1)
        words_df = bits_df.groupBy(
            _word_index(col("hash"), num_words).alias("word")
        ).agg(bit_or("bits").alias("bits"))
        return cls(materialise(words_df), num_words)

    def mark(self, df: DataFrame, key: ColumnOrName, output_col: str) -> DataFrame:
        """Add boolean `output_col`: true if the key might be in the filter, false if it is definitely absent."""
        hash_col, word_col, bits_col = (
            temp_column_name(df, base_name) for base_name in ("hash", "word", "bits")
        )
        joined_df = df.withColumn(hash_col, xxhash64(key)).join(
            broadcast(self.words.toDF(word_col, bits_col)),
            _word_index(col(hash_col), self.size) == col(word_col),
            "left",
        )
        mask = _hash_mask(col(hash_col))
        return joined_df.withColumn(
            output_col, col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        ).drop(hash_col, word_col, bits_col)

    def split(self, df: DataFrame, key: ColumnOrName) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (definite non-matches, possible matches) without a shuffle."""
        candidate_col = temp_column_name(df, "possible")
        flagged_df = self.mark(df, key, candidate_col)
        return flagged_df.filter(~col(candidate_col)).drop(
            candidate_col
        ), flagged_df.filter(col(candidate_col)).drop(candidate_col)


def bloom_anti_join(
    df: DataFrame, key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Anti-join `df` against the single-column `excluded_keys_df`, shuffling only the Bloom filter matches."""
    key_col = temp_column_name(df, "unwanted")
    distinct_keys_df = materialise(excluded_keys_df.toDF(key_col).distinct())
    unmatched_df, candidates_df = BloomFilter.of(distinct_keys_df, key_col).split(
        df, key
    )
    return unmatched_df.union(
        candidates_df.join(distinct_keys_df, key == col(key_col), "left_anti")
    )


def _word_index(key_hash: Column, num_words: int) -> Column:
    return key_hash.bitwiseAND(num_words - 1)


def _bit_positions(key_hash: Column) -> list[Column]:
    return [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_SHIFTS
    ]


def _single_bit_mask(number: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), number)


def _hash_mask(key_hash: Column) -> Column:
    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        map(_single_bit_mask, _bit_positions(key_hash)),
    )
