"""Bitsets for mostly consecutive integers, stored as one row per 64-bit word (index `word`, mask `bits`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright

from tallyhouse.sources.tables import materialise_with_metrics

# Maximum number of words to broadcast: 64 MB of raw values, covering up to 256 million rows.
BROADCAST_WORDS = 4_000_000


def word_index(column: str) -> Column:
    """Return the index of the word that holds the bit for the integer in `column`."""
    return shiftright(column, 6)


def build_bitset(df: DataFrame, column: str, per: Sequence[str] = ()) -> DataFrame:
    """Build a bitset of the integers in `column`, grouped by the `per` columns."""
    bit_mask = expr(f"shiftleft(1L, int({column} & 63))")
    return df.groupBy(*per, word_index(column).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )


def count_set_bits_from(column: str) -> Column:
    """Count the word's set bits at or above the position of the integer in `column`."""
    return expr(f"bit_count(shiftrightunsigned(bits, int({column} & 63)))")


def bitset_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` to `keys_df` on the integer column `key`.

    Far more surrogate keys fit in a broadcast as a bitset than as rows, which avoids shuffling `df`.
    """
    bitset, metrics = materialise_with_metrics(build_bitset(keys_df, key))
    strategy = (
        "broadcast" if metrics["row_count"] <= BROADCAST_WORDS else "shuffle_merge"
    )
    is_member = (word_index(key) == col("word")) & expr(
        f"getbit(bits, int({key} & 63)) = 1"
    )
    return df.join(bitset.hint(strategy), is_member, "left_semi")
