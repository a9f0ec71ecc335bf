"""Linear-time byte-level byte pair encoding (BPE) and decoding.

Standard BPE repeatedly merges the lowest-ranked adjacent pair, which is slow on long pre-tokenized pieces.
However, a token sequence is the BPE encoding if and only if every adjacent pair is compatible: re-encoding the
pair's bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This
module uses an Aho-Corasick automaton to find the longest token starting at each byte, then greedily picks the
longest compatible token from left to right, backtracking when there is none. Every prefix has a unique encoding,
so each match is tried at most once.

The automaton matches strings, so bytes are represented as Latin-1 characters.
"""

import base64
import os
import sys
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size

from tallyhouse.functions import ColumnOrName, to_column
from tallyhouse.llm.batches import map_slices, sanitize_utf8
from tallyhouse.llm.columns import temp_column_name

# Pre-tokenization pattern: English contractions, words, numbers, symbols and whitespace. Tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# These limits cap the caches at about 50 MB per worker.
_REMEMBERED_PIECES = 1 << 18
_REMEMBERED_PAIRS = 1 << 16
_REMEMBERED_HISTORIES = 1 << 14
_MAX_CACHED_LENGTH = 32

_LIST_CHUNK_SIZE = 1 << 16
_NO_TOKEN = -1
_NO_MERGE_RANK = sys.maxsize


class _BoundedCache[Key, Value](dict[Key, Value]):
    """A dict that computes missing values and caches up to `max_size` entries whose keys pass `should_cache`."""

    def __init__(
        self,
        compute: Callable[[Key], Value],
        max_size: int,
        should_cache: Callable[[Key], bool] | None = None,
    ):
        self._compute = compute
        self._most = max_size
        self._worth_keeping = should_cache

    def __missing__(self, key: Key) -> Value:
        value = self._compute(key)
        if self._worth_keeping is None or self._worth_keeping(key):
            if len(self) >= self._most:
                # Frequent keys tend to be seen first, so evict the newest quarter of the entries.
                for _ in range(self._most // 4):
                    self.popitem()
            self[key] = value
        return value


class Codec:
    """In-process BPE encoder and decoder. Each line of `rank_file` holds a Base64-encoded token and its rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._id_count = max(self._ranks.values()) + 1
        self._spelling, self._next_shorter = [""] * self._id_count, [
            _NO_TOKEN
        ] * self._id_count
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            prefixes = (token[:length] for length in reversed(range(1, len(token))))
            self._next_shorter[rank] = next(
                (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
                _NO_TOKEN,
            )
            self._spelling[rank] = token
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._bytes = pa.array(
            [token.encode("latin-1") or None for token in self._spelling], pa.binary()
        )

        self._pattern = regex.compile(pattern)
        self._packed_ids = _BoundedCache(
            self._encode_piece,
            _REMEMBERED_PIECES,
            lambda key: len(key) <= _MAX_CACHED_LENGTH,
        )
        self._compatible = _BoundedCache(self._survive_merging, _REMEMBERED_PAIRS)
        self._history = _BoundedCache(self._merge_alone, _REMEMBERED_HISTORIES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed, offsets = bytearray(), [0]
        for text in texts.to_pylist():
            for pieces in self._pieces(text):
                packed += b"".join(map(self._packed_ids.__getitem__, pieces))
            offsets.append(len(packed) // 4)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(packed, np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is null or out of vocabulary."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._id_count)
        )
        tokens = self._bytes.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens),
            b"",
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _pieces(self, text: str) -> Iterable[Sequence[str]]:
        """Pre-tokenize text into batches of pieces. `findall` is faster, but uses too much memory on long texts."""
        if len(text) <= _LIST_CHUNK_SIZE and not self._pattern.groups:
            return [self._pattern.findall(text, concurrent=False)]
        return batched(
            (match[0] for match in self._pattern.finditer(text)), _LIST_CHUNK_SIZE
        )

    def _encode_piece(self, piece: str) -> bytes:
        """Return the token ids of a piece as packed 32-bit integers."""
        data = piece.encode().decode("latin-1")
        return array(
            "i", [self._ranks[data]] if data in self._ranks else self._backtrack(data)
        ).tobytes()

    def _backtrack(self, data: str) -> list[int]:
        # The automaton scans in reverse, so positions count from the last byte. It yields the longest match first.
        longest_match = [_NO_TOKEN] * len(data)
        for pos, token in self._automaton.iter(data[::-1]):
            if longest_match[pos] == _NO_TOKEN:
                longest_match[pos] = token

        id_to_token = self._spelling
        next_shorter = self._next_shorter
        compatible = self._compatible
        id_count = self._id_count
        token_ids, pos = [_NO_TOKEN], len(data) - 1
        while pos >= 0:
            if (token := longest_match[pos]) == _NO_TOKEN:
                pos += len(id_to_token[token_ids.pop()])
                continue
            longest_match[pos] = next_shorter[token]
            if compatible[token_ids[-1] * id_count + token]:
                token_ids.append(token)
                pos -= len(id_to_token[token])
        return token_ids[1:]

    def _survive_merging(self, packed_pair: int) -> bool:
        """Check whether re-encoding the bytes of two adjacent tokens yields the same two tokens.

        The two sides merge independently unless the pair across their boundary ever has the lowest rank.
        Both ids are packed into one integer to save cache memory. The left id is `_NO_TOKEN` at the start of a piece.
        """
        left, right = divmod(packed_pair, self._id_count)
        left_states = self._history[left]
        right_states = self._history[right]
        i = 0
        j = 0
        if right_states[-1][1] != self._spelling[right]:
            return False
        while left != _NO_TOKEN:
            (left_rank, _, left_last), (right_rank, right_first, _) = (
                left_states[i],
                right_states[j],
            )
            if (
                left_rank
                > self._ranks.get(left_last + right_first, _NO_MERGE_RANK)
                <= right_rank
            ):
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank != _NO_MERGE_RANK:
                i += 1
            else:
                break
        return True

    def _merge_alone(self, token: int) -> list[tuple[int, str, str]]:
        """Run BPE on one token's bytes and return (next merge rank, first part, last part) for each step."""
        parts = [""] if token == _NO_TOKEN else list(self._spelling[token])
        ranks = self._ranks
        states = []
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            rank, index = min(merges)
            states.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [self._spelling[rank]]
        return [*states, (_NO_MERGE_RANK, parts[0], parts[-1])]


# Python workers are reused across tasks, so each builds the automaton once and keeps its caches warm.
_get_codec = lru_cache(maxsize=2)(Codec)


@dataclass(frozen=True)
class Tokenizer:
    """BPE column functions for one vocabulary. Special token strings are encoded as ordinary text."""

    rank_file: Broadcast
    pattern: str

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load and broadcast a `.tiktoken` rank file. The file only needs to exist on the driver."""
        with open(path, "rb") as rank_file:
            return cls(spark.sparkContext.broadcast(rank_file.read()), pattern)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids without truncation. Null or empty text yields an empty array."""
        return map_slices(
            sanitize_utf8(text), lambda texts: self._codec().encode(texts), "array<int>"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. A null array is treated as empty; an unknown id makes the result null."""
        token_ids = coalesce(to_column(ids), F.array()).cast("array<int>")
        return map_slices(
            token_ids, lambda id_lists: self._codec().decode(id_lists), "binary"
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of `token_ids` and `decoded` bytes."""
        return_type = "token_ids array<int>, decoded binary"
        return map_slices(
            sanitize_utf8(text),
            lambda texts: self._codec().round_trip(texts),
            return_type,
        )

    def _codec(self) -> Codec:
        return _get_codec(self.rank_file.value, self.pattern)


def tokenize(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and the `decoded` bytes, replacing any existing columns with these names.

    Rows are encoded independently, including duplicates, without a shuffle. Null text is treated as empty.
    """
    temp_column = temp_column_name(documents, "round_trip")
    ids = col(temp_column)["token_ids"]
    decoded = col(temp_column)["decoded"]
    new_columns = {
        "token_ids": ids,
        "n_tokens": size(ids).cast("bigint"),
        "decoded": decoded,
    }
    return (
        documents.withColumn(temp_column, tokenizer.round_trip(text_column))
        .withColumns(new_columns)
        .drop(temp_column)
    )
