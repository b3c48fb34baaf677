"""Byte-level BPE encoding and decoding by monoid tree reduction.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. A byte
string is therefore encoded by encoding each half and joining the results, and a join only needs to
re-encode the tokens near the boundary.

One invariant determines how many. A token sequence is the encoding of its bytes if and only if
every adjacent pair is unchanged when re-encoded in isolation: the first merge to cross a boundary
in the full sequence would also be the best merge within that pair. A join thus re-encodes a window
around the boundary and doubles it until the pairs at both edges pass this check. Tokens outside the
window are then provably final. Merges never cross the boundaries produced by the split pattern, so
those pieces are simply concatenated.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from examsieve.llm.execution import with_row_results
from examsieve.llm.rows import to_utf8_bytes

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenizes text into pieces that are encoded separately. Must match the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 4
# Words, their halves and boundary windows repeat, so tasks cache short ones. Limits are per cache.
CACHE_MAX_ENTRIES = 200_000
CACHE_MAX_KEY_LENGTH = 32

TokenIds = tuple[int, ...]


class Tokenizer:
    """Encodes and decodes columns using a vocabulary broadcast once to the executors.

    ``ranks_file`` is in tiktoken format, with a base64 token and its rank on each line. It only
    needs to exist on the driver, and defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``.

    Each input row produces one output row, so duplicates are preserved and empty input gives empty
    output. Result columns replace input columns of the same name. Text is never truncated, null
    text is treated as empty, and special token strings are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        self._ranks = spark.sparkContext.broadcast(read_ranks(path))
        self._pattern = pattern

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token ids of each text."""
        return self._apply(
            docs,
            to_utf8_bytes(text_col),
            "ids array<int>",
            lambda c, data: (c.encode(data),),
        )

    def count(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``n_tokens`` column without sending the token ids back to the JVM."""
        return self._apply(
            docs,
            to_utf8_bytes(text_col),
            "n_tokens long",
            lambda codec, data: (len(codec.encode(data)),),
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add ``decoded`` bytes; null if the array is null or contains a null or unknown id."""
        return self._apply(
            df, col(ids_col), "decoded binary", lambda c, ids: (c.decode(ids),)
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids`` and ``decoded`` by encoding and then decoding in a single Python worker."""

        def encode_decode(codec: Codec, data: bytes) -> tuple:
            ids = codec.encode(data)
            return ids, codec.decode(ids)

        return self._apply(
            docs,
            to_utf8_bytes(text_col),
            "ids array<int>, decoded binary",
            encode_decode,
        )

    def _apply(
        self, df: DataFrame, input_col, result_ddl: str, func: Callable
    ) -> DataFrame:
        ranks, pattern = self._ranks, self._pattern

        def make_row_func() -> Callable:
            codec = Codec(ranks.value, pattern)
            return lambda value: func(codec, value)

        return with_row_results(df, input_col, result_ddl, make_row_func)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ranks file, which must cover all single bytes."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no token."
        )
    return ranks


class Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._bytes_of = dict(zip(ranks.values(), ranks)).__getitem__
        # Without concurrent=False, the matcher releases the GIL for every piece.
        self._split = partial(regex.compile(pattern).findall, concurrent=False)
        self._pieces = _BoundedCache(self._encode_piece)
        self._halves = _BoundedCache(self._reduce)
        self._redone = _BoundedCache(
            lambda ids: merge_by_rank(self._concatenate(ids), ranks)
        )

    def encode(self, data: bytes) -> list[int]:
        """Encode bytes as token ids. Invalid UTF-8 is preserved and treated as punctuation."""
        pieces = self._split(data.decode(errors="surrogateescape"))
        return list(chain.from_iterable(map(self._pieces.__getitem__, pieces)))

    def decode(self, ids: Sequence[int] | None) -> bytes | None:
        """Decode token ids to bytes; return None if ``ids`` is None or has an unknown id."""
        try:
            return None if ids is None else self._concatenate(ids)
        except KeyError:
            return None

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine two encodings into that of their concatenated bytes (the monoid product)."""
        cache, width = self._redone, 1
        while window := cache[left[-width:] + right[:width]]:
            if (
                width >= len(left)
                or cache[edge := (left[-width - 1], window[0])] == edge
            ):
                if (
                    width >= len(right)
                    or cache[edge := (window[-1], right[width])] == edge
                ):
                    break
            width *= 2
        return left[:-width] + window + right[width:]

    def _encode_piece(self, piece: str) -> TokenIds:
        data = piece.encode(errors="surrogateescape")
        token_id = self._ranks.get(data)
        return self._reduce(data) if token_id is None else (token_id,)

    def _reduce(self, data: bytes) -> TokenIds:
        if len(data) <= LEAF_BYTES:
            return merge_by_rank(data, self._ranks)
        middle = len(data) // 2
        if middle > CACHE_MAX_KEY_LENGTH:
            # A long run of one byte merges in powers of two; any other split would misalign it all.
            middle = 1 << (middle - 1).bit_length()
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def _concatenate(self, ids: Sequence[int], leaf_size: int = 1024) -> bytes:
        if len(ids) <= leaf_size:
            return b"".join(map(self._bytes_of, ids))
        middle = len(ids) // 2
        return self._concatenate(ids[:middle]) + self._concatenate(ids[middle:])


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> TokenIds:
    """Encode a leaf or window with standard BPE: merge the lowest-ranked pair, leftmost first."""
    size = len(data)
    # ends[i] is the end offset of the token starting at byte i, or 0 once merged into another.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    pairs = [(ranks.get(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if ends[start] != boundary or ends[boundary] != end:
            continue
        ends[start], ends[boundary], previous[end] = end, 0, start
        if start and (rank := ranks.get(data[previous[start] : end])) is not None:
            heapq.heappush(heap, (rank, previous[start], start, end))
        if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return tuple([ranks[data[start:end]] for start, end in enumerate(ends) if end])


class _BoundedCache(dict):
    """Memoizes a function for short keys, evicting all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= CACHE_MAX_KEY_LENGTH:
            if len(self) >= CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value
