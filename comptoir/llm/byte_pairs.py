"""Byte-level BPE encoding and decoding.

Instead of encoding one word at a time, each task concatenates the distinct words in its part of the corpus
and applies the vocabulary's merges to all of them in rank order, as in training. An inverted index maps each
token pair to its positions, so a merge touches only its own occurrences and their neighbours. No shuffle is
needed because a word's tokens do not depend on the other words in the batch.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.arrays import (
    BATCH_BYTES,
    iter_block_ranges,
    counts_to_offsets,
    list_array,
    broadcast_with_code,
    apply_text_udf,
    concat_ranges,
    find_run_offsets,
    struct_array,
    flatten_texts,
)
from comptoir.llm.tables import with_struct_fields
from comptoir.llm.words import CachedWordFunction

# Pre-tokenisation pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_BATCH = 1 << 20
_WORD_CACHE_SIZE = 500_000
_SENTINEL = -1


class Vocabulary:
    """A trained byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _SENTINEL)]
        ).T.copy()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file with a base64 token and its rank on each line. Only the driver needs access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _SENTINEL)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column with the encoded text. Each match of ``pattern`` is encoded independently.

    Special tokens are treated as ordinary text. Every row is encoded in full, including duplicates and rows
    without an id. Empty or null text gives an empty array. An existing ``token_ids`` column is replaced, and
    empty input gives an empty result.
    """
    encoder = _make_encoder(docs.sparkSession, vocabulary, pattern)
    return docs.withColumn(
        "token_ids", apply_text_udf(encoder, "text", "array<int>", BATCH_BYTES)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null if the ids are null or any is unknown."""
    broadcast_tokens = broadcast_with_code(df.sparkSession, vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, broadcast_tokens.value)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in a single UDF, using one Python worker per task instead of two."""
    encoder = _make_encoder(docs.sparkSession, vocabulary, pattern)
    broadcast_tokens = broadcast_with_code(docs.sparkSession, vocabulary.tokens)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return struct_array(
            token_ids=ids, decoded=_decode_token_ids(ids, broadcast_tokens.value)
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            round_trip, "text", "token_ids array<int>, decoded binary", BATCH_BYTES
        ),
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, pattern: str
) -> Callable[[pa.Array], pa.Array]:
    cache = broadcast_with_code(
        spark,
        CachedWordFunction(
            lambda words: apply_merges(words, vocabulary), _WORD_CACHE_SIZE
        ),
    )

    def encode_block(texts: pa.Array) -> pa.Array:
        split_words = regex.compile(pattern).findall
        words = [pa.array(split_words(text.as_py()), pa.string()) for text in texts]
        ids = cache.value(pa.concat_arrays(words))
        return list_array(
            ids.values, ids.offsets.to_numpy()[counts_to_offsets(list(map(len, words)))]
        )

    return encode_block


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    texts = [tokens[:0]]
    for start, end in iter_block_ranges(lengths, _TOKENS_PER_BATCH):
        ids = id_lists[start:end].flatten().fill_null(_SENTINEL).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        texts.append(
            pc.binary_join(
                list_array(token_bytes, counts_to_offsets(lengths[start:end])), b""
            )
        )
    return pc.if_else(id_lists.is_valid(), pa.concat_arrays(texts), None)


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply the BPE merges in rank order and return the token ids of each word."""
    data, offsets = flatten_texts(words)
    # Store all words in one doubly linked list, with sentinels around each word to prevent merges across words.
    tokens = np.insert(vocabulary.byte_ids[data], offsets, _SENTINEL)
    prev_pos = np.arange(-1, len(tokens) - 1, dtype=np.int32)
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    pair_index = _PairIndex(len(tokens))
    for start in range(0, len(tokens) - 1, _TOKENS_PER_BATCH):
        positions = prev_pos[1:][start : start + _TOKENS_PER_BATCH]
        pair_index.enter(
            positions, vocabulary.merged(tokens[positions], tokens[positions + 1])
        )

    for rank, left in pair_index.in_rank_order():
        left = _select_non_overlapping_pairs(left, next_pos)
        right = next_pos[left]
        tokens[left], tokens[right] = rank, _SENTINEL
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        pair_index.remove(right)
        affected = np.concatenate([prev_pos[left], left])
        pair_index.enter(
            affected, vocabulary.merged(tokens[affected], tokens[next_pos[affected]])
        )

    token_positions = np.flatnonzero(tokens != _SENTINEL)
    return list_array(
        tokens[token_positions],
        np.searchsorted(token_positions, offsets + np.arange(len(offsets))),
    )


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair in runs of a repeated token, such as ``aaaa``, as overlapping pairs cannot both merge."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    run_lengths = np.diff(np.flatnonzero(np.concatenate([[True], ~overlaps, [True]])))
    return positions[concat_ranges(0, run_lengths) % 2 == 0]


class _PairIndex:
    """An inverted index from token pairs, keyed by merge rank, to their start positions."""

    def __init__(self, size: int) -> None:
        self._rank_at = np.full(size, _SENTINEL, np.int32)
        self._places: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs that now start at ``positions``. Earlier entries for those positions become stale."""
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _SENTINEL) :]
        positions, ranks = positions[order], ranks[order]
        offsets = find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._places:
                heapq.heappush(self._due, rank)
            self._places.setdefault(rank, []).append(positions[start:end])

    def remove(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = _SENTINEL

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each rank with its sorted positions, lowest rank first, including entries added during iteration."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._places.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                yield rank, positions[find_run_offsets(positions)[:-1]]
