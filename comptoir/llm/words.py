"""Vectorized word tokenization for blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comptoir.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    hash_spans,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    flatten_texts,
)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for :func:`in_class`."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


def in_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


class Words:
    """The words in each of ``texts``, tokenized on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.data, self.text_bounds = flatten_texts(texts)

    @cached_property
    def in_word(self) -> np.ndarray:
        """Boolean mask of the bytes that belong to a word."""
        return in_class(self.data, NOT_SPACE)

    @cached_property
    def _joined(self) -> np.ndarray:
        """Boolean mask of the byte boundaries that fall inside a word."""
        is_interior = np.zeros(len(self.data) + 1, bool)
        is_interior[1:-1] = self.in_word[:-1] & self.in_word[1:]
        is_interior[self.text_bounds] = False
        return is_interior

    @cached_property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return np.flatnonzero(self.in_word & ~self._joined[:-1])

    @cached_property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return np.flatnonzero(self.in_word & ~self._joined[1:]) + 1

    @cached_property
    def bounds(self) -> np.ndarray:
        """The offsets that delimit each text in the word arrays."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and first word index of each ``size``-word shingle, and the shingle offsets of each text.

        A text with at least one word but fewer than ``size`` produces a single shingle of all its words.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        start_idx = concat_ranges(self.bounds[:-1], shingle_counts)
        text_ends = np.repeat(self.bounds[1:], shingle_counts)
        hashes = self.hashes[start_idx]
        for offset in range(1, size):
            next_hashes = self.hashes.take(start_idx + offset, mode="clip") * (
                start_idx + offset < text_ends
            )
            hashes = hashes * GOLDEN_GAMMA + next_hashes
        return mix64(hashes), start_idx, counts_to_offsets(shingle_counts)

    def of_texts(self, mask: np.ndarray) -> Words:
        """Return the words of the texts selected by ``mask``, reusing any cached hashes."""
        subset = Words(self.texts.filter(mask))
        if "hashes" in vars(self):
            subset.hashes = self.hashes[np.repeat(mask, np.diff(self.bounds))]
        return subset


class CachedWordFunction:
    """Memoize an expensive vectorized function so that it is evaluated once per distinct word.

    The ``capacity`` most recently computed words are cached between calls. When part of a broadcast
    variable, the cache persists across all tasks run by the same Python worker.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ) -> None:
        self._compute, self._capacity = func, capacity
        self._words = pa.array([], pa.string())
        self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string())
        match_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1, np.int32)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        cache_misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))

        new_results = self._compute(cache_misses)
        results = (
            new_results
            if self._results is None
            else pa.concat_arrays([self._results, new_results])
        )
        self._words = pa.concat_arrays([self._words, cache_misses])[-self._capacity :]
        self._results = results[-self._capacity :]
        return results.take(cache_idx[encoded.indices.to_numpy()])
