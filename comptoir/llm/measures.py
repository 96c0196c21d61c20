"""Text quality metrics, computed lazily and vectorized over a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow.compute as pc

from comptoir.llm.arrays import (
    GOLDEN_GAMMA,
    count_per_run,
    hash_spans,
    is_duplicated,
    offsets_to_parent_indices,
    find_run_offsets,
)
from comptoir.llm.words import Words, byte_class, in_class

PASSAGE_WORDS = 8

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
# UTF-8 lead bytes of non-ASCII characters, excluding the symbol, punctuation and emoji blocks.
_OTHER_LETTERS = bytes(set(range(0xC3, 0xF0)) - {0xE2})
_LETTERS = byte_class(_UPPER + _LOWER + _OTHER_LETTERS)


class TextMeasures:
    """Cached :data:`MEASURES` for a batch of texts, keyed by name. Each is an array with one count per text."""

    def __init__(
        self, words: Words, known: dict[str, np.ndarray] | None = None
    ) -> None:
        self._words, self._known = words, known or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self._words).astype(np.int64)
        return self._known[name]

    def take(self, names: Iterable[str]) -> dict[str, np.ndarray]:
        """Return the requested measures, keyed by name."""
        return {name: self[name] for name in names}

    def ratio(self, name: str, denominator: str) -> np.ndarray:
        """Divide one measure by another, treating a zero denominator as one."""
        return self[name] / np.maximum(self[denominator], 1)

    def of_texts(self, mask: np.ndarray) -> TextMeasures:
        """Return the measures for the texts selected by ``mask``, preserving cached values."""
        return TextMeasures(
            self._words.of_texts(mask),
            {name: values[mask] for name, values in self._known.items()},
        )


def _make_byte_counter(byte_values: bytes) -> Callable[[Words], np.ndarray]:
    target_class = byte_class(byte_values)
    return lambda words: count_per_run(
        in_class(words.data, target_class), words.text_bounds
    )


def _make_regex_counter(pattern: str) -> Callable[[Words], np.ndarray]:
    return lambda words: pc.count_substring_regex(words.texts, pattern).to_numpy()


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index so that equal items only match within the same text."""
    return hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA


def _count_distinct_per_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_indices = offsets_to_parent_indices(offsets)
    keys = _salt_hashes_by_text(hashes, text_indices)
    order = np.argsort(keys)
    return np.bincount(
        text_indices[order[find_run_offsets(keys[order])[:-1]]],
        minlength=len(offsets) - 1,
    )


def _find_line_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end positions of lines containing a word, and each text's offsets into those arrays."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_bounds[1:], newlines]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    return (
        starts[has_word],
        ends[has_word],
        np.searchsorted(starts[has_word], words.text_bounds),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    starts, ends, offsets = _find_line_spans(words)
    return np.diff(offsets) - _count_distinct_per_text(
        hash_spans(words.data, starts, ends), offsets
    )


def _count_words_in_repeated_passages(words: Words) -> np.ndarray:
    hashes, starts, offsets = words.shingles(PASSAGE_WORDS)
    repeated_starts = starts[
        is_duplicated(_salt_hashes_by_text(hashes, offsets_to_parent_indices(offsets)))
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for i in range(PASSAGE_WORDS):
        is_repeated[repeated_starts + i] = True
    return count_per_run(is_repeated, words.bounds)


def _count_consecutive_duplicate_words(words: Words) -> np.ndarray:
    keys = _salt_hashes_by_text(words.hashes, words.text_of)
    return count_per_run(keys[:-1] == keys[1:], words.bounds)


def _count_words_without_letters(words: Words) -> np.ndarray:
    return count_per_run(
        ~np.logical_or.reduceat(in_class(words.data, _LETTERS), words.starts),
        words.bounds,
    )


MEASURES: dict[str, Callable[[Words], np.ndarray]] = {
    "n_words": lambda words: np.diff(words.bounds),
    "word_chars": lambda words: count_per_run(
        words.in_word & ((words.data & 0xC0) != 0x80), words.text_bounds
    ),
    "n_symbols": _make_byte_counter(b"#*$%&|<>"),
    "n_punctuation": _make_byte_counter(string.punctuation.encode()),
    "n_digits": _make_byte_counter(string.digits.encode()),
    "n_capitals": _make_byte_counter(_UPPER),
    "n_lines": lambda words: np.diff(_find_line_spans(words)[2]),
    "n_dup_lines": _count_duplicate_lines,
    "n_bullet_lines": _make_regex_counter(r"(?m)^[ \t]*[-*•‣◦] .*"),
    "n_ellipsis_lines": _make_regex_counter(r"(?m)(?:\.\.\.|…)[ \t\r]*$"),
    "n_repeat_words": _count_words_in_repeated_passages,
    "n_stuttered_words": _count_consecutive_duplicate_words,
    "n_unlettered_words": _count_words_without_letters,
}
