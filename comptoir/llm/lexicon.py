"""Fuzzy matching of words against a lexicon by intersecting Levenshtein automata with a trie."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comptoir.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    flatten_texts,
)

# Minimum word lengths at which one and two edits are allowed, respectively.
EDIT_LENGTHS = (4, 8)
MAX_EDITS = len(EDIT_LENGTHS)
# An automaton's states are packed into one 64-bit integer, which limits the term length.
MAX_TERM_CHARS = 63 - MAX_EDITS
_WORDS_PER_TRAVERSAL = 2_048


class Lexicon:
    """A trie of distinct ``terms``, with nodes numbered in breadth-first order so that siblings are contiguous."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(
                f"Terms must have between 1 and {MAX_TERM_CHARS} characters"
            )
        self.terms = list(terms)
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        nodes = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
        self._child_counts = np.bincount(parents, minlength=len(nodes))
        self._first_child = 1 + counts_to_offsets(self._child_counts)
        self._alphabet, self._symbol = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in nodes], return_inverse=True
        )
        self._term_at = np.full(len(nodes), -1)
        self._term_at[[nodes[term] for term in terms]] = np.arange(len(terms))
        self._longest = max(map(len, prefixes))

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return all matches within the allowed edit distance as three rows: word index, term index and distance."""
        lengths = pc.utf8_length(words).to_numpy()
        allowed_edits = np.searchsorted(EDIT_LENGTHS, lengths, "right")
        results = [np.zeros((3, 0), np.int64)]
        for max_edits in range(MAX_EDITS + 1):
            word_indices = np.flatnonzero(
                (allowed_edits == max_edits) & (lengths <= self._longest + max_edits)
            )
            for start in range(0, len(word_indices), _WORDS_PER_TRAVERSAL):
                batch_indices = word_indices[start : start + _WORDS_PER_TRAVERSAL]
                for word, term, distance in self._walk(
                    words.take(batch_indices), lengths[batch_indices], max_edits
                ):
                    results.append(np.stack([batch_indices[word], term, distance]))
        return np.concatenate(results, axis=1)

    def _walk(
        self, words: pa.Array, lengths: np.ndarray, max_edits: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the trie with the automata of all words at once, pruning branches that can no longer match.

        Bit ``i`` of ``states[e]`` is set if the word's first ``i`` characters are within ``e`` edits of the
        node's prefix (Wu and Manber, 1992).
        """
        accept_mask = np.uint64(1) << lengths.astype(np.uint64)
        length_mask = accept_mask | (accept_mask - 1)
        symbol_masks = self._positions(words, lengths)
        word, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << num_edits) - 1, np.uint64)
            for num_edits in range(max_edits + 1)
        ]
        while len(word):
            child_counts = self._child_counts[node]
            word, node = np.repeat(word, child_counts), concat_ranges(
                self._first_child[node], child_counts
            )
            match_mask = symbol_masks[word * len(self._alphabet) + self._symbol[node]]
            prev_states = [np.repeat(state, child_counts) for state in states]
            states = [prev_states[0] << 1 & match_mask]
            for same_edits, fewer_edits in zip(prev_states[1:], prev_states):
                states.append(
                    same_edits << 1 & match_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )

            active = np.flatnonzero(states[-1] & length_mask[word])
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )
            accepted = np.flatnonzero(
                (self._term_at[node] >= 0) & (states[-1] & accept_mask[word] > 0)
            )
            distance = sum(
                state[accepted] & accept_mask[word[accepted]] == 0 for state in states
            )
            yield word[accepted], self._term_at[node[accepted]], distance

    def _positions(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return, for each word and trie symbol, a bitmask of the automaton states entered by reading that symbol."""
        code_points = np.frombuffer(
            flatten_texts(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        is_known = self._alphabet[symbols] == code_points
        masks = np.zeros(len(words) * len(self._alphabet), np.uint64)
        indices = (
            offsets_to_parent_indices(counts_to_offsets(lengths)) * len(self._alphabet)
            + symbols
        )
        np.add.at(
            masks,
            indices[is_known],
            (np.uint64(1) << concat_ranges(1, lengths).astype(np.uint64))[is_known],
        )
        return masks
