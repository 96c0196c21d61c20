"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort is fast when suffixes differ early, but slow on long common prefixes, which it scans repeatedly.
It therefore stops at a shallow depth, and each group that is still tied is sorted with a blind trie,
which needs only one full comparison per suffix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from comptoir.llm.arrays import find_run_offsets

SHALLOW_BYTES = 32


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and each one's longest common prefix length with the previous (``common``)."""

    order: np.ndarray
    common: np.ndarray

    def prefix_names(self, length: int) -> np.ndarray:
        """Return an id for each suffix; two ids are equal if and only if the first ``length`` bytes match."""
        prefix_ids = np.empty(len(self.order), np.int64)
        prefix_ids[self.order] = np.cumsum(self.common < length)
        return prefix_ids


def sort_suffixes(suffixes: np.ndarray) -> SuffixArray:
    """Sort suffixes given as the rows of a byte matrix, truncated to the comparison depth."""
    count, depth = suffixes.shape
    prefixes = np.zeros((count, SHALLOW_BYTES), np.uint8)
    prefixes[:, :depth] = suffixes[:, :SHALLOW_BYTES]
    order, group_offsets = _multikey_quicksort(prefixes.view(">u8").astype(np.uint64))

    if depth > SHALLOW_BYTES:
        suffix_bytes = suffixes[order].view(f"V{depth}").ravel().tolist()
        positions = list(range(count))
        tied_groups = np.flatnonzero(np.diff(group_offsets) > 1)
        for start, end in zip(
            group_offsets[tied_groups].tolist(), group_offsets[tied_groups + 1].tolist()
        ):
            positions[start:end] = _blind_trie_order(suffix_bytes, start, end)
        order = order[positions]

    sorted_suffixes = suffixes[order]
    is_mismatch = np.ones((count, depth + 1), bool)
    is_mismatch[1:, :depth] = sorted_suffixes[1:] != sorted_suffixes[:-1]
    return SuffixArray(order, is_mismatch.argmax(axis=1))


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows of ``keys`` and the offsets of the groups of equal rows in that order.

    Each pass does a three-way partition of every unsorted group around its own pivot. Rows equal to
    the pivot advance to the next key.
    """
    count, key_count = keys.shape
    order = np.arange(count)
    group_ids = np.zeros(count, np.int64)
    positions = np.arange(count)
    depth = np.zeros(count, np.int64)
    offsets = np.array([0, count])
    rng = np.random.default_rng(0)
    while len(positions):
        key = keys[order[positions], depth]
        sizes = np.diff(offsets)
        pivot = np.repeat(key[offsets[:-1] + rng.integers(sizes)], sizes)
        partition_ids = 3 * group_ids[positions] + (key >= pivot) + (key > pivot)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], depth = (
            order[positions[permutation]],
            (depth + (key == pivot))[permutation],
        )

        offsets = find_run_offsets(partition_ids[permutation])
        sizes = np.diff(offsets)
        group_ids[positions] = np.repeat(positions[offsets[:-1]], sizes)
        is_unsorted = np.repeat(sizes > 1, sizes) & (depth < key_count)
        positions = positions[is_unsorted]
        depth = depth[is_unsorted]
        offsets = find_run_offsets(group_ids[positions])
    return order, find_run_offsets(group_ids)


def _blind_trie_order(suffixes: list[bytes], start: int, end: int) -> list[int]:
    """Return the indices in ``[start, end)`` sorted by their suffixes, which must all have the same length.

    An internal node is a tuple of the position where its suffixes diverge and its children keyed by the byte at
    that position; the skipped bytes are not stored. A leaf is a list of the indices of equal suffixes.
    """
    root_ref = {None: [start]}
    for idx in range(start + 1, end):
        suffix, node = suffixes[idx], root_ref[None]
        while isinstance(node, tuple):
            position, children = node
            node = children.get(suffix[position]) or next(iter(children.values()))
        closest = suffixes[node[0]]
        if closest == suffix:
            node.append(idx)
            continue

        mismatch_pos = (
            len(suffix)
            - ((int.from_bytes(suffix) ^ int.from_bytes(closest)).bit_length() + 7) // 8
        )
        children, byte = root_ref, None
        while isinstance(node := children[byte], tuple) and node[0] < mismatch_pos:
            children, byte = node[1], suffix[node[0]]
        if isinstance(node, tuple) and node[0] == mismatch_pos:
            node[1][suffix[mismatch_pos]] = [idx]
        else:
            children[byte] = (
                mismatch_pos,
                {closest[mismatch_pos]: node, suffix[mismatch_pos]: [idx]},
            )

    sorted_indices, stack = [], [root_ref[None]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += (node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            sorted_indices += node
    return sorted_indices
