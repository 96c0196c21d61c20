"""Anchor selection, which lets a sparse suffix array check every window of a text for duplicates.

A window's anchor is the position of its n-gram with the minimum hash (winnowing; Schleimer et al., 2003).
The choice depends only on the window's bytes, so identical windows select the same n-gram at the same offset.
Adjacent windows usually share an anchor; the byte range covered by such a run of windows is a *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from comptoir.llm.arrays import GOLDEN_GAMMA, is_duplicated, find_run_offsets, mix64
from comptoir.llm.suffix_sorting import sort_suffixes

# Winnow this many windows at a time so the working set fits in the CPU cache.
_POSITION_BITS = 15
_SLICE_SIZE = 1 << _POSITION_BITS


class Segments(NamedTuple):
    """Runs of windows, each with a byte range (``start``, ``end``), an ``anchor`` and its n-gram hash (``key``)."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def find_segments(data: np.ndarray, text_offsets: np.ndarray, window: int) -> Segments:
    """Return segments that cover each ``window``-byte window exactly once. Windows never cross text boundaries."""
    breaks = np.sort(np.concatenate([text_offsets, text_offsets - window + 1]))
    segments = [np.zeros((4, 0), np.int64)]
    for offset in range(0, len(data) - window + 1, _SLICE_SIZE):
        anchors, keys = _winnow(
            data[offset : offset + _SLICE_SIZE + window - 1], window
        )
        slice_breaks = (
            breaks[slice(*np.searchsorted(breaks, [offset, offset + len(anchors)]))]
            - offset
        )
        edges = np.union1d(find_run_offsets(anchors), slice_breaks)
        anchor = anchors[edges[:-1]]
        segments.append(
            np.stack(
                [
                    offset + edges[:-1],
                    offset + edges[1:] + window - 1,
                    offset + anchor,
                    keys[anchor],
                ]
            )
        )
    segments = np.concatenate(segments, axis=1)
    text_end = text_offsets[np.searchsorted(text_offsets, segments[0], "right")]
    return Segments(*segments[:, segments[1] <= text_end])


def _winnow(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each window and the hash of each n-gram. An n-gram is about a third of a window long."""
    hashes, ngram_size = data.astype(np.uint64), 1
    for multiplier in (
        mix64(np.arange(1, (window // 3).bit_length(), dtype=np.uint64)) | 1
    ):
        hashes = hashes[:-ngram_size] * multiplier + hashes[ngram_size:]
        ngram_size *= 2
    hashes *= GOLDEN_GAMMA

    rolling_min = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    return (rolling_min & 0xFFFFFF).view(np.int64), hashes.view(np.int64)


def find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, head_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of segments that share windows with another, and the repeated range within each.

    ``head_lengths`` is the number of bytes before each segment's anchor. Suffixes at the anchors are sorted in
    both the original and the reversed texts. Two windows that start ``n`` bytes before their anchors are equal
    if and only if their forward suffixes share a prefix of ``window - n`` bytes and their reversed ones ``n``.
    """
    anchors = offsets[:-1] + head_lengths
    tail_lengths = np.diff(offsets) - head_lengths
    forward = sort_suffixes(_build_suffix_matrix(data, anchors, tail_lengths))
    backward = sort_suffixes(
        _build_suffix_matrix(data[::-1], len(data) - anchors, head_lengths)
    )

    max_lookback = np.full(len(head_lengths), -1)
    min_lookback = np.full(len(head_lengths), window)
    for lookback in range(window - tail_lengths.max(), head_lengths.max() + 1):
        candidates = np.flatnonzero(
            (head_lengths >= lookback) & (tail_lengths >= window - lookback)
        )
        keys = forward.prefix_names(window - lookback) * (
            len(head_lengths) + 1
        ) + backward.prefix_names(lookback)
        repeated = candidates[is_duplicated(keys[candidates])]
        max_lookback[repeated], min_lookback[repeated] = lookback, np.minimum(
            min_lookback[repeated], lookback
        )
    # Every window in a segment contains the anchor, so the repeated windows overlap and form a single span.
    indices = np.flatnonzero(max_lookback >= 0)
    return (
        indices,
        (head_lengths - max_lookback)[indices],
        (head_lengths - min_lookback + window)[indices],
    )


def _build_suffix_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    width = max(lengths.max(), 1)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return rows * (np.arange(width) < lengths[:, None])


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_ids = np.searchsorted(text_offsets, starts, "right")
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
