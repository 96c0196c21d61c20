"""SuperMinHash signatures (Ertl, 2017) and LSH band keys for the word shingle sets of texts."""

from __future__ import annotations

import hashlib
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from comptoir.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    offsets_to_parent_indices,
    apply_text_udf,
    mix64,
    struct_array,
)
from comptoir.llm.words import Words

_EMPTY_SLOT = np.iinfo(np.uint64).max
# A signature value is a rank followed by this many random bits, which break ties between elements of equal rank.
_FRACTION_BITS = 44


def compute_num_bands(similarity: float, rows: int, miss_rate: float) -> int:
    """Return the number of bands of ``rows`` values needed for a false negative rate <= ``miss_rate`` at ``similarity``."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"A similarity must be above 0 and at most 1, not {similarity}"
        )
    return (
        1
        if similarity == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows)))
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and the offsets of the sets."""
    hashes, _, offsets = Words(pc.ascii_lower(texts)).shingles(shingle_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def super_minhash(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values per set; two sets match on a value with their Jaccard similarity.

    Each element generates its own permutation of the slots and gives the slot at each rank a candidate value:
    the rank plus a random fraction. Each slot keeps its minimum. An element never has the same rank in two slots,
    so the estimate has lower variance than with independent hashes. All sets are processed one rank at a time, and
    each stops early once all its slots are filled, since higher ranks cannot lower a minimum.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    set_idx = offsets_to_parent_indices(offsets)
    is_incomplete = np.diff(offsets) > 0
    rng_state = elements
    row_offset = None
    permutations = None
    for rank in range(size):
        rng_state = rng_state + GOLDEN_GAMMA
        random_bits = mix64(rng_state)
        swap_idx = rank + (
            (random_bits >> _FRACTION_BITS) * (size - rank) >> (64 - _FRACTION_BITS)
        ).astype(np.int64)
        slot = swap_idx
        if rank:
            slot = permutations[row_offset + swap_idx]
            permutations[row_offset + swap_idx] = permutations[row_offset + rank]
        candidate = (random_bits & ((1 << _FRACTION_BITS) - 1)) | (
            rank << _FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), set_idx * size + slot, candidate)

        is_incomplete[is_incomplete] = (
            signatures[is_incomplete].max(axis=1) == _EMPTY_SLOT
        )
        is_active = is_incomplete[set_idx]
        rng_state = rng_state[is_active]
        set_idx = set_idx[is_active]
        if not len(rng_state):
            break
        if rank:
            row_offset = row_offset[is_active]
        else:
            # Large sets finish after the first rank, so only the elements of small sets need a permutation table.
            row_offset = np.arange(len(rng_state)) * size
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(rng_state)
            )
            permutations[row_offset + swap_idx[is_active]] = 0
    return signatures


def sketch(text: Column | str, shingle_words: int, bands: int, rows: int) -> Column:
    """Return a struct column of ``n_shingles``, a 128-bit ``set_digest``, and ``buckets`` (one LSH key per band).

    A text without words has no buckets.
    """

    def sketch_block(texts: pa.Array) -> pa.Array:
        elements, offsets = build_shingle_sets(texts, shingle_words)
        sizes = np.diff(offsets)
        signatures = super_minhash(elements, offsets, bands * rows)[sizes > 0].reshape(
            -1, bands, rows
        )
        band_keys = np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(rows):
            band_keys = mix64(band_keys ^ signatures[:, :, row])
        digests = [
            hashlib.sha256(elements[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        buckets = list_array(
            band_keys.view(np.int64).reshape(-1),
            np.concatenate([[0], np.cumsum(sizes > 0) * bands]),
        )
        return struct_array(
            n_shingles=sizes, set_digest=pa.array(digests, pa.binary()), buckets=buckets
        )

    return apply_text_udf(
        sketch_block, text, "n_shingles long, set_digest binary, buckets array<long>"
    )
