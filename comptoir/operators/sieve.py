"""Bloom filter for prefiltering a large table against a large key set, without shuffling the table.

Broadcasting the keys would send them all through the driver. The Bloom filter uses about one byte per key and is
stored as a table of 64-bit words. It has no false negatives, including for null keys, and a false positive rate of
about 1 in 30, so an exact join or aggregation must follow. Its size is capped; beyond the cap, only the false
positive rate grows. Key columns must have the same types on both sides.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.quoting import quoted

# Key sets up to this size are better broadcast directly, which avoids a shuffle in the exact matching step.
MAX_KEY_BYTES = 1 << 20
MAX_WORDS = 1 << 21
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 4
_BIT_INDEX_WIDTH = 6
_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter sized for ``count`` values of ``key``. Expressed in SQL so that stored views can also use it."""

    key: Sequence[str]
    count: int

    @property
    def words(self) -> int:
        """Number of 64-bit words, which is the maximum row count of the filter table."""
        return min(max(math.ceil(self.count / _KEYS_PER_WORD), 1), MAX_WORDS)

    @property
    def needed_bytes(self) -> int:
        """Estimated broadcast size in bytes, ignoring the ``MAX_WORDS`` cap."""
        return math.ceil(self.count / _KEYS_PER_WORD) * _BROADCAST_WORD_BYTES

    @property
    def word(self) -> str:
        """SQL expression for the index of the word that a row's key hashes to."""
        return f"pmod(shiftright({self._hash}, {_BITS_PER_KEY * _BIT_INDEX_WIDTH}), {self.words})"

    @property
    def mask(self) -> str:
        """SQL expression for the bitmask that a row's key sets in its word."""
        bit_indexes = (
            f"int(shiftright({self._hash}, {_BIT_INDEX_WIDTH * bit}) & 63)"
            for bit in range(_BITS_PER_KEY)
        )
        return (
            "(" + " | ".join(f"shiftleft(1L, {index})" for index in bit_indexes) + ")"
        )

    def passes(self, bits_col: str) -> str:
        """Return a SQL predicate testing whether a row's key may be in the filter, given its word in ``bits_col``."""
        return f"(({self.mask} & ~ifnull({bits_col}, 0L)) = 0)"

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(map(quoted, self.key))})"


def prefilter_by_keys(keys: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table to rows matching ``keys``, plus some false positives. ``keys`` is scanned several times."""
    bloom = BloomFilter(keys.columns, keys.count())
    words = keys.groupBy(F.expr(bloom.word).alias("_word")).agg(
        F.bit_or(F.expr(bloom.mask)).alias("_bits")
    )
    joined = (
        df.join(F.broadcast(words), F.expr(f"{bloom.word} = _word"), "left")
        for df in tables
    )
    return [df.filter(bloom.passes("_bits")).drop("_word", "_bits") for df in joined]
