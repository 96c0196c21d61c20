"""Detect skewed keys and compute the number of salt buckets each one needs.

Estimates are based on samples. They only affect how work is distributed, never the query result.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.quoting import quoted
from comptoir.session import (
    map_concurrently,
    estimated_bytes,
    is_small,
    num_shuffle_partitions,
)

# Sample about this many bytes of the key column, but never less than the minimum fraction.
_SAMPLE_BYTES = 4 << 20
_MIN_SAMPLE_FRACTION = 0.01
# Salt buckets are hash-partitioned across tasks, so each is limited to a fraction of a task's input and output.
_INPUT_LANES_PER_TASK = 2
_OUTPUT_LANES_PER_TASK = 4
# Each task sends its own top keys to the driver, so larger shuffles are first reduced to this many partitions.
_MAX_REPORTING_TASKS = 32

SaltCounts = dict[object, int]


@dataclass(frozen=True)
class KeyCounts:
    """Estimated row counts: the table ``total``, a count per ``heavy`` key, and a ``ceiling`` for any other key."""

    total: float = 0
    heavy: Mapping[object, float] = field(default_factory=dict)
    ceiling: float = 1

    def of(self, key: object) -> float:
        return self.heavy.get(key, self.ceiling)

    def lanes(self, num_partitions: int) -> SaltCounts:
        """Return the salt count, a power of two, for each key (including null) that is too large for one partition."""
        bucket_size = max(self.total / num_partitions / _INPUT_LANES_PER_TASK, 1)
        return {
            key: 2 ** math.ceil(math.log2(n / bucket_size))
            for key, n in self.heavy.items()
            if n > bucket_size
        }

    def joined(self, right: KeyCounts) -> KeyCounts:
        """Estimate the key counts after a left join with ``right``."""
        keys = {*self.heavy, *right.heavy} - {None}
        fanout_rows = sum(
            self.heavy.get(key, 1) * (right.heavy.get(key, 1) - 1) for key in keys
        )
        base_rows = max(self.total, right.total - sum(right.heavy.values()))
        heavy = {**self.heavy, **{key: self.of(key) * right.of(key) for key in keys}}
        return KeyCounts(base_rows + fanout_rows, heavy, self.ceiling * right.ceiling)


_key_counts_cache: WeakKeyDictionary[DataFrame, dict[str, KeyCounts]] = (
    WeakKeyDictionary()
)


def estimate_key_counts(df: DataFrame, key: str) -> KeyCounts:
    """Estimate row counts by ``key`` from a sample. The result is cached for the lifetime of the DataFrame."""
    cached_counts = _key_counts_cache.setdefault(df, {})
    if key not in cached_counts:
        cached_counts[key] = _sample_key_counts(df.select(key), key)
    return cached_counts[key]


def estimate_key_counts_many(*df_keys: tuple[DataFrame, str]) -> list[KeyCounts]:
    """Run :func:`estimate_key_counts` concurrently on (DataFrame, key) pairs. Skip sampling if all are small."""
    if all(is_small(df) for df, _ in df_keys):
        return [KeyCounts()] * len(df_keys)
    spark = df_keys[0][0].sparkSession
    return list(
        map_concurrently(
            spark, lambda i: estimate_key_counts(*df_keys[i]), range(len(df_keys))
        ).values()
    )


def verify_key_counts_many(*df_keys: tuple[DataFrame, str]) -> list[KeyCounts]:
    """Run :func:`estimate_key_counts_many` for a chain of left joins, then count candidate hot keys exactly.

    A key missed by a small sample may have dozens of rows. Multiplied across tables, that uncertainty alone makes
    ordinary keys look hot, and salting them replicates rows and adds a shuffle to each subsequent join.
    """
    spark = df_keys[0][0].sparkSession
    estimates = estimate_key_counts_many(*df_keys)
    bucket_size = max(
        estimates[0].total / num_shuffle_partitions(spark) / _OUTPUT_LANES_PER_TASK, 1
    )
    heavy_keys = {key for counts in estimates for key in counts.heavy} - {None}
    candidates = {
        key
        for key in heavy_keys
        if math.prod(counts.of(key) for counts in estimates) > bucket_size
    }

    def verify_counts(i: int) -> KeyCounts:
        counts = estimates[i]
        if not candidates or counts.ceiling == 1:
            return counts
        return KeyCounts(
            counts.total,
            {**counts.heavy, **_exact_counts(*df_keys[i], candidates)},
            counts.ceiling,
        )

    return list(map_concurrently(spark, verify_counts, range(len(df_keys))).values())


def find_hot_keys(df: DataFrame, key: str) -> SaltCounts:
    """Return the skewed values of ``key``, including null, with the number of salt buckets each needs."""
    [counts] = estimate_key_counts_many((df, key))
    return counts.lanes(num_shuffle_partitions(df.sparkSession))


def plan_join_salts(
    left: KeyCounts, right: KeyCounts, num_partitions: int
) -> tuple[SaltCounts, SaltCounts]:
    """Compute salt counts for both sides of a join so that no key's input or join output overloads a task.

    Each pair of left and right salt buckets is joined independently. The side with larger buckets is split first.
    """
    left_salts = left.lanes(num_partitions)
    right_salts = right.lanes(num_partitions)
    right_salts.pop(None, None)
    output = left.joined(right)
    max_pairs = _OUTPUT_LANES_PER_TASK * num_partitions
    for key in output.heavy.keys() - {None}:
        required_pairs = min(
            output.of(key) / max(output.total / max_pairs, 1), max_pairs
        )
        while left_salts.get(key, 1) * right_salts.get(key, 1) < required_pairs:
            is_left_larger = left.of(key) / left_salts.get(key, 1) >= right.of(
                key
            ) / right_salts.get(key, 1)
            side_to_split = left_salts if is_left_larger else right_salts
            side_to_split[key] = 2 * side_to_split.get(key, 1)
    return left_salts, right_salts


def salt_count(key: str, hot_keys: SaltCounts) -> Column:
    """Return the salt count for each row's key. Keys are matched by checksum to keep data out of the SQL text."""
    keys_by_count = defaultdict(list)
    for value in hot_keys.keys() - {None}:
        keys_by_count[hot_keys[value]].append(value)
    cases = (
        f"WHEN {_checksum_filter_sql(key, keys_by_count[n])} THEN {n}"
        for n in sorted(keys_by_count, reverse=True)
    )
    return F.expr(
        f"CASE WHEN {quoted(key)} IS NULL THEN {hot_keys.get(None, 1)} {' '.join(cases)} ELSE 1 END"
    )


def _checksum_filter_sql(key: str, values: Collection[object]) -> str:
    checksums = (
        zlib.crc32(value if isinstance(value, bytes) else str(value).encode())
        for value in values
    )
    return f"crc32(string({quoted(key)})) IN ({', '.join(map(str, sorted(checksums)))})"


def _exact_counts(
    df: DataFrame, key: str, values: Collection[object]
) -> dict[object, int]:
    """Return the exact row count of each key value. A missing value counts as one row, as in a left join."""
    counts = dict(
        df.filter(_checksum_filter_sql(key, values)).groupBy(key).count().collect()
    )
    return {value: counts.get(value, 1) for value in values}


def _sample_key_counts(keys_df: DataFrame, key: str) -> KeyCounts:
    fraction = min(
        1.0, max(_SAMPLE_BYTES / max(estimated_bytes(keys_df), 1), _MIN_SAMPLE_FRACTION)
    )
    num_partitions = num_shuffle_partitions(keys_df.sparkSession)
    # At most this many keys can exceed the size of a salt bucket.
    max_heavy_keys = _OUTPUT_LANES_PER_TASK * num_partitions
    repeated_keys = (
        keys_df.sample(fraction=fraction, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("weight"), F.grouping(key).alias("is_total"))
        .filter(F.col("weight") > 1)
    )
    if num_partitions > _MAX_REPORTING_TASKS:
        repeated_keys = repeated_keys.repartition(_MAX_REPORTING_TASKS, key)
    top_rows = repeated_keys.orderBy(F.desc("is_total"), F.desc("weight")).take(
        1 + max_heavy_keys
    )
    if not top_rows:
        return KeyCounts()
    ceiling = top_rows[-1].weight if len(top_rows) > max_heavy_keys else 1
    heavy = {row[0]: row.weight / fraction for row in top_rows[1:]}
    return KeyCounts(top_rows[0].weight / fraction, heavy, ceiling / fraction)
