"""Equi-joins that handle data skew caused by hot keys or join fan-out.

A small right side is broadcast, which makes skew irrelevant. Otherwise both sides are shuffled.
Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle. It
never splits the right side of a left join and ignores output skew. These joins therefore use salting: each
side's hot keys are spread across salt buckets, and the other side's matching rows are replicated per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.skew import (
    KeyCounts,
    SaltCounts,
    find_hot_keys,
    plan_join_salts,
    estimate_key_counts_many,
    salt_count,
)
from comptoir.session import (
    broadcast_threshold,
    estimated_bytes,
    is_plain_scan,
    is_small,
    num_shuffle_partitions,
)

MAX_BROADCAST_BYTES = 128 << 20
# Above Spark's own threshold, broadcast only to avoid shuffling a table at least this many times larger.
_MIN_BROADCAST_SIZE_RATIO = 8
# Per-row and per-field overhead in a broadcast table, excluding string data.
_ROW_OVERHEAD_BYTES, _FIELD_BYTES = 32, 16
_SALT = "_salt"


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of ``df`` in bytes by scanning every row."""
    text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    row_bytes = (
        F.octet_length(text) + _FIELD_BYTES * len(df.columns) + _ROW_OVERHEAD_BYTES
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def benefits_from_broadcast(df: DataFrame, other: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``df`` is much smaller than ``other``."""
    is_enabled = broadcast_threshold(df.sparkSession) >= 0
    return (
        is_enabled
        and estimated_bytes(df) <= estimated_bytes(other) // _MIN_BROADCAST_SIZE_RATIO
    )


def should_broadcast(df: DataFrame, other: DataFrame) -> bool:
    """Return whether ``df`` satisfies :func:`benefits_from_broadcast` and fits in ``MAX_BROADCAST_BYTES``."""
    if (
        not benefits_from_broadcast(df, other)
        or estimated_bytes(df) > MAX_BROADCAST_BYTES / 4
    ):
        return False
    return measure_broadcast_bytes(df) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    key: str,
    *lookups: DataFrame,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to lookup tables with at most a few rows per string or integer ``key``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``like`` is a proxy to size and sample
    when ``df`` is expensive to compute; it should have a similar key distribution.
    """
    like = df if like is None else like
    broadcasts = [_as_broadcast(lookup, like) for lookup in lookups]
    join_keys = [key]
    if all(broadcast is not None for broadcast in broadcasts):
        lookups = broadcasts
    elif hot_keys := find_hot_keys(like, key):
        join_keys.append("_lane")
        # Fan-out is not a concern here, so rows from the same input partition can share a salt bucket.
        df = df.withColumn(
            "_lane",
            _lane(F.hash(*_row_position(df, within_split=F.lit(0))), key, hot_keys),
        )
        lookups = [
            _replicate_hot_keys(lookup, key, hot_keys, "_lane") for lookup in lookups
        ]
    for lookup in lookups:
        df = df.join(lookup, join_keys, how)
    return df.drop("_lane")


def balanced_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    like: Sequence[DataFrame] = (),
    keep_salt: bool = False,
) -> DataFrame:
    """Perform a many-to-many left join, handling skew in either input or in the join output.

    ``like`` optionally gives two proxies to sample instead of expensive inputs. ``keep_salt`` retains the salt
    column in the result for a subsequent :func:`salted_left_join` to reuse.
    """
    if (broadcast := _as_broadcast(right, left)) is not None:
        return (_with_salt(left) if keep_salt and not is_small(left) else left).join(
            broadcast, key, "left"
        )
    counts = estimate_key_counts_many(*((df, key) for df in like or (left, right)))
    return salted_left_join(left, right, key, *counts, keep_salt=keep_salt)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_freq: KeyCounts,
    right_freq: KeyCounts,
    *,
    keep_salt: bool = False,
) -> DataFrame:
    """Left join with salting based on key frequencies. Inaccurate estimates affect balance, not correctness."""
    hot_left, hot_right = plan_join_salts(
        left_freq, right_freq, num_shuffle_partitions(left.sparkSession)
    )
    right = right.filter(F.col(key).isNotNull())
    if not hot_left and not hot_right:
        left = _with_salt(left) if keep_salt and left_freq.total else left.drop(_SALT)
        return left.join(right.drop(_SALT), key, "left")

    left = _with_salt(left)
    right = _with_salt(right).withColumnRenamed(_SALT, "_right_salt")
    join_keys, keep_row = [key], F.lit(True)
    if hot_right:
        # A left row is replicated to every salt bucket, including empty ones. It counts as unmatched only if it
        # has no match in bucket 0, which gets a marker row for each hot key present on the right side.
        markers = (
            right.select(key)
            .filter(salt_count(key, hot_right) > 1)
            .distinct()
            .withColumn("_right_lane", F.lit(0))
        )
        salted_right = right.withColumn(
            "_right_lane", _lane(F.col("_right_salt"), key, hot_right)
        )
        right = salted_right.unionByName(markers, allowMissingColumns=True).withColumn(
            "_found", F.lit(True)
        )
        left = _replicate_hot_keys(left, key, hot_right, "_right_lane")
        join_keys.append("_right_lane")
        keep_row = F.col("_right_salt").isNotNull() | (
            F.col("_found").isNull() & (F.col("_right_lane") == 0)
        )
    if hot_left:
        left = left.withColumn("_left_lane", _lane(F.col(_SALT), key, hot_left))
        right = _replicate_hot_keys(right, key, hot_left, "_left_lane")
        join_keys.append("_left_lane")
    joined = left.join(right, join_keys, "left").filter(keep_row)
    joined = (
        joined.withColumn(_SALT, F.hash(_SALT, "_right_salt"))
        if keep_salt
        else joined.drop(_SALT)
    )
    return joined.drop("_left_lane", "_right_lane", "_right_salt", "_found")


def _as_broadcast(df: DataFrame, other: DataFrame) -> DataFrame | None:
    """Return ``df``, with a broadcast hint if it needs one, or None if it must be shuffled."""
    if is_small(df):
        return df
    return F.broadcast(df) if should_broadcast(df, other) else None


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column that varies across rows with the same key and is deterministic across task retries."""
    if _SALT in df.columns:
        return df
    return df.withColumn(_SALT, F.hash(*_row_position(df, within_split=F.col("*"))))


def _row_position(df: DataFrame, within_split: Column) -> list[Column]:
    """Return columns for a row's input split and row index, using ``within_split`` if there is no index.

    The Parquet row index distinguishes even exact duplicates. Splits are identified by file metadata where
    possible, because ``spark_partition_id`` blocks predicate pushdown.
    """
    with suppress(AnalysisException):
        if is_plain_scan(df):
            meta = df.metadataColumn("_metadata")
            has_index = "row_index" in df.select(meta).schema[0].dataType.names
            return [
                meta["file_name"],
                meta["file_block_start"],
                meta["row_index"] if has_index else within_split,
            ]
    return [F.spark_partition_id(), within_split]


def _lane(salt: Column, key: str, hot_keys: SaltCounts) -> Column:
    return F.pmod(salt, salt_count(key, hot_keys))


def _replicate_hot_keys(
    df: DataFrame, key: str, hot_keys: SaltCounts, bucket_col: str
) -> DataFrame:
    return df.withColumn(
        bucket_col, F.explode(F.sequence(F.lit(0), salt_count(key, hot_keys) - 1))
    )
