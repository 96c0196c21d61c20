"""DataFrame helpers that avoid shuffling text columns and mitigate skew from large groups."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.quoting import quoted
from comptoir.operators.skew import salt_count
from comptoir.session import (
    num_shuffle_partitions,
    spooled,
    temporary_folder,
    unique_name,
)

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALT_BUCKETS_PER_TASK = 4
_MIN_SALT_BUCKET_ROWS = 64
_FILTER_BITS_PER_KEY = 64
_MAX_FILTER_ROWS = 1 << 20


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to shared storage until the context exits.

    Materialized tables survive executor loss and are never recomputed, so within the context the session
    is configured to clean up shuffle files as soon as their query finishes.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        with temporary_folder(spark, "steps") as temp_dir:
            yield lambda df: spooled(df, f"{temp_dir}/{unique_name('table')}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    temp_column = make_unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_groups(
    members: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized table with one row per ``join_key`` and the group size in ``size_column``.

    Groups larger than a fraction of a task's share of rows are salted by a hash of each member row.
    That fraction alone bounds the number of skewed groups, so their keys are safe to collect to the driver.
    """
    total_rows, max_group_size = (
        groups.agg(F.sum(size_column), F.max(size_column)).fillna(0).first()
    )
    rows_per_bucket = max(
        total_rows
        / (_SALT_BUCKETS_PER_TASK * num_shuffle_partitions(groups.sparkSession)),
        _MIN_SALT_BUCKET_ROWS,
    )
    skewed_groups = (
        groups.filter(F.col(size_column) > rows_per_bucket)
        .select(join_key, size_column)
        .collect()
        if max_group_size > rows_per_bucket
        else []
    )
    num_salts = salt_count(
        join_key,
        {
            key: 2 ** math.ceil(math.log2(size / rows_per_bucket))
            for key, size in skewed_groups
        },
    )
    salt_column = make_unique_column_name(members, "lane")
    salted_members = members.withColumn(
        salt_column, F.pmod(F.hash(*map(quoted, members.columns)), num_salts)
    )
    replicated_groups = groups.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_members.join(replicated_groups, [join_key, salt_column], how).drop(
        salt_column
    )


class BitmapFilter:
    """A single-hash Bloom filter over materialized keys, used to prefilter rows without shuffling them.

    It has false positives but no false negatives, so an exact check must always follow. The bitmap stops growing
    at about a million keys so that it can always be broadcast; beyond that, the false positive rate rises.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._bits = min(
            max(keys.count(), 1) * _FILTER_BITS_PER_KEY, 64 * _MAX_FILTER_ROWS
        )
        bit_index = self._slot(*map(F.col, keys.columns))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        self._bitmap = keys.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask))

    def passing(self, df: DataFrame, *key_columns: Column) -> DataFrame:
        """Return rows whose key may be in the filter. ``key_columns`` must match the types of the stored keys."""
        return self._with_bit(df, self._slot(*key_columns), 1)

    def failing(self, df: DataFrame, *key_columns: Column) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._with_bit(df, self._slot(*key_columns), 0)

    def _slot(self, *key_columns: Column) -> Column:
        return F.pmod(F.xxhash64(*key_columns), F.lit(self._bits))

    def _with_bit(self, df: DataFrame, bit_index: Column, bit_value: int) -> DataFrame:
        word_column = make_unique_column_name(df, "word")
        bits_column = make_unique_column_name(df, "bits")
        joined = df.join(
            F.broadcast(self._bitmap.toDF(word_column, bits_column)),
            F.shiftright(bit_index, 6) == F.col(word_column),
            "left",
        )
        return joined.filter(
            F.getbit(F.coalesce(bits_column, F.lit(0)), (bit_index % 64).cast("int"))
            == bit_value
        ).drop(word_column, bits_column)
