"""Partitions a table into hash buckets by key, so that key lookups can use partition pruning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "key_bucket"
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Clustering:
    """Hash partitioning on ``key`` into ``buckets`` buckets. A single bucket leaves the table unpartitioned."""

    key: Sequence[str]
    buckets: int = 1

    @classmethod
    def for_size(cls, key: Sequence[str], size_bytes: int) -> Clustering:
        """Return a clustering with a bucket count suited to a table of ``size_bytes``."""
        return cls(key, min(max(math.ceil(size_bytes / BUCKET_BYTES), 1), MAX_BUCKETS))

    @property
    def partition_by(self) -> list[str]:
        """The partition columns to use when writing the output of :meth:`arranged`."""
        return [BUCKET] if self.buckets > 1 else []

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance on it. A skewed bucket is split across several write tasks."""
        return (
            df.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
            if self.buckets > 1
            else df
        )

    def near(self, df: DataFrame, keys: DataFrame | None) -> DataFrame:
        """Prune ``df`` to the buckets of ``keys``, if given. Only bucket ids are collected to the driver."""
        if self.buckets > 1 and keys is not None:
            bucket_ids = sorted(
                row[0] for row in keys.select(self._bucket()).distinct().collect()
            )
            df = df.filter(f"{BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        return df.drop(BUCKET)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
