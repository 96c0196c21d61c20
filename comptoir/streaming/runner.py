"""Runs a handler on each numbered micro-batch of a stream, resuming from the last checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.joins import measure_broadcast_bytes, benefits_from_broadcast
from comptoir.operators.sieve import MAX_KEY_BYTES, prefilter_by_keys
from comptoir.session import (
    estimated_bytes,
    is_small,
    spool_folder,
    spooled,
    temporary_folder,
    unique_name,
)
from comptoir.storage.clustering import Clustering
from comptoir.storage.warehouse import Warehouse

_ROW_BYTES_UPPER_ESTIMATE = 200


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. A restart may replay the last batch with the same ``number`` and ``rows``."""

    rows: DataFrame
    number: int
    folder: str

    def spool(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in a temporary directory scoped to this batch."""
        return spooled(rows, f"{self.folder}/{unique_name('rows')}")

    def narrow(self, keys: DataFrame, *tables: DataFrame) -> list[DataFrame]:
        """Prefilter large tables to the rows matching the single column of ``keys``, without shuffling them.

        The keys are measured first and broadcast only within a fixed size limit. Above it, a Bloom filter is used
        instead, which lets a few false positives through. When the batch is large relative to the tables, they are
        returned unfiltered and downstream joins shuffle them as a batch job would.
        """
        largest = max(tables, key=estimated_bytes)
        if is_small(largest) or not benefits_from_broadcast(keys, largest):
            return list(tables)
        if measure_broadcast_bytes(keys) > MAX_KEY_BYTES:
            filtered_dfs = prefilter_by_keys(keys, *tables)
        else:
            filtered_dfs = [
                df.join(F.broadcast(keys.distinct()), keys.columns, "left_semi")
                for df in tables
            ]
        return [
            df if is_small(df) else self.spool(filtered_df)
            for df, filtered_df in zip(tables, filtered_dfs)
        ]

    def look_up(self, keys: DataFrame, *tables: StaticLookupTable) -> list[DataFrame]:
        """Prefilter as :meth:`narrow` does, reading only the buckets that can contain ``keys``."""
        return self.narrow(keys, *(table.near(keys) for table in tables))


class StaticLookupTable:
    """A table that is static for the lifetime of a stream and is looked up by key in every batch.

    The first lookup does a full scan, which is enough for a one-off run. On the second, a large table
    is copied once into hash buckets so that lookups from then on can use partition pruning.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows = rows
        self._clustering = Clustering([key])
        self._lookups = 0

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys``."""
        self._lookups += 1
        if self._lookups == 2:
            self._cluster()
        return (
            self._clustering.near(self._rows, keys)
            if self._clustering.buckets > 1
            else self._rows
        )

    def _cluster(self) -> None:
        spark = self._rows.sparkSession
        # Spark assumes the maximum size for a catalog table without statistics, so cap the estimate by row count.
        size_bytes = min(
            estimated_bytes(self._rows), self._rows.count() * _ROW_BYTES_UPPER_ESTIMATE
        )
        clustering = Clustering.for_size(self._clustering.key, size_bytes)
        if clustering.buckets > 1:
            path = spool_folder(spark)
            bucketed_df = clustering.arranged(self._rows)
            bucketed_df.write.partitionBy(*clustering.partition_by).parquet(path)
            self._rows, self._clustering = (
                spark.read.schema(bucketed_df.schema).parquet(path),
                clustering,
            )


def run_stream(
    name: str,
    rows: DataFrame,
    warehouse: Warehouse,
    handler: Callable[[MicroBatch], None],
    every: str | None = None,
) -> None:
    """Process all available data and return or, given a trigger interval such as ``1 minute``, run until stopped.

    The checkpoint is stored in ``_streams/<name>`` under the warehouse root, alongside the stream's tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(warehouse.spark, "batch") as temp_dir:
            handler(MicroBatch(batch_df, batch_id, temp_dir))

    writer = rows.writeStream.foreachBatch(process_batch).queryName(
        f"{warehouse.database}.{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
