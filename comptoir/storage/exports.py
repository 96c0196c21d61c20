"""Snappy Parquet exports for dashboard tools, preserving date and money types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from comptoir.storage.paths import StoragePath, unique_name
from comptoir.storage.warehouse import RETAINED_BUILDS, PARQUET_OPTIONS


@dataclass
class _ExportHistory:
    """This process's exports to one target: the latest file names and the backup paths of earlier exports."""

    files: set[str] | None = None
    replaced: list[StoragePath] = field(default_factory=list)


_export_histories: defaultdict[str, _ExportHistory] = defaultdict(_ExportHistory)


def export_table(
    name: str,
    df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    kept_builds: int = RETAINED_BUILDS,
) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>.parquet`` and return a DataFrame that reads the export.

    The export is staged and renamed only once it is complete. The previous export is moved to
    ``<output_dir>/_replaced`` and restored if the swap fails. Of the exports written by this process, the latest
    ``kept_builds`` are retained. Nothing else in the directory is modified.
    """
    spark = df.sparkSession
    root = StoragePath(spark, output_dir)
    staging = root / unique_name(f"_incoming_{name}")
    target = root / f"{name}.parquet"
    df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
        str(staging), compression="snappy"
    )

    history = _export_histories[str(target)]
    backup = root / f"_replaced/{unique_name(name)}"
    # Spark generates unique file names per write, so matching names mean no other writer has replaced our last export.
    if set(target.names()) == history.files:
        history.replaced.append(backup := (root / "_replaced").new_folder(name))
    history.files = set(staging.names())
    _swap_with_rollback(staging, target, backup)
    while len(history.replaced) >= kept_builds:
        history.replaced.pop(0).discard()

    # Partition directory names carry no types, so a partitioned export needs an explicit schema.
    reader = spark.read.schema(df.schema) if partition_by else spark.read
    return reader.parquet(str(target)).select(*df.columns)


def _swap_with_rollback(
    staging: StoragePath, target: StoragePath, backup: StoragePath
) -> None:
    try:
        if target.exists():
            target.move_to(backup)
        staging.move_to(target)
    finally:
        if not target.exists() and backup.exists():
            backup.move_to(target)
