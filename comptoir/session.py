"""Spark session utilities: shared working folders, checkpoints, size estimates and concurrent actions."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from comptoir.storage.paths import StoragePath, unique_name

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results never depend on these settings, so the jobs also run in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs ship no JARs, so per-session class loaders are unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# IDs dominate table size. Snappy only compresses repeated sequences, so it stores them at full length.
COMPRESSION = "zstd"

_MAX_CONCURRENT_ACTIONS = 10
_ROW_WISE_PLAN_NODES = {"Project", "Filter", "SubqueryAlias"}

_spool_roots: dict[str, StoragePath] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName("comptoir")
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return this application's working folder under ``spark.checkpoint.dir``.

    In local mode only, a missing setting falls back to a temporary folder that is removed when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            conf_dir
            or str(
                _create_temp_folder(spark, f"file:{tempfile.gettempdir()}", "comptoir")
            )
        )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{unique_name(purpose)}"


def spool_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, inside a folder that is removed when Python exits."""
    shared_path = shared_folder(spark)
    if shared_path not in _spool_roots:
        _spool_roots[shared_path] = _create_temp_folder(spark, shared_path, "spools")
    return f"{_spool_roots[shared_path]}/{unique_name('spool')}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder inside the shared folder and remove it when the context exits."""
    folder = StoragePath(spark, shared_folder(spark)).new_folder(purpose)
    try:
        yield str(folder)
    finally:
        folder.discard()


def _create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> StoragePath:
    folder = StoragePath(spark, parent).new_folder(purpose)

    @atexit.register
    def cleanup_if_jvm_running() -> None:
        with suppress(Py4JError, ConnectionError):
            folder.discard()

    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spooled(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize like :func:`checkpoint`, but as Parquet for column pruning and accurate size statistics."""
    folder = folder or spool_folder(rows.sparkSession)
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet unless its estimated size is within the broadcast threshold.

    Spark overestimates the size of a heavily filtered table. With accurate statistics it can broadcast
    the result if it fits, which avoids shuffling the other side of a join.
    """
    return rows if is_small(rows) else spooled(rows)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a single table scan with only filters and projections."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    items = list(items)
    if len(items) < 2:
        return {item: action(item) for item in items}
    shared_folder(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions with :func:`map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
