"""Test helpers for the shared SparkSession: temporary config overrides, fault injection and task metrics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from comptoir.session import unique_name
from comptoir.storage.warehouse import Build, Warehouse

WITHOUT_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ONLY_MEASURED_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config and restore the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(table: str, *, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after ``table`` is committed, and assert that the enclosed job fails."""
    original_record = Warehouse.record

    def record_with_failure(warehouse: Warehouse, build: Build, number: int) -> None:
        if build.table != table or after_commit:
            original_record(warehouse, build, number)
        if build.table == table:
            raise InterruptedError("stopped for the test")

    with patch.object(Warehouse, "record", record_with_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by all finished tasks in this local session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def returning_bytes(spark: SparkSession, at_most: int) -> Iterator[None]:
    """Assert that the enclosed jobs return at most ``at_most`` bytes to the driver, including rows to be broadcast."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    tag = unique_name("test")
    sc.addJobTag(tag)
    try:
        yield
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            sc.statusStore().lastStageAttempt(stage_id).resultSize()
            for stage_id in stage_ids
        )
        <= at_most
    )


def simulate_shuffle_loss(spark: SparkSession, shuffles: int) -> None:
    """Simulate executor loss by unregistering every second map output of the most recent shuffles."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    location = spark_env.blockManager().shuffleServerId()
    for shuffle_id in sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
    )[-shuffles:]:
        num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
        for map_index in range(0, num_outputs, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, location)
        assert tracker.getNumAvailableOutputs(shuffle_id) < num_outputs
