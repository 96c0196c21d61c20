"""Test that job results are unchanged by repeated executor loss, simulated by dropping tasks and shuffle outputs."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from threading import Event

import pytest

import corpus_pipeline
from comptoir.llm import queries

# Spark aborts a stage after several consecutive failures, so let a few jobs complete between injected failures.
JOBS_PER_FAILURE = 5


@contextmanager
def losing_the_executor(spark):
    """Simulate executor loss by repeatedly killing all running tasks and unregistering all shuffle outputs."""
    sc, stop_event = spark._jsc.sc(), Event()

    def inject_failures():
        failure_count, next_failure_job_id = 0, 0
        while not stop_event.wait(0.02):
            job_id = max(
                spark.sparkContext.statusTracker().getActiveJobsIds(), default=-1
            )
            if job_id >= next_failure_job_id:
                sc.env().mapOutputTracker().removeOutputsOnExecutor(
                    sc.env().executorId()
                )
                next_task_id = sc.taskScheduler().nextTaskId()
                for task_id in range(
                    next_task_id - sc.defaultParallelism(), next_task_id
                ):
                    sc.killTaskAttempt(task_id, False, "lost for the test")
                failure_count = failure_count + 1
                next_failure_job_id = job_id + JOBS_PER_FAILURE
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result() > 0


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_duplicate_groups,
        queries.archive_round_trip,
        queries.license_notices,
    ],
)
def test_job_returns_same_rows_after_executor_loss(spark, small, job):
    with losing_the_executor(spark):
        recovered_rows = job(spark, small).collect()
    assert Counter(recovered_rows) == Counter(job(spark, small).collect())


def test_pipeline_packs_same_chunks_without_gaps_after_executor_loss(spark, small):
    with losing_the_executor(spark):
        recovered_rows = corpus_pipeline.run(spark, small).collect()
    baseline_df = corpus_pipeline.run(spark, small).drop("sequence_id", "offset")
    assert Counter(
        tuple(row[name] for name in baseline_df.columns) for row in recovered_rows
    ) == Counter(baseline_df.collect())

    sequences = defaultdict(list)
    for row in recovered_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == (0, *accumulate(lengths[:-1]))
            and sum(lengths) <= queries.SEQUENCE_TOKENS
        )
