"""Tests that every job with a SQL spec matches it exactly on the small, untidy and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from comptoir.plans.catalogue import JOBS, list_jobs_with_sql_spec
from comptoir.session import unique_name
from tests.comparing import assert_matches_sql_spec
from tests.sessions import WITHOUT_BROADCASTS, settings

# The untidy dataset also exercises large-table code paths and non-default session configs; results must not change.
SHOP_SESSION_CONFIGS = {
    "small": {},
    "untidy": {
        **WITHOUT_BROADCASTS,
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    },
    "empty": {},
}


def run_and_compare(spark, job, folder):
    writes_tables = "database" in inspect.signature(JOBS[job]).parameters
    options = {"database": unique_name("test")} if writes_tables else {}
    assert_matches_sql_spec(JOBS[job](spark, folder, **options), job, folder)


@pytest.fixture(scope="module", params=SHOP_SESSION_CONFIGS)
def comparisons(request, spark):
    """Run the selected jobs for one dataset concurrently, since a single job would leave most cores idle."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_jobs = [
        case["job"] for case in cases if case["comparisons"] == request.param
    ]
    with settings(spark, SHOP_SESSION_CONFIGS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        yield {
            job: pool.submit(run_and_compare, spark, job, folder)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_jobs_with_sql_spec())
def test_job_matches_sql_spec(comparisons, job):
    comparisons[job].result()
