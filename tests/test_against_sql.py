"""Check that every job with a reference SQL query matches it on typical, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_agrees_with_sql
from tests.settings import CLUSTER_LIKE_CONF, session_settings
from trade_lake.catalog import JOBS
from trade_lake.plain_sql import build_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if build_job_sql(job)]
DATASETS = {
    "ordinary": ("medium_dir", {}),
    "awkward": ("awkward_dir", CLUSTER_LIKE_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=DATASETS)
def comparisons(request, spark):
    """Run the selected jobs' SQL comparisons on one dataset concurrently, since each leaves most cores idle."""
    fixture_name, settings = DATASETS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        yield {
            case["name"]: pool.submit(
                assert_agrees_with_sql, spark, JOBS[case["name"]], data_dir
            )
            for case in selected_cases
            if case["comparisons"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
