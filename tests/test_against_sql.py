"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termcast import jobs
from termcast.statements import get_sql_statements
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(spark, data_dir):
    """Run the jobs concurrently and yield their futures by job name.

    On tables this small, a single job leaves most cores idle.
    """

    def run_job(name):
        return getattr(jobs, name)(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in get_sql_statements()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_sql_statements())
def test_job_matches_reference_sql(running, data_dir, name):
    assert_same_rows(running[name].result(), run_reference_sql(name, data_dir))
