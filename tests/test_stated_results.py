"""Test that jobs match their reference SQL and handle empty and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill import sqltext
from quotemill.catalog import jobs
from tests.support import assert_same_rows, run_reference_sql

JOBS = jobs()
JOBS_WITH_SQL = [name for name in JOBS if sqltext.has_statement(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield job result futures for this module's selected tests, keyed by (name, tables).

    The jobs are small enough to run concurrently.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(results, request, tables, name):
    expected = run_reference_sql(name, request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_returns_no_rows_for_empty_tables(results, tables, name):
    assert results[name, tables].result().num_rows == 0
