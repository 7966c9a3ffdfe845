"""Test that every job with a reference SQL query matches its output, including on edge-case rows."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from sheafcast.catalog import get_all_jobs
from tests.compare import assert_rows_equal, collect_rows, run_duckdb_query


def find_job_sql(job) -> str | None:
    sql_module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(sql_module_name) and getattr(
        importlib.import_module(sql_module_name), job.__name__.upper(), None
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future for each selected job. Jobs run concurrently because they mostly wait on data this small."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job: collect_rows(job(spark, tables)), job)
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job",
    [job for job in get_all_jobs().values() if find_job_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(results, tables, job):
    expected = run_duckdb_query(tables, find_job_sql(job))
    assert expected
    assert_rows_equal(results[job].result(), expected, tolerance=1e-7)
