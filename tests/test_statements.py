"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from assayline.cli import get_report_jobs
from assayline.plans.retail_checks import revenue_invariants
from assayline.quality.statements import statement, find_statement_files
from tests.support import assert_same_rows, run_sql

JOBS = get_report_jobs() | {"revenue_invariants": revenue_invariants}
JOBS_WITH_SQL = sorted(JOBS.keys() & find_statement_files().keys())


@pytest.fixture(scope="module")
def results(spark, request):
    """Cache selected jobs' futures per data directory. Tiny jobs mostly wait, so run six at once."""
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_jobs = sorted(
        {
            item.callspec.params["name"]
            for item in test_items
            if hasattr(item, "callspec")
        }
    )

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield cache(
        lambda data_dir: {
            name: pool.submit(run_job, name, data_dir) for name in selected_jobs
        }
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name, data_dir):
    assert_same_rows(
        results(data_dir)[name].result(), run_sql(statement(name), data_dir)
    )
