"""Check that each job matches its DuckDB reference query on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelake.registry import get_all_jobs
from ridelake.session import SETTINGS
from tests.statements import STATEMENTS, COLUMNS_NOT_IN_SQL
from tests.support import assert_same_rows, run_sql

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def foreign_session(spark):
    """Simulate a platform-provided session by unsetting the library's runtime-modifiable Spark settings."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(key)
    return session


@pytest.fixture(scope="module")
def results(request, spark, foreign_session, sample_dir, awkward_dir, empty_dir):
    """Map each selected case to a future holding its actual and expected results.

    Jobs run concurrently because a single small job cannot saturate the cores.
    """
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_case(dataset, job_name):
        session = foreign_session if dataset == "sample" else spark
        actual = (
            JOBS[job_name](session, data_dirs[dataset])
            .drop(*COLUMNS_NOT_IN_SQL)
            .toArrow()
        )
        return actual, run_sql(STATEMENTS[job_name], data_dirs[dataset])

    selected = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    )
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_its_statement(results, data, name):
    actual, expected = results[data, name].result()
    assert data == "empty" or expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_job_without_reference_sql_handles_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
