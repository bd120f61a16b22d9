"""Test that jobs with a reference SQL query match it on the small dataset plus edge-case rows."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pedalcast import plain_sql
from pedalcast.cli import get_jobs
from tests.compare import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = sorted(set(get_jobs()) & set(plain_sql.names()))


@pytest.fixture(scope="module")
def outcomes(spark, odd_data, request) -> dict[str, Future]:
    """Compute each selected job's DataFrame and rows, concurrently since the jobs mostly wait."""

    def run_job(name: str):
        df = get_jobs()[name](spark, str(odd_data))
        return df, df.toArrow()

    selected_tests = [
        test for test in request.session.items if "outcomes" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, odd_data, name):
    df, rows = outcomes[name].result()
    assert_matches_sql(rows, name, odd_data)
    plan = get_physical_plan(df)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
