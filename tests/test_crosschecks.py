"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from assayloom.crosscheck import build_duckdb_sql, get_sql_path
from assayloom.errors import ValidationError
from assayloom.jobs import all_jobs
from tests.support import assert_same_rows, run_sql

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
JOBS_REQUIRING_ROWS = {
    "orders_trend_board",
    "order_level_board",
    "assign_staff",
    "generate_lab_tables",
}
EMPTY_INPUT_ROW_COUNTS = {
    "kpi_summary": 1,
    "students_report": 2,
    "students_schema_migration": 20,
    "coercion_loss_report": 17,
    "validate_datasets": 18,
    "table_profile": 113,
    "schema_inventory": 12,
    "stale_result_details": 8,
    "forecast_daily_orders": 56,
}


@pytest.fixture(scope="module")
def finished():
    """Cache the futures of the selected jobs, keyed by test function and then by job name."""
    return {}


@pytest.fixture
def run_job(spark, request, finished):
    """Provide a runner that returns a job's columns and rows. A test's first case runs all its jobs in a thread pool."""

    def collect_result(name, source_dir):
        result_df = JOBS[name](spark, str(source_dir))
        return result_df.columns, result_df.collect()

    def run(name, source_dir):
        if request.function not in finished:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            job_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                finished[request.function] = {
                    job_name: pool.submit(collect_result, job_name, source_dir)
                    for job_name in job_names
                }
        return finished[request.function][name].result()

    return run


def assert_matches_sql(run_job, name, source_dir):
    expected_columns, expected_rows = run_sql(source_dir, build_duckdb_sql(JOBS[name]))
    columns, rows = run_job(name, source_dir)
    assert columns == list(expected_columns)
    assert expected_rows
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(run_job, data_dir, name):
    assert_matches_sql(run_job, name, data_dir / "sf0.01")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_skewed_edge_cases_without_broadcast_joins(
    run_job, odd_lab, as_if_large, name
):
    assert_matches_sql(run_job, name, odd_lab)


@pytest.mark.parametrize("name", JOBS)
def test_empty_listings(run_job, lab, name):
    if name in JOBS_REQUIRING_ROWS:
        with pytest.raises(ValidationError):
            run_job(name, lab())
    else:
        _, rows = run_job(name, lab())
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
