"""Tests that every job with a reference SQL file matches DuckDB's result for that query.

Each job runs twice: on the unmodified sample tables, and on edge-case tables using the
large-table plans and a session time zone that observes daylight saving time.
"""

import importlib
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import tablewright
from tests.comparison import assert_matches_sql
from tests.tables import simulate_large_tables, settings

PACKAGE = Path(tablewright.__file__).parent
SQL_FILES = {path.stem: path for path in sorted(PACKAGE.rglob("*.sql"))}


def get_job_for_sql_file(sql_file: Path) -> Callable:
    """Return the job function that corresponds to `<package>/sql/<module>/<function>.sql`."""
    package, _, module, _ = sql_file.relative_to(PACKAGE).parts
    return getattr(
        importlib.import_module(f"tablewright.{package}.{module}"), sql_file.stem
    )


def submit_selected_job_checks(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' jobs concurrently, as running them serially underuses Spark."""

    def check_job(job: Callable, sql_file: Path) -> None:
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, sql_file.read_text(encoding="utf-8"), data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        for expensive_operator in (
            "CartesianProduct",
            "NestedLoopJoin",
            "BatchEvalPython",
        ):
            assert expensive_operator not in plan

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    sql_files = [SQL_FILES[test.callspec.params["name"]] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            path.stem: pool.submit(check_job, get_job_for_sql_file(path), path)
            for path in sql_files
        }


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_data):
    return submit_selected_job_checks(request, spark, small_data)


@pytest.fixture(scope="module")
def on_hostile_tables(request, spark, odd_data):
    with simulate_large_tables(spark), settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        return submit_selected_job_checks(request, spark, odd_data)


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql_on_edge_cases(on_hostile_tables, name):
    on_hostile_tables[name].result()
