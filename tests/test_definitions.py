"""Tests that every job with a SQL definition returns the same result as that SQL."""

import pytest

from hubtally.definitions import load_sql_definition, has_sql_definition
from hubtally.jobs import JOBS
from tests.support import assert_matches_sql, get_physical_plan, run_concurrently

MAIN_REPORTS = [
    "lastmile_productivity_report",
    "marketplace_daily_dashboard",
    "driver_change_tags",
    "driver_day_duplicate_flags",
]


@pytest.fixture(scope="module")
def rough_results(request, spark, rough_tables):
    def run_job(name):
        result = JOBS[name](spark, rough_tables)
        return result.toArrow(), get_physical_plan(result)

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("name", MAIN_REPORTS)
def test_report_matches_sql_definition(spark, medium_tables, name):
    assert_matches_sql(
        JOBS[name](spark, medium_tables), load_sql_definition(name), medium_tables
    )


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition_on_corrupted_tables(
    rough_results, rough_tables, name
):
    rows, plan = rough_results[name].result()
    assert assert_matches_sql(rows, load_sql_definition(name), rough_tables) > 0
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
