"""Test daily report publication to the catalog on small synthetic datasets."""

from urllib.parse import urlparse

import pytest

from hubtally import periods
from hubtally.definitions import load_sql_definition
from hubtally.plans import schedule
from tests.support import (
    assert_matches_sql,
    day,
    make_driver,
    failing,
    list_parquet_files,
    order,
    collect_sorted_rows,
    make_scan,
    source,
)


@pytest.fixture
def tables(spark):
    scans = [make_scan("a", 4, grass_date=day(n)) for n in (-3, 9, 12, 16, 17)]
    roster = [{"driver_id": 7, "status_date": day(n)} for n in (9, 9, 17)]
    return source(
        spark,
        tracking_log=scans,
        delivery_orders=[order("a")],
        driver_list=[make_driver()],
        driver_days=roster,
    )


def list_database_files(spark, database):
    database_dir = urlparse(spark.catalog.getDatabase(database).locationUri).path
    return {
        path
        for path in list_parquet_files(database_dir)
        if "/_" not in path and "run_record" not in path
    }


def test_reports_wait_for_source_data_and_catch_up(spark, tables, monkeypatch):
    schedule.publish_due_reports(spark, tables, database="daily", run_date=day(10))
    first_run_files = list_database_files(spark, "daily")
    monkeypatch.setattr(periods, "today", lambda: day(17))
    run_records = collect_sorted_rows(
        schedule.publish_due_reports(spark, tables, database="daily")
    )
    assert run_records == [
        (day(10), "change_tags", "published", 3, 2, day(17)),
        (day(10), "dashboard", "waiting", 0, 0, None),
        (day(10), "duplicate_flags", "published", 3, 2, day(17)),
        (day(10), "productivity", "published", 2, 2, day(9)),
        (day(17), "change_tags", "waiting", 3, 2, day(17)),
        (day(17), "dashboard", "waiting", 0, 0, None),
        (day(17), "duplicate_flags", "waiting", 3, 2, day(17)),
        (day(17), "productivity", "published", 4, 4, day(16)),
    ]
    assert collect_sorted_rows(spark.table("daily.productivity"), "status_date") == [
        (day(n),) for n in (-3, 9, 12, 16)
    ]
    assert not spark.catalog.tableExists("daily.dashboard")
    second_run_files = list_database_files(spark, "daily")
    assert {path.rpartition("/")[0] for path in first_run_files - second_run_files} == {
        f"productivity/period_start={day(1)}"
    }

    assert (
        collect_sorted_rows(
            schedule.publish_due_reports(
                spark, tables, database="daily", run_date="today"
            )
        )
        == run_records
    )
    assert list_database_files(spark, "daily") == second_run_files
    assert spark.table("daily.run_record").count() == 8


def test_restart_skips_reports_published_before_failure(spark, tables, monkeypatch):
    schedule.publish_due_reports(spark, tables, database="shaky", run_date=day(10))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(schedule, "change_tags", failing)
        schedule.publish_due_reports(spark, tables, database="shaky", run_date=day(18))
    assert spark.table("shaky.change_tags").count() == 3
    files_after_failure = list_database_files(spark, "shaky")
    schedule.publish_due_reports(spark, tables, database="shaky", run_date=day(18))
    assert {
        path.partition("/")[0]
        for path in files_after_failure - list_database_files(spark, "shaky")
    } == {"change_tags", "duplicate_flags"}


def test_catalog_tables_match_report_definitions(spark, small_tables):
    run_records_df = schedule.scheduled_catalog_publication(
        spark, small_tables, database="played"
    )
    assert run_records_df.count() == 12
    reports = {
        "dashboard": "marketplace_daily_dashboard",
        "change_tags": "driver_change_tags",
        "duplicate_flags": "driver_day_duplicate_flags",
    }
    for table_name, report_name in reports.items():
        assert_matches_sql(
            spark.table(f"played.{table_name}"),
            load_sql_definition(report_name),
            small_tables,
        )
    cutoff_cte = "WITH tracking_log AS (FROM main.tracking_log WHERE grass_date <= DATE '2024-10-16')"
    productivity_df = spark.table("played.productivity").selectExpr(
        "period_start", "* EXCEPT (period_start)"
    )
    assert_matches_sql(
        productivity_df,
        f"{cutoff_cte} FROM ({load_sql_definition('lastmile_half_month_backfill')})",
        small_tables,
    )
