"""Tests for the nightly run's input validation and failure recovery, and for the CLI."""

from datetime import date
from pathlib import Path

import pytest

from hubtally import cli, periods
from hubtally.definitions import load_sql_definition
from hubtally.jobs import JOBS
from hubtally.plans import nightly
from hubtally.sources.tables import OutputTable, publish
from tests.support import (
    assert_matches_sql,
    day,
    failing,
    list_parquet_files,
    collect_sorted_rows,
)


def test_failed_run_preserves_existing_table_and_resumes_on_restart(
    spark, small_tables, tmp_path, monkeypatch
):
    publish(spark.range(3), f"{tmp_path}/driver_change_tags")
    with monkeypatch.context() as patch:
        patch.setattr(nightly, "change_tags", failing)
        with pytest.raises(Exception, match="stopped"):
            nightly.nightly_report_run(spark, small_tables, target=tmp_path)
    assert OutputTable(spark, f"{tmp_path}/driver_change_tags").read().count() == 3
    completed_jobs = [
        name
        for name, in collect_sorted_rows(
            OutputTable(spark, f"{tmp_path}/run_record").read(), "job_name"
        )
    ]
    assert completed_jobs == [
        "lastmile_productivity_report",
        "marketplace_daily_dashboard",
    ]
    files_before_restart = [
        list_parquet_files(tmp_path / name) for name in completed_jobs
    ]

    run_record_df = nightly.nightly_report_run(spark, small_tables, target=tmp_path)
    assert_matches_sql(
        run_record_df, load_sql_definition("nightly_report_run"), small_tables
    )
    assert [
        list_parquet_files(tmp_path / name) for name in completed_jobs
    ] == files_before_restart

    short_period_record_df = nightly.nightly_report_run(
        spark, small_tables, last_day=day(3), target=tmp_path
    )
    assert dict(collect_sorted_rows(short_period_record_df, "job_name", "last_date"))[
        "lastmile_productivity_report"
    ] == day(3)
    assert short_period_record_df.count() == 4


def test_invalid_input_is_rejected_before_writing_output(spark, tmp_path, capsys):
    assert (
        cli.main(["nightly_report_run", str(tmp_path), "--target", f"{tmp_path}/out"])
        == 2
    )
    assert "table tracking_log is missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_passes_options_and_saves_result(spark, small_tables, tmp_path):
    period_args = ["--first-day", "2024-10-02", "--last-day", "2024-10-03"]
    assert (
        cli.main(
            [
                "lastmile_driver_scans",
                small_tables,
                *period_args,
                "--save",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        OutputTable(spark, tmp_path).read().select("status_date").distinct()
    ) == [(day(2),), (day(3),)]


def test_every_job_is_listed_in_cli_help_and_docs():
    parser = cli.build_parser()
    help_text = parser.format_help()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in job_docs
    ] == []


def test_cli_resolves_dates_relative_to_today(monkeypatch):
    monkeypatch.setattr(periods, "today", lambda: date(2025, 3, 1))
    parser = cli.build_parser()
    options = parser.parse_args(["nightly_report_run", "in"])
    assert (options.first_day, options.last_day, options.as_of) == (
        date(2025, 2, 16),
        date(2025, 2, 28),
        date(2025, 3, 1),
    )
    options = parser.parse_args(
        [
            "nightly_report_run",
            "in",
            "--first-day=today-7",
            "--last-day=yesterday",
            "--as-of=today",
        ]
    )
    assert (options.first_day, options.last_day, options.as_of) == (
        date(2025, 2, 22),
        date(2025, 2, 28),
        date(2025, 3, 1),
    )


def test_nightly_run_and_backfill_publish_catalog_tables(spark, small_tables):
    nightly.nightly_report_run(spark, small_tables, target="catalog:nightly")
    JOBS["lastmile_half_month_backfill"](
        spark, small_tables, target="catalog:nightly.history"
    )
    assert_matches_sql(
        spark.table("nightly.run_record"),
        load_sql_definition("nightly_report_run"),
        small_tables,
    )
    assert_matches_sql(
        spark.table("nightly.driver_change_tags"),
        load_sql_definition("driver_change_tags"),
        small_tables,
    )
    history_df = spark.table("nightly.history").selectExpr(
        "period_start", "* EXCEPT (period_start)"
    )
    assert_matches_sql(
        history_df, load_sql_definition("lastmile_half_month_backfill"), small_tables
    )
