"""Orchestration of the four nightly report jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from hubtally.periods import AS_OF, FIRST_DAY, LAST_DAY, Period
from hubtally.plans.lastmile.report import productivity
from hubtally.plans.marketplace.dashboard import dashboard
from hubtally.plans.roster.attendance import driver_day_duplicate_flags
from hubtally.plans.roster.changes import change_tags
from hubtally.sources.schemas import SCHEMAS
from hubtally.sources.tables import OutputTable, resolve_target, build_table_target
from hubtally.sources.warehouse import Source, Warehouse, read_table, validate_source

REPORT_SOURCES = [name for name in SCHEMAS if name != "return_pickup_log"]


@dataclass(frozen=True)
class Report:
    """Definition of a report table: its name, date column and compute function."""

    name: str
    date_column: str
    compute: Callable[[], DataFrame]

    def summarise(self, df: DataFrame) -> DataFrame:
        """Return the report's row count and date coverage as a single row for the run record."""
        return df.select(
            lit(self.name).alias("job_name"),
            count("*").alias("row_count"),
            count_distinct(self.date_column).alias("date_count"),
            F.min(self.date_column).alias("first_date"),
            F.max(self.date_column).alias("last_date"),
        )


def nightly_report_run(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    as_of: date = AS_OF,
    run_id: str = "",
    target: str | None = None,
) -> DataFrame:
    """Validate the sources, publish the four report tables under `target`, and return the run record.

    The target is a directory or `catalog:<database>`. A row is added to `run_record` as each job finishes. A restart
    with the same parameters skips finished jobs; a different `run_id` forces a rerun. A failed job leaves its
    previously published table in place.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    validate_source(spark, source, REPORT_SOURCES)
    roster = read_table(spark, source, "driver_days", as_stored=True)
    reports = [
        Report(
            "lastmile_productivity_report",
            "status_date",
            lambda: productivity(tables, period),
        ),
        Report(
            "marketplace_daily_dashboard",
            "grass_date",
            lambda: dashboard(tables, as_of),
        ),
        Report("driver_change_tags", "status_date", lambda: change_tags(roster)),
        Report(
            "driver_day_duplicate_flags",
            "status_date",
            lambda: driver_day_duplicate_flags(spark, source),
        ),
    ]
    base_target = resolve_target(spark, target, "nightly_reports")
    run = [str(parameter) for parameter in (source, first_day, last_day, as_of, run_id)]
    run_record = OutputTable(spark, build_table_target(base_target, "run_record"))
    for report in reports:
        table = OutputTable(spark, build_table_target(base_target, report.name))
        is_published = table.notes.get("run") == run
        if not is_published:
            table.replace(report.compute(), run=run)
        if not is_published or report.name not in _read_finished_jobs(run_record, run):
            _record_finished_job(
                run_record, run, report.name, report.summarise(table.read())
            )
    return run_record.read()


def _read_finished_jobs(run_record: OutputTable, run: list[str]) -> list[str]:
    metadata = run_record.notes
    return metadata["finished"] if metadata.get("run") == run else []


def _record_finished_job(
    run_record: OutputTable, run: list[str], job_name: str, summary: DataFrame
) -> None:
    other_jobs = [
        name for name in _read_finished_jobs(run_record, run) if name != job_name
    ]
    summaries = (
        run_record.read().filter(col("job_name").isin(other_jobs)).unionByName(summary)
        if other_jobs
        else summary
    )
    run_record.replace(summaries, run=run, finished=[*other_jobs, job_name])
