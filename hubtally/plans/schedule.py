"""Daily scheduled publication of the four reports as named catalog tables, with no date arguments required."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from hubtally.operators.joins import union_all
from hubtally.periods import parse_day
from hubtally.plans.lastmile.upkeep import backfill
from hubtally.plans.marketplace.dashboard import dashboard
from hubtally.plans.nightly import REPORT_SOURCES
from hubtally.plans.roster.attendance import driver_day_duplicate_flags
from hubtally.plans.roster.changes import change_tags
from hubtally.sources.scratch import resolve_output_path
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import (
    CATALOG_PREFIX,
    Source,
    Warehouse,
    read_table,
    validate_source,
)

RUN_DATES = "2022-04-01,2024-10-10,2024-10-17"


@dataclass(frozen=True)
class Publication:
    """A report table that is due once source table `awaits` has a row whose `awaited_date` column is yesterday.

    `write` is called with the output table and the metadata to commit with the data.
    """

    name: str
    date_column: str
    awaits: str
    awaited_date: str
    write: Callable[..., None]
    slice_by: str | None = None

    def describe(self, table: OutputTable, run_date: date, state: str) -> DataFrame:
        """Build the table's summary row for the run record."""
        empty_df = table.spark.range(0).select(
            lit(None).cast("date").alias(self.date_column)
        )
        return (table.read() if table.exists else empty_df).select(
            lit(run_date).alias("run_date"),
            lit(self.name).alias("table_name"),
            lit(state).alias("state"),
            count("*").alias("row_count"),
            count_distinct(self.date_column).alias("date_count"),
            F.max(self.date_column).alias("last_date"),
        )


def publish_due_reports(
    spark: SparkSession,
    source: Source,
    *,
    database: str = "reports",
    run_date: date | str = "today",
) -> DataFrame:
    """Publish each report whose source has yesterday's data to `database`, and return the run record.

    A report with a stale source is marked as waiting and its table is left unchanged. The productivity table backfills
    missed half months and rebuilds incomplete ones. A rerun with the same `run_date` skips tables already published.
    """
    run_day = parse_day(str(run_date or "today"))
    yesterday = run_day - timedelta(days=1)
    tables = Warehouse(spark, source)
    validate_source(spark, source, REPORT_SOURCES)

    summary_dfs = []
    for report in _build_publications(spark, source, run_day):
        table = OutputTable(
            spark, f"{CATALOG_PREFIX}{database}.{report.name}", report.slice_by
        )
        is_due = (
            not tables[report.awaits]
            .filter(col(report.awaited_date) == yesterday)
            .isEmpty()
        )
        if is_due and table.notes.get("run_date") != run_day.isoformat():
            report.write(table, run_date=run_day.isoformat())
        summary_dfs.append(
            report.describe(table, run_day, "published" if is_due else "waiting")
        )
    run_record = OutputTable(
        spark, f"{CATALOG_PREFIX}{database}.run_record", slice_by="run_date"
    )
    run_record.replace_slices(union_all(summary_dfs), [run_day])
    return run_record.read()


def scheduled_catalog_publication(
    spark: SparkSession,
    source: Source,
    *,
    database: str | None = None,
    run_dates: str = RUN_DATES,
) -> DataFrame:
    """Run the daily publication for each of the comma-separated `run_dates`, and return the run record.

    If `database` is omitted, a new one is created under the checkpoint directory, so a schedule can be tested without
    affecting production tables.
    """
    if database is None:
        database = f"hubtally_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION '{resolve_output_path(spark, None, 'catalog')}'"
        )
    for run_date in run_dates.split(","):
        run_record_df = publish_due_reports(
            spark, source, database=database, run_date=run_date
        )
    return run_record_df


def _build_publications(
    spark: SparkSession, source: Source, run_date: date
) -> list[Publication]:
    tables = Warehouse(spark, source)
    roster_df = read_table(spark, source, "driver_days", as_stored=True)

    def overwrite(
        build_df: Callable[..., DataFrame], *args: object
    ) -> Callable[..., None]:
        return lambda table, **metadata: table.replace(build_df(*args), **metadata)

    run_backfill = partial(backfill, tables, known_through=run_date - timedelta(days=1))
    flag_duplicates = overwrite(driver_day_duplicate_flags, spark, source)
    return [
        Publication(
            "dashboard",
            "grass_date",
            "user_snapshots",
            "grass_date",
            overwrite(dashboard, tables, run_date),
        ),
        Publication(
            "productivity",
            "status_date",
            "tracking_log",
            "grass_date",
            run_backfill,
            slice_by="period_start",
        ),
        Publication(
            "change_tags",
            "status_date",
            "driver_days",
            "status_date",
            overwrite(change_tags, roster_df),
        ),
        Publication(
            "duplicate_flags",
            "status_date",
            "driver_days",
            "status_date",
            flag_duplicates,
        ),
    ]
