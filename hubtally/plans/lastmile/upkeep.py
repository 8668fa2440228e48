"""Backfilling the productivity table and incrementally refreshing it with late-arriving scans."""

from __future__ import annotations

from collections import ChainMap
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from hubtally import rules
from hubtally.operators.joins import lookup
from hubtally.periods import FIRST_DAY, LAST_DAY, Period
from hubtally.plans.lastmile.detail import aggregate_orders_by_parcel
from hubtally.plans.lastmile.report import productivity
from hubtally.plans.lastmile.scans import has_operator_tag, read_period_log
from hubtally.sources.scratch import ScratchSpace
from hubtally.sources.tables import OutputTable, resolve_target
from hubtally.sources.warehouse import Source, Tables, Warehouse


def list_half_month_periods(log: DataFrame) -> list[Period]:
    """Return the half-month periods present in the log, in chronological order."""
    return sorted(
        {
            Period.half_month(row.grass_date)
            for row in log.select("grass_date").distinct().collect()
        }
    )


def backfill(
    tables: Tables,
    table: OutputTable,
    *,
    rebuild_day: date | None = None,
    known_through: date = date.max,
    **notes: Any,
) -> None:
    """Write a partition of `table` for each unfinished half month in the log and the one containing `rebuild_day`.

    The log is read only through `known_through`, and periods that end later aren't marked as finished. Each partition
    is committed together with its progress metadata; `notes` are committed with the last partition.
    """
    log = tables["tracking_log"].filter(col("grass_date") <= known_through)
    tables, finished = ChainMap({"tracking_log": log}, tables), set(
        table.notes.get("finished", [])
    )
    pending = {
        period
        for period in list_half_month_periods(log)
        if period.first_day.isoformat() not in finished
    }
    pending |= {Period.half_month(rebuild_day)} if rebuild_day else set()
    if not pending:
        return
    with ScratchSpace(table.spark) as scratch:
        orders = scratch.save(aggregate_orders_by_parcel(tables["delivery_orders"]))
        for period in sorted(pending):
            finished |= (
                {period.first_day.isoformat()}
                if period.last_day <= known_through
                else set()
            )
            progress = {
                "finished": sorted(finished),
                **(notes if period == max(pending) else {}),
            }
            table.replace_slices(
                _build_period_partition(tables, period, orders),
                [period.first_day],
                **progress,
            )


def _build_period_partition(
    tables: Tables, period: Period, orders: DataFrame | None = None
) -> DataFrame:
    return productivity(tables, period, orders=orders).select(
        lit(period.first_day).alias("period_start"), "*"
    )


def lastmile_half_month_backfill(
    spark: SparkSession,
    source: Source,
    *,
    rebuild_day: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Backfill the productivity table for every half month in the log, resuming where an earlier run stopped.

    Each half month is computed independently. The one containing `rebuild_day` is always rebuilt.
    """
    tables = Warehouse(spark, source)
    table = OutputTable(
        spark,
        resolve_target(spark, target, "lastmile_backfill"),
        slice_by="period_start",
    )
    backfill(tables, table, rebuild_day=rebuild_day)
    if not table.exists:
        table.replace(
            _build_period_partition(tables, Period(FIRST_DAY, LAST_DAY)).filter(
                lit(False)
            )
        )
    return table.read()


def publish_at_period_close(
    tables: Tables, table: OutputTable, close_snapshot: OutputTable, period: Period
) -> None:
    """Publish the table, partitioned by day, from scans ingested by the end of `period`, and save a snapshot."""
    on_time_scans = tables["tracking_log"].filter(
        col("ingest_time").cast("date") <= period.last_day
    )
    report = productivity(ChainMap({"tracking_log": on_time_scans}, tables), period)
    close_snapshot.replace(report.withColumn("is_restated", lit(0)), period=str(period))
    table.replace(close_snapshot.read(), period=str(period))


def refresh_affected_days(
    tables: Tables,
    table: OutputTable,
    close_snapshot: OutputTable,
    period: Period,
    since: date,
) -> list[date]:
    """Recompute the days that may be affected by scans ingested on or after `since`, and return those days."""
    days = _find_affected_days(read_period_log(tables, period), since)
    if days:
        report = productivity(tables, period, days)
        joined = lookup(
            report, close_snapshot.read(days), report.columns, nulls_match=True
        )
        table.replace_slices(
            joined.withColumn("is_restated", coalesce("is_restated", lit(1))), days
        )
    return days


def _find_affected_days(log: DataFrame, since: date) -> list[date]:
    """Return days with late-arriving work scans, or with untagged work scans whose user's first tag arrived late."""
    is_work_scan = rules.in_market() & rules.has_status(rules.DRIVER_WORK)
    ingest_date = col("ingest_time").cast("date")
    user_days = log.groupBy("user_id", "grass_date").agg(
        bool_or(is_work_scan & (ingest_date >= since)).alias("has_late_work"),
        bool_or(is_work_scan & ~has_operator_tag()).alias("has_untagged_work"),
        F.min(when(has_operator_tag(), ingest_date)).alias("first_tag"),
    )
    is_newly_known = F.min("first_tag").over(Window.partitionBy("user_id")) >= since
    is_affected = col("has_late_work") | (col("has_untagged_work") & is_newly_known)
    days = (
        user_days.withColumn("is_affected", is_affected)
        .filter("is_affected")
        .select("grass_date")
        .distinct()
    )
    return sorted(row.grass_date for row in days.collect())


def lastmile_late_scan_refresh(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    since: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Refresh a published productivity table with late-arriving scans and flag the restated rows.

    If `target` doesn't contain this period's table, it is first published as of period close, with a snapshot saved to
    `<target>_at_close`. `is_restated` is 1 for rows not in that snapshot. Scans ingested before `since` (by default,
    the day after the period) are assumed to be in the table already.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    target = resolve_target(spark, target, "lastmile_refresh").rstrip("/")
    table, close_snapshot = (
        OutputTable(spark, name, slice_by="status_date")
        for name in (target, f"{target}_at_close")
    )
    if (
        not table.notes.get("period")
        == close_snapshot.notes.get("period")
        == str(period)
    ):
        publish_at_period_close(tables, table, close_snapshot, period)
        since = None
    refresh_affected_days(
        tables, table, close_snapshot, period, since or last_day + timedelta(days=1)
    )
    return table.read()
