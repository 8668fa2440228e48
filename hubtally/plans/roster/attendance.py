"""Driver-day deduplication, work streaks and reconciliation of the roster against scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    row_number,
    unix_date,
)

from hubtally import rules
from hubtally.functions.flags import all_not_null
from hubtally.operators.aggregates import most_complete_row
from hubtally.operators.changes import flag_duplicates
from hubtally.operators.timeline import daily_window
from hubtally.sources.scratch import resolve_output_path
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, read_table

DRIVER_DAY_KEY = ("driver_id", "status_date")


def driver_day_duplicate_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag every roster row whose driver and date occur more than once. All rows and columns are kept."""
    return flag_duplicates(
        read_table(spark, source, "driver_days", as_stored=True), DRIVER_DAY_KEY
    )


def driver_day_deduplicate(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Publish the roster deduplicated by driver and date, listing the columns with conflicting values.

    The most complete row is written to `<target>/roster` without merging values from its duplicates. Rows with
    a null driver or date go to `<target>/quarantine`.
    """
    roster = read_table(spark, source, "driver_days")
    output_path = resolve_output_path(spark, target, "resolved_roster")
    publish(roster.filter(~all_not_null(*DRIVER_DAY_KEY)), f"{output_path}/quarantine")

    attributes = [column for column in roster.columns if column not in DRIVER_DAY_KEY]
    conflicts = [
        expr(f"IF(min({column}) <> max({column}), '{column}', NULL)")
        for column in attributes
    ]
    # Most driver-days have a single row and can skip conflict resolution.
    flagged = flag_duplicates(
        roster.filter(all_not_null(*DRIVER_DAY_KEY)), DRIVER_DAY_KEY
    )
    unique_rows = flagged.filter("is_duplicate = 0").selectExpr(
        *roster.columns, "1L AS source_rows", "'' AS conflicts"
    )
    deduplicated = (
        flagged.filter("is_duplicate = 1")
        .groupBy(*DRIVER_DAY_KEY)
        .agg(
            most_complete_row(attributes).alias("kept"),
            count("*").alias("source_rows"),
            concat_ws(",", *conflicts).alias("conflicts"),
        )
        .select(*DRIVER_DAY_KEY, "kept.*", "source_rows", "conflicts")
    )
    return publish(unique_rows.unionByName(deduplicated), f"{output_path}/roster")


def driver_work_streaks(
    spark: SparkSession, source: Source, *, min_days: int = 7
) -> DataFrame:
    """Find streaks in which a driver was rostered for at least `min_days` consecutive days."""
    driver_days = (
        read_table(spark, source, "driver_days")
        .filter(all_not_null(*DRIVER_DAY_KEY))
        .select(*DRIVER_DAY_KEY)
        .distinct()
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("status_date") - row_number().over(
        daily_window(["driver_id"], "status_date")
    )
    return (
        driver_days.withColumn("streak", streak_id)
        .groupBy("driver_id", "streak")
        .agg(
            F.min("status_date").alias("first_date"),
            F.max("status_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def roster_scan_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each day's roster against scan activity to count no-shows and unplanned work."""
    rostered = read_table(spark, source, "driver_days").select(
        *DRIVER_DAY_KEY, lit(True).alias("is_roster")
    )
    log = read_table(spark, source, "tracking_log")
    work_scans = log.filter(
        rules.in_market() & rules.has_status(rules.DRIVER_WORK + rules.ATTEMPT_FAILED)
    )
    driver_days = (
        rostered.union(work_scans.select(rules.scanner_id(), "grass_date", lit(False)))
        .filter(all_not_null(*DRIVER_DAY_KEY))
        .groupBy(*DRIVER_DAY_KEY)
        .agg(
            expr("bool_or(is_roster) AS is_rostered"),
            expr("bool_or(NOT is_roster) AS has_worked"),
        )
    )
    return driver_days.groupBy("status_date").agg(
        expr("count_if(is_rostered) AS rostered"),
        expr("count_if(has_worked) AS working"),
        expr("count_if(NOT has_worked) AS without_scans"),
        expr("count_if(NOT is_rostered) AS off_roster"),
    )
