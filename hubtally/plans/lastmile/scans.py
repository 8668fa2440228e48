"""Filtering tracking log scans and attributing them to drivers and stations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    when,
)

from hubtally import rules
from hubtally.functions.flags import all_not_null
from hubtally.functions.text import last_path_element, parse_tag_name
from hubtally.operators.skew import filter_by_keys
from hubtally.periods import FIRST_DAY, LAST_DAY, Period
from hubtally.sources.warehouse import Source, Tables, Warehouse, read_table


def read_period_log(
    tables: Tables, period: Period, table_name: str = "tracking_log"
) -> DataFrame:
    """Read the log rows whose `grass_date` is within `period` and present in the calendar table."""
    days = (
        tables["calendar_days"]
        .filter(period.holds("date_id"))
        .selectExpr("date_id AS grass_date")
    )
    return (
        tables[table_name]
        .filter(period.holds("grass_date"))
        .join(days, "grass_date", "left_semi")
    )


def has_operator_tag() -> Column:
    """Return whether a scan has a non-empty operator tag. The result is never null."""
    return isnotnull("operator") & (col("operator") != "")


def find_unknown_users(log: DataFrame) -> DataFrame:
    """Return users with no operator tag on any of their rows in `log`. Their scans are excluded from counts."""
    users = (
        log.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(bool_or(has_operator_tag()).alias("is_known"))
    )
    return users.filter("NOT is_known").select("user_id")


def get_driver_scans(
    tables: Tables, period: Period, statuses: tuple[int, ...] = rules.DRIVER_WORK
) -> DataFrame:
    """Return the period's scans by known users, with `status_date`, `driver_id` and `station_id`."""
    log = read_period_log(tables, period)
    return attribute_scans_to_drivers(log, statuses, find_unknown_users(log))


def attribute_scans_to_drivers(
    log: DataFrame, statuses: Sequence[int], unknown_users: DataFrame
) -> DataFrame:
    """Return in-market scans with one of `statuses`, a station and a user not in `unknown_users`, adding `driver_id`."""
    eligible_scans = log.filter(
        rules.in_market()
        & rules.has_status(statuses)
        & all_not_null("user_id", "content_station_id")
    )
    known_user_scans = filter_by_keys(
        eligible_scans.drop("content", "order_path"), unknown_users, "left_anti"
    )
    scans = known_user_scans.withColumn("driver_id", rules.scanner_id())
    return scans.withColumnsRenamed(
        {"grass_date": "status_date", "content_station_id": "station_id"}
    )


def lastmile_driver_scans(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """List a period's delivery and feeding scans with the driver who made each.

    If no user was signed in on the device, the driver is parsed from the operator tag. Duplicate rows are preserved.
    """
    scans = get_driver_scans(Warehouse(spark, source), Period(first_day, last_day))
    return scans.select(
        "log_id", "status_date", "shipment_id", "driver_id", "status", "station_id"
    )


def scan_station_from_path(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each scan's station, falling back to the last element of the route path when it is null."""
    recorded_station = col("content_station_id")
    scans = read_table(spark, source, "tracking_log").withColumn(
        "station_id", coalesce(recorded_station, last_path_element("order_path"))
    )
    station_source = (
        when(recorded_station.isNotNull(), "column")
        .when(all_not_null("station_id"), "path")
        .otherwise("none")
    )
    return scans.select(
        "log_id", "station_id", station_source.alias("found_in")
    ).distinct()


def operator_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List all scan operators with the name from their latest operator tag.

    `recovered_scans` counts scans attributed from the tag alone because no user was signed in on the device.
    """
    log = read_table(spark, source, "tracking_log").filter(
        has_operator_tag() & all_not_null("user_id")
    )
    scans = log.select(
        "log_id",
        "grass_date",
        rules.scanner_id().alias("operator_id"),
        parse_tag_name("operator").alias("operator_name"),
        (~rules.is_signed_in()).alias("is_recovered"),
    )
    return (
        scans.filter(all_not_null("operator_id"))
        .distinct()
        .groupBy("operator_id")
        .agg(
            max_by("operator_name", "log_id").alias("operator_name"),
            count("*").alias("scans"),
            count_if("is_recovered").alias("recovered_scans"),
            F.min("grass_date").alias("first_date"),
            F.max("grass_date").alias("last_date"),
        )
    )
