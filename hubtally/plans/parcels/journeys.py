"""Parcel milestones, delivery attempts and status transitions, derived from ordered scan events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from hubtally import rules
from hubtally.functions.flags import all_not_null, flag
from hubtally.operators.sequences import SequenceWindow
from hubtally.operators.skew import aggregate_by_key
from hubtally.sources.warehouse import Source, read_table

PARCEL_KEY = ("shipment_id",)
SCAN_ORDER = ("ctime", "log_id")

MILESTONES = {
    "hub_arrival_time": rules.ARRIVED_AT_HUB,
    "fed_time": rules.FED,
    "assigned_time": rules.ASSIGNED,
    "delivered_time": rules.DELIVERED,
    "returned_time": rules.SENT_BACK,
}


def read_parcel_scans(
    spark: SparkSession, source: Source, *required_cols: str
) -> DataFrame:
    """Read in-market scans where the parcel key and all `required_cols` are non-null."""
    return read_table(spark, source, "tracking_log").filter(
        rules.in_market() & all_not_null(*PARCEL_KEY, *required_cols)
    )


def parcel_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each parcel's journey in one row: its milestones, stations, failed attempts and state."""
    scans = read_parcel_scans(spark, source).select(
        *PARCEL_KEY, *SCAN_ORDER, "status", "content_station_id"
    )
    return aggregate_by_key(scans, PARCEL_KEY, _aggregate_milestones)


def _aggregate_milestones(scans: DataFrame) -> DataFrame:
    state = (
        when(bool_or(rules.has_status(rules.DELIVERED)), "delivered")
        .when(bool_or(rules.has_status(rules.SENT_BACK)), "returned")
        .otherwise("open")
    )
    scans_by_parcel = scans.distinct().groupBy(*PARCEL_KEY)
    return scans_by_parcel.agg(
        F.min("ctime").alias("first_scan_time"),
        *[
            F.min(when(rules.has_status(codes), col("ctime"))).alias(name)
            for name, codes in MILESTONES.items()
        ],
        count("*").alias("scans"),
        count_if(rules.has_status(rules.ATTEMPT_FAILED)).alias("failed_attempts"),
        count_distinct("content_station_id").alias("stations"),
        state.alias("state"),
    )


def delivery_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one delivery attempt per assignment, with its attempt number, outcome and duration.

    The outcome comes from the parcel's next assignment, delivery or failure scan, and is open if there is none.
    """
    scans = (
        read_parcel_scans(spark, source, "ctime")
        .filter(
            rules.has_status(rules.ASSIGNED + rules.DELIVERED + rules.ATTEMPT_FAILED)
        )
        .select(
            *PARCEL_KEY,
            *SCAN_ORDER,
            "status",
            "user_id",
            flag(rules.has_status(rules.ASSIGNED)).alias("attempts"),
        )
    )
    scan_window = SequenceWindow(
        PARCEL_KEY, SCAN_ORDER, following=["status", "ctime"], running=["attempts"]
    )
    next_status = col("next_status")
    outcome = (
        when(next_status.isNull(), "open")
        .when(next_status.isin(*rules.DELIVERED), "delivered")
        .when(next_status.isin(*rules.ATTEMPT_FAILED), "failed")
        .otherwise("reassigned")
    )
    assignments = scan_window.over(scans, distinct=True).filter("attempts = 1")
    return assignments.select(
        "shipment_id",
        col("running_attempts").cast("int").alias("attempt_no"),
        "user_id",
        col("ctime").alias("assigned_time"),
        outcome.alias("outcome"),
        when(
            ~next_status.isin(*rules.ASSIGNED), col("next_ctime") - col("ctime")
        ).alias("seconds_taken"),
    )


def status_transition_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and mean duration of each status transition, to detect skipped steps or invalid transitions."""
    scans = read_parcel_scans(spark, source, "status", "ctime").select(
        *PARCEL_KEY, *SCAN_ORDER, "status"
    )
    lagged_scans = SequenceWindow(
        PARCEL_KEY, SCAN_ORDER, previous=["status", *SCAN_ORDER]
    ).over(scans)
    transitions = (
        # Duplicate scans are adjacent in sort order, so this drops them along with each parcel's first scan.
        lagged_scans.filter("prev_log_id <> log_id")
        .withColumnsRenamed({"prev_status": "from_status", "status": "to_status"})
        .groupBy("from_status", "to_status", *PARCEL_KEY)
        .agg(
            count("*").alias("transitions"), expr("sum(ctime - prev_ctime) AS seconds")
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("transitions").alias("transitions"),
            count("*").alias("parcels"),
            (F.sum("seconds") / F.sum("transitions")).alias("mean_seconds"),
        )
    )
    # Window partitions stay small: each holds one row per `to_status`.
    return transitions.selectExpr(
        "*", "transitions / sum(transitions) OVER (PARTITION BY from_status) AS share"
    )
