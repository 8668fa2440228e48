"""Station service-level metrics: lead times, backlogs, delivery failures and scan gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    lag,
    least,
    posexplode,
    struct,
    when,
)

from hubtally import rules
from hubtally.functions.clock import SECONDS_PER_DAY, week_start
from hubtally.functions.flags import all_not_null
from hubtally.functions.text import blank_to_null
from hubtally.operators.aggregates import min_row_per_key
from hubtally.operators.payloads import with_json_object
from hubtally.operators.quantiles import summarize_distribution
from hubtally.operators.timeline import forward_fill_days, running_total
from hubtally.plans.parcels.journeys import PARCEL_KEY, SCAN_ORDER, read_parcel_scans
from hubtally.sources.warehouse import Source, read_table


def hub_lead_time_percentiles(
    spark: SparkSession, source: Source, *, promised_days: int = 3
) -> DataFrame:
    """Compute order-to-delivery lead time per delivering station: exact median, 90th percentile and on-time share.

    Parcels with a negative lead time are excluded as clock errors.
    """
    scans = read_parcel_scans(spark, source, "ctime").filter(
        rules.has_status(rules.DELIVERED)
    )
    deliveries = min_row_per_key(
        scans.select(*PARCEL_KEY, *SCAN_ORDER, "content_station_id"),
        PARCEL_KEY,
        SCAN_ORDER,
    )
    orders = read_table(spark, source, "delivery_orders").filter(
        rules.in_market() & all_not_null("ctime")
    )
    lead_times = (
        deliveries.join(
            orders.groupBy(*PARCEL_KEY).agg(F.min("ctime").alias("ordered")),
            "shipment_id",
        )
        .selectExpr("content_station_id AS station_id", "ctime - ordered AS seconds")
        .filter("seconds >= 0")
    )
    on_time = {"on_time": col("seconds") <= promised_days * SECONDS_PER_DAY}
    hub_stats = summarize_distribution(
        lead_times,
        ["station_id"],
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90},
        on_time,
    )
    return hub_stats.selectExpr(
        "station_id",
        "size AS parcels",
        "p50_seconds",
        "p90_seconds",
        "on_time / size AS on_time_share",
    )


def hub_daily_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count parcel arrivals, closures and end-of-day backlog per hub and day.

    A parcel is attributed to the first hub it arrived at, and is closed once delivered or returned at any station.
    """
    is_arrival = rules.has_status(rules.ARRIVED_AT_HUB) & all_not_null(
        "content_station_id"
    )
    is_closure = rules.has_status(rules.DELIVERED + rules.SENT_BACK)
    parcels = (
        read_parcel_scans(spark, source)
        .filter(is_arrival | is_closure)
        .groupBy(*PARCEL_KEY)
        .agg(
            F.min(
                when(is_arrival, struct("grass_date", "log_id", "content_station_id"))
            ).alias("arrival"),
            F.min(when(is_closure, col("grass_date"))).alias("closing"),
        )
        .filter(all_not_null("arrival"))
    )
    closure_date = when(
        all_not_null("closing"), greatest("closing", "arrival.grass_date")
    )
    events = parcels.select(
        col("arrival.content_station_id").alias("station_id"),
        posexplode(array("arrival.grass_date", closure_date)).alias(
            "is_closing", "date_id"
        ),
    )
    daily_counts = (
        events.filter(all_not_null("date_id"))
        .groupBy("station_id", "date_id")
        .agg(
            expr("count_if(is_closing = 0) AS arrived"),
            expr("count_if(is_closing = 1) AS closed"),
        )
        .withColumn(
            "backlog",
            running_total(expr("arrived - closed"), ["station_id"], "date_id"),
        )
    )
    calendar = read_table(spark, source, "calendar_days")
    last_log_date = (
        read_table(spark, source, "tracking_log").select(F.max("grass_date")).scalar()
    )
    last_day = least(last_log_date, calendar.select(F.max("date_id")).scalar())
    zero_fill_exprs = [
        f"IF(is_filled, 0, {name}) AS {name}" for name in ("arrived", "closed")
    ]
    return (
        forward_fill_days(daily_counts, ["station_id"], "date_id", until=last_day)
        .join(calendar, "date_id", "left_semi")
        .selectExpr("station_id", "date_id", *zero_fill_exprs, "backlog")
    )


def hub_failure_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed delivery attempts by station, week and driver-reported reason, if any.

    A failure scan with a null `shipment_id` counts towards `attempts` but not `parcels`.
    """
    tracking_log = read_table(spark, source, "tracking_log")
    failures = tracking_log.filter(
        rules.in_market() & rules.has_status(rules.ATTEMPT_FAILED)
    )
    return (
        with_json_object(failures, "content", "reason string", "payload")
        .groupBy(
            week_start("grass_date").alias("week_start"),
            col("content_station_id").alias("station_id"),
            blank_to_null("payload.reason").alias("reason"),
        )
        .agg(
            count_distinct("log_id").alias("attempts"),
            count_distinct("shipment_id").alias("parcels"),
        )
    )


def station_scan_gaps(
    spark: SparkSession, source: Source, *, min_seconds: int = 600, times_mean: int = 5
) -> DataFrame:
    """Detect gaps in each station's scans that may indicate outages or data loss.

    A gap is reported if it exceeds both `min_seconds` and `times_mean` times the station's mean gap. Such a gap cannot
    fit inside a time bucket of `min_seconds`, so only buckets are sorted, and their number doesn't grow with traffic.
    """
    tracking_log = read_table(spark, source, "tracking_log")
    time_buckets = (
        tracking_log.filter(
            rules.in_market() & all_not_null("content_station_id", "ctime")
        )
        .selectExpr("content_station_id AS station_id", "ctime")
        .distinct()
        .groupBy("station_id", floor(col("ctime") / min_seconds).alias("slot"))
        .agg(
            F.min("ctime").alias("first"),
            F.max("ctime").alias("last"),
            count("*").alias("moments"),
        )
    )
    ordered_window = Window.partitionBy("station_id").orderBy("slot")
    station_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = time_buckets.select(
        "station_id",
        lag("last").over(ordered_window).alias("gap_start"),
        col("first").alias("gap_end"),
        (
            F.max("last").over(station_window) - F.min("first").over(station_window)
        ).alias("span"),
        (F.sum("moments").over(station_window) - 1).alias("gaps"),
    )
    exceeds_threshold = f"gap_seconds > greatest({min_seconds:d}, {times_mean:d} * span div nullif(gaps, 0))"
    return (
        gaps.withColumn("gap_seconds", expr("gap_end - gap_start"))
        .filter(exceeds_threshold)
        .drop("span", "gaps")
    )
