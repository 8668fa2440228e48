"""Delivery performance metrics by driver, agency, station and region over the full tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    grouping,
    lag,
    try_divide,
    when,
)

from hubtally import rules
from hubtally.functions.clock import SECONDS_PER_HOUR, week_start
from hubtally.functions.flags import all_not_null, null_to_zero
from hubtally.operators.aggregates import count_distinct_where
from hubtally.operators.joins import lookup
from hubtally.operators.skew import salted_lookup
from hubtally.plans.roster.agencies import add_effective_agency
from hubtally.sources.scratch import materialise
from hubtally.sources.warehouse import Source, Warehouse, read_table


def get_station_deliveries(log: DataFrame) -> DataFrame:
    """Return in-market delivery scans that have a station, with the station column renamed to `station_id`."""
    scans = log.filter(
        rules.in_market()
        & rules.has_status(rules.DELIVERED)
        & all_not_null("content_station_id")
    )
    return scans.withColumnRenamed("content_station_id", "station_id")


def station_hub_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered parcels by delivering station and destination hub, and flag cross-hub flows."""
    tables = Warehouse(spark, source)
    orders = tables["delivery_orders"].filter(rules.is_standard_order())
    destinations = orders.selectExpr(
        "shipment_id", "dest_station_id AS parcel_hub_id"
    ).distinct()
    deliveries = (
        get_station_deliveries(tables["tracking_log"])
        .select("shipment_id", "station_id")
        .distinct()
    )
    flows = (
        lookup(deliveries, destinations, ["shipment_id"], "inner")
        .groupBy("station_id", "parcel_hub_id")
        .count()
    )

    station_names = tables["station_lookup"].groupBy("station_id").agg(F.min("hub"))
    enriched_flows = lookup(
        flows, station_names.toDF("station_id", "station_name"), ["station_id"]
    )
    return lookup(
        enriched_flows,
        station_names.toDF("parcel_hub_id", "parcel_hub"),
        ["parcel_hub_id"],
    ).selectExpr(
        "station_id",
        "parcel_hub_id",
        "station_name",
        "parcel_hub",
        "int(station_id <> parcel_hub_id) AS is_cross_hub",
        "count AS parcels",
    )


def agency_weekly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly driver counts, parcel counts and success rate per agency, using each day's effective agency."""
    tables = Warehouse(spark, source)
    scans = (
        tables["tracking_log"]
        .filter(
            rules.in_market()
            & rules.has_status(rules.ASSIGNED + rules.DELIVERED)
            & all_not_null("user_id", "grass_date")
        )
        .selectExpr(
            "user_id AS driver_id", "grass_date AS status_date", "shipment_id", "status"
        )
    )
    driver_days = (
        add_effective_agency(
            scans.select("driver_id", "status_date").distinct(), tables
        )
        .filter("is_listed")
        .select(
            "driver_id",
            "status_date",
            week_start("status_date").alias("week_start"),
            "agency",
        )
    )
    group_key = ["week_start", "agency"]
    driver_counts = driver_days.groupBy(*group_key).agg(
        count_distinct("driver_id").alias("drivers"), count("*").alias("worked_days")
    )
    parcel_counts = count_distinct_where(
        salted_lookup(scans, driver_days, ["driver_id", "status_date"], "inner"),
        group_key,
        "shipment_id",
        {
            "assigned": rules.has_status(rules.ASSIGNED),
            "delivered": rules.has_status(rules.DELIVERED),
        },
    )
    scorecard = lookup(
        driver_counts, parcel_counts, group_key, "inner", nulls_match=True
    )
    return scorecard.withColumn("success_rate", try_divide("delivered", "assigned"))


def region_delivery_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily delivered parcels and delivering drivers per station, subregion, region and overall.

    Distinct counts are computed at each level, so a parcel or driver seen at two stations isn't double-counted.
    """
    tables = Warehouse(spark, source)
    station_regions = (
        tables["station_lookup"]
        .select("station_id", "region_gen", "subregion")
        .distinct()
    )
    scans = lookup(
        get_station_deliveries(tables["tracking_log"]), station_regions, ["station_id"]
    )
    hierarchy = ["grass_date", "region_gen", "subregion", "station_id"]
    level = (
        when(grouping("station_id") == 0, "station")
        .when(grouping("subregion") == 0, "subregion")
        .when(grouping("region_gen") == 0, "region")
        .otherwise("total")
    )
    counts = scans.groupingSets(
        [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)], *hierarchy
    ).agg(
        level.alias("level"),
        count_distinct("shipment_id").alias("parcels"),
        count_distinct(when(rules.is_signed_in(), col("user_id"))).alias("drivers"),
    )
    return counts.select("grass_date", "level", *hierarchy[1:], "parcels", "drivers")


def top_drivers_per_station(
    spark: SparkSession, source: Source, *, places: int = 3
) -> DataFrame:
    """Rank the top drivers by deliveries per station and week, with their share of the total.

    Tied drivers share a rank and are all included.
    """
    scans = get_station_deliveries(read_table(spark, source, "tracking_log"))
    driver_totals = (
        scans.filter(rules.is_signed_in() & all_not_null("shipment_id"))
        .groupBy(
            week_start("grass_date").alias("week_start"),
            "station_id",
            col("user_id").alias("driver_id"),
        )
        .agg(count_distinct("shipment_id").alias("delivered"))
    )
    # Rank distinct totals instead of drivers: n deliveries produce at most about sqrt(2n) distinct totals.
    rank_key = ["week_start", "station_id", "delivered"]
    rank_window = Window.partitionBy("week_start", "station_id").orderBy(
        desc("delivered")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_counts = driver_totals.groupBy(*rank_key).agg(count("*").alias("tied"))
    top_ranks = tie_counts.select(
        *rank_key,
        (F.sum("tied").over(rank_window) - col("tied") + 1).alias("place"),
        (col("delivered") / expr("sum(delivered * tied)").over(unbounded_window)).alias(
            "share"
        ),
    ).filter(col("place") <= places)
    return lookup(
        driver_totals, top_ranks, rank_key, "inner", nulls_match=True
    ).withColumn("place", expr("int(place)"))


def driver_work_sessions(
    spark: SparkSession, source: Source, *, max_pause: int = 4 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionise each driver's scans to relate deliveries to working time.

    A session ends after an inactivity gap of more than `max_pause` seconds. Such a gap can't occur within a time bucket
    of that length, so the window runs over each driver's few buckets instead of their individual scans.
    """
    log = read_table(spark, source, "tracking_log")
    is_driver_activity = rules.has_status(rules.DRIVER_WORK + rules.ATTEMPT_FAILED)
    scans = log.filter(
        rules.in_market()
        & is_driver_activity
        & rules.is_signed_in()
        & all_not_null("ctime")
    ).withColumns(
        {"driver_id": col("user_id"), "slot": floor(col("ctime") / max_pause)}
    )
    time_buckets = scans.groupBy("driver_id", "slot").agg(
        F.min("ctime").alias("first"),
        F.max("ctime").alias("last"),
        count_distinct("log_id").alias("scans"),
    )
    driver_window = Window.partitionBy("driver_id").orderBy("slot")
    gap = col("first") - lag("last").over(driver_window)
    with_session_starts = time_buckets.withColumn(
        "start_time", when(gap.isNull() | (gap > max_pause), col("first"))
    )
    time_buckets = materialise(
        with_session_starts.withColumn(
            "start_time", F.max("start_time").over(driver_window)
        )
    )

    session_key = ["driver_id", "start_time"]
    sessions = time_buckets.groupBy(*session_key).agg(
        F.max("last").alias("end_time"), F.sum("scans").alias("scans")
    )
    deliveries = scans.filter(rules.has_status(rules.DELIVERED)).select(
        "driver_id", "slot", "shipment_id"
    )
    delivery_counts = (
        salted_lookup(deliveries, time_buckets, ["driver_id", "slot"], "inner")
        .groupBy(*session_key)
        .agg(count_distinct("shipment_id").alias("delivered"))
    )
    return sessions.join(delivery_counts, session_key, "left").withColumn(
        "delivered", null_to_zero("delivered")
    )
