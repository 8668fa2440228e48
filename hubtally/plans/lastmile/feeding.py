"""Reports on feeding, where one driver (the feeder) brings parcels to another (the rider) for delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, struct, when

from hubtally import rules
from hubtally.functions.clock import local_time
from hubtally.functions.flags import all_not_null, null_to_zero
from hubtally.operators.components import connected_components
from hubtally.operators.joins import lookup
from hubtally.operators.payloads import with_json_integers
from hubtally.operators.skew import salted_lookup
from hubtally.periods import FIRST_DAY, LAST_DAY, Period
from hubtally.plans.lastmile.counts import (
    DRIVER_DAY_KEY,
    to_work_events,
    get_count_columns,
    count_parcels_by_step,
)
from hubtally.plans.lastmile.detail import (
    find_skewed_parcels,
    aggregate_orders_by_parcel,
)
from hubtally.plans.lastmile.scans import get_driver_scans, read_period_log
from hubtally.sources.scratch import materialise
from hubtally.sources.warehouse import Source, Warehouse, read_table

FEEDING_STEPS = {"fed_assigned": rules.FEEDING_ASSIGNED, "fed_success": rules.FED}
FED_COUNT_COLUMNS = get_count_columns(FEEDING_STEPS)


def get_feeding_scans(log: DataFrame) -> DataFrame:
    """Return the market's feeding scans with the feeder's ID as `pre_driver_id`, null if missing or invalid."""
    scans = log.filter(rules.in_market() & rules.has_status(rules.FEEDING))
    return with_json_integers(scans, "content", "pre_driver_id")


def get_first_feedings(log: DataFrame) -> DataFrame:
    """Return the earliest non-null `ctime` and its `pre_driver_id` per day, parcel and feeding status."""
    first_record = F.min(
        when(all_not_null("ctime"), struct("ctime", "log_id", "pre_driver_id"))
    ).alias("first")
    keys = ["grass_date", "shipment_id", "status"]
    return (
        get_feeding_scans(log)
        .groupBy(*keys)
        .agg(first_record)
        .select(*keys, "first.ctime", "first.pre_driver_id")
    )


def get_feeding_work_events(log: DataFrame) -> DataFrame:
    """Convert the first feeding records to work events attributed to the feeder, with a null `station_id`."""
    first_feedings = get_first_feedings(log).withColumnsRenamed(
        {"grass_date": "status_date", "pre_driver_id": "driver_id"}
    )
    return to_work_events(
        first_feedings.withColumn("station_id", lit(None).cast("bigint")), FEEDING_STEPS
    )


def get_handovers(log: DataFrame) -> DataFrame:
    """Return completed feedings between two different drivers, with `feeder_id` and `rider_id` added."""
    fed_scans = log.filter(rules.in_market() & rules.has_status(rules.FED))
    column_mapping = {"pre_driver_id": "feeder_id", "driver_id": "rider_id"}
    parsed = with_json_integers(
        fed_scans, "content", *column_mapping
    ).withColumnsRenamed(column_mapping)
    return parsed.filter("feeder_id > 0 AND rider_id > 0 AND feeder_id <> rider_id")


def first_feeding_records(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Find each parcel's earliest feeding record per day and status, which determines the credited driver.

    If that record's payload has no feeder ID, no driver is credited: there is no fallback to later records.
    """
    first_feedings = get_first_feedings(
        read_period_log(Warehouse(spark, source), Period(first_day, last_day))
    )
    feeding_time = local_time("ctime").alias("first_feeding_time")
    return first_feedings.select(
        "grass_date", "shipment_id", "status", feeding_time, "pre_driver_id"
    )


def fed_counts_by_driver_day(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count the parcels assigned for feeding and successfully fed per active driver and day.

    A driver is active if they appear anywhere in the period's scan detail, and gets a row per listed name.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    work_events = to_work_events(
        get_driver_scans(tables, period), {"scanned": rules.DRIVER_WORK}
    ).unionByName(get_feeding_work_events(read_period_log(tables, period)))
    orders = aggregate_orders_by_parcel(tables["delivery_orders"])
    skewed_parcels = find_skewed_parcels(tables["tracking_log"], period)
    driver_days = (
        count_parcels_by_step(work_events, orders, FEEDING_STEPS, skewed_parcels)
        .groupBy(*DRIVER_DAY_KEY)
        .agg(
            expr("bool_or(station_id IS NULL) AS has_fed"),
            expr("bool_or(station_id IS NOT NULL) AS has_scanned"),
            *[F.sum(name).alias(name) for name in FED_COUNT_COLUMNS],
        )
    )
    with_active_flag = driver_days.withColumn(
        "is_active", expr("bool_or(has_scanned) OVER (PARTITION BY driver_id)")
    )

    drivers = tables["driver_list"]
    last_mile_ids = (
        drivers.filter(rules.is_last_mile_driver()).select("driver_id").distinct()
    )
    driver_names = lookup(
        drivers.select("driver_id", "driver_name").distinct(),
        last_mile_ids,
        ["driver_id"],
        "left_semi",
    )
    counts = lookup(
        driver_names,
        with_active_flag.filter("has_fed AND is_active"),
        ["driver_id"],
        "inner",
    )
    return counts.selectExpr(
        "status_date AS fed_date", "driver_id", "driver_name", *FED_COUNT_COLUMNS
    )


def feeder_rider_handovers(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate handovers per feeder-rider pair: distinct parcels, active days, and first and last dates."""
    return (
        get_handovers(
            read_table(spark, source, "tracking_log").filter(
                all_not_null("shipment_id")
            )
        )
        .groupBy("feeder_id", "rider_id")
        .agg(
            count_distinct("shipment_id").alias("parcels"),
            count_distinct("grass_date").alias("active_days"),
            F.min("grass_date").alias("first_date"),
            F.max("grass_date").alias("last_date"),
        )
    )


def feeding_crew_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Group drivers into crews (connected components of the handover graph) and count each crew's deliveries.

    Feeders look unproductive on their own, so the crew is the fairer unit. `crew_id` is its smallest driver ID.
    """
    log = read_table(spark, source, "tracking_log")
    pairs = get_handovers(log).selectExpr(
        "least(feeder_id, rider_id) AS user_id", "greatest(feeder_id, rider_id) AS mate"
    )
    edges = materialise(pairs.distinct())
    members = connected_components(edges, "user_id", "mate").toDF("user_id", "crew_id")

    edge_counts = edges.groupBy("user_id").agg(count("*").alias("links"))
    crews = (
        members.join(edge_counts, "user_id", "left")
        .groupBy("crew_id")
        .agg(count("*").alias("drivers"), F.sum("links").alias("links"))
    )
    deliveries = log.filter(
        rules.in_market() & rules.has_status(rules.DELIVERED) & rules.is_signed_in()
    )
    delivery_counts = (
        salted_lookup(
            deliveries.select("user_id", "shipment_id"), members, ["user_id"], "inner"
        )
        .groupBy("crew_id")
        .agg(count_distinct("shipment_id").alias("delivered"))
    )
    return crews.join(delivery_counts, "crew_id", "left").withColumn(
        "delivered", null_to_zero("delivered")
    )
