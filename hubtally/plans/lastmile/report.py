"""Last-mile productivity reporting for agency drivers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hubtally import rules
from hubtally.functions.flags import all_not_null
from hubtally.operators.aggregates import max_row_per_key
from hubtally.operators.timeline import join_as_of
from hubtally.periods import FIRST_DAY, LAST_DAY, Period
from hubtally.plans.ingest.current_state import ORDER_KEY, VERSION_ORDER
from hubtally.plans.lastmile.counts import (
    DRIVER_DAY_KEY,
    to_work_events,
    get_count_columns,
    count_parcels_by_step,
)
from hubtally.plans.lastmile.detail import (
    ATTRIBUTE_COLUMNS,
    add_driver_attributes,
    add_hub_names,
    build_driver_profiles,
    find_skewed_parcels,
    aggregate_orders_by_parcel,
)
from hubtally.plans.lastmile.feeding import (
    FED_COUNT_COLUMNS,
    FEEDING_STEPS,
    get_feeding_work_events,
)
from hubtally.plans.lastmile.scans import (
    attribute_scans_to_drivers,
    read_period_log,
    find_unknown_users,
)
from hubtally.plans.roster.drivers import normalise_drivers
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, Tables, Warehouse

DELIVERY_STEPS = {
    "delivered_assigned": rules.ASSIGNED,
    "delivered_success": rules.DELIVERED,
}
DELIVERED_COUNT_COLUMNS = get_count_columns(DELIVERY_STEPS)
RESERVED_COUNT_COLUMNS = get_count_columns(rules.RETURN_AND_PICKUP_STEPS)


def get_delivery_and_feeding_events(tables: Tables, period: Period) -> DataFrame:
    """Return the delivery and feeding events counted in the productivity table for `period`."""
    log = read_period_log(tables, period)
    scans = attribute_scans_to_drivers(log, rules.DRIVER_WORK, find_unknown_users(log))
    return to_work_events(scans, DELIVERY_STEPS).unionByName(
        get_feeding_work_events(log)
    )


def productivity(
    tables: Tables,
    period: Period,
    days: Sequence[date] | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Compute the productivity table for `period`, optionally filtered to `days`.

    Pass the result of `aggregate_orders_by_parcel` as `orders` to reuse it across periods.
    """
    events = get_delivery_and_feeding_events(tables, period)
    if days is not None:
        events = events.filter(col("status_date").isin(*days))
    if orders is None:
        orders = aggregate_orders_by_parcel(tables["delivery_orders"])
    counts = count_parcels_by_step(
        events,
        orders,
        DELIVERY_STEPS | FEEDING_STEPS,
        find_skewed_parcels(tables["tracking_log"], period),
    )
    return build_productivity_table(counts, tables, period)


def build_productivity_table(
    counts: DataFrame, tables: Tables, period: Period
) -> DataFrame:
    """Convert the result of `count_parcels_by_step` to the productivity schema. Missing reserved counts default to 0.

    The attributes are determined by four IDs, so parcels are aggregated by those IDs alone and the string columns are
    joined to the much smaller aggregate.
    """
    base_columns = [name for name in counts.columns if name not in FED_COUNT_COLUMNS]
    fed_total_exprs = [
        f"sum({name}) OVER (PARTITION BY status_date, driver_id) AS {name}"
        for name in FED_COUNT_COLUMNS
    ]
    station_counts = counts.selectExpr(*base_columns, *fed_total_exprs).filter(
        "station_id IS NOT NULL"
    )
    profiles = normalise_drivers(
        build_driver_profiles(tables, period).filter(rules.is_agency_driver())
    ).distinct()
    enriched_counts = add_hub_names(
        add_driver_attributes(station_counts, profiles, tables), tables
    )
    # Feeding is attributed by driver name, so rows with a null name get 0.
    fed_exprs = [
        f"IF(driver_name IS NULL, 0, {name}) AS {name}" for name in FED_COUNT_COLUMNS
    ]
    reserved_exprs = [
        f"int({name if name in base_columns else 0}) AS {name}"
        for name in RESERVED_COUNT_COLUMNS
    ]
    return enriched_counts.selectExpr(
        *ATTRIBUTE_COLUMNS, *DELIVERED_COUNT_COLUMNS, *fed_exprs, *reserved_exprs
    )


def lastmile_productivity_report(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    target: str | None = None,
) -> DataFrame:
    """Publish assigned, delivered and fed parcel counts per agency driver, day, station and destination hub.

    Each count is split into bulky and non-bulky parcels. A driver-day's fed counts repeat on all of its rows, so
    they must not be summed. The return and pick-up counts are reserved and set to 0.
    """
    report = productivity(Warehouse(spark, source), Period(first_day, last_day))
    return publish(report, target, "lastmile_productivity")


def lastmile_driver_day_totals(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return one row of additive counts per driver-day in the productivity table, e.g. for agency payments.

    The productivity table duplicates counts when a driver, station or order has several differing records. Here each
    parcel takes its size from its latest standard order version, and a driver with several agencies gets the maximum
    agency name. As in that table, feeding is attributed only to drivers with a name in at least one of that day's rows.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    latest_orders = max_row_per_key(
        tables["delivery_orders"].filter(rules.is_standard_order()),
        ORDER_KEY,
        VERSION_ORDER,
    )
    # Map all stations to one ID so that a parcel scanned at two stations isn't paid for twice.
    events = get_delivery_and_feeding_events(tables, period).withColumn(
        "station_id", when(all_not_null("station_id"), 0)
    )
    skewed_parcels = find_skewed_parcels(tables["tracking_log"], period)
    counts = count_parcels_by_step(
        events,
        aggregate_orders_by_parcel(latest_orders),
        DELIVERY_STEPS | FEEDING_STEPS,
        skewed_parcels,
    )
    totals = counts.groupBy(*DRIVER_DAY_KEY).agg(
        count("station_id").alias("table_rows"),
        *[
            F.sum(name).alias(name)
            for name in DELIVERED_COUNT_COLUMNS + FED_COUNT_COLUMNS
        ],
    )
    agency_history = (
        build_driver_profiles(tables, period)
        .filter(rules.is_agency_driver())
        .groupBy("driver_id", "valid_from", "valid_to")
        .agg(F.max("agency").alias("agency"), count("driver_name").alias("names"))
    )
    totals_with_agency = join_as_of(
        totals.filter("table_rows > 0"),
        agency_history,
        ["driver_id"],
        "status_date",
        "inner",
    )
    fed_exprs = [f"IF(names = 0, 0, {name}) AS {name}" for name in FED_COUNT_COLUMNS]
    return totals_with_agency.selectExpr(
        *DRIVER_DAY_KEY, "agency", *DELIVERED_COUNT_COLUMNS, *fed_exprs
    )
