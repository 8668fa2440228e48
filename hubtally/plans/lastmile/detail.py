"""Scan enrichment with order, point-in-time driver, scan station and destination hub attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from hubtally import rules
from hubtally.functions.flags import all_not_null
from hubtally.operators.aggregates import max_row_per_key
from hubtally.operators.joins import lookup
from hubtally.operators.skew import find_hot_values, join_distinct
from hubtally.operators.timeline import close_intervals, join_as_of
from hubtally.periods import FIRST_DAY, LAST_DAY, Period
from hubtally.plans.lastmile.scans import get_driver_scans
from hubtally.sources.warehouse import Source, Tables, Warehouse

ATTRIBUTE_COLUMNS = (
    "status_date",
    "driver_id",
    "driver_name",
    "agency",
    "station_id",
    "station_name",
    "parcel_hub_id",
    "parcel_hub",
    "driver_group_name",
    "contract_type",
    "driver_status",
    "fms_vehicle_type",
    "driver_region",
    "driver_subregion",
)

# Scans with the same values in these columns produce identical detail rows.
SCAN_GRAIN = ("status_date", "driver_id", "station_id", "shipment_id", "status")

_ASSUMED_ORDER_VERSIONS = 20


def get_standard_orders(tables: Tables) -> DataFrame:
    """Return all standard order versions, with `parcel_hub_id` and a weight-based `bulky_type`."""
    orders = tables["delivery_orders"].filter(rules.is_standard_order())
    hub_id = col("dest_station_id").alias("parcel_hub_id")
    return orders.select(
        "shipment_id", hub_id, rules.classify_bulky_by_weight().alias("bulky_type")
    )


def aggregate_orders_by_parcel(orders: DataFrame) -> DataFrame:
    """Aggregate standard orders to one row per parcel, with all the order attributes the period's tables need.

    `weighed` holds the distinct pairs of `parcel_hub_id` and weight-based `bulky_type` across the parcel's order
    versions, at most three per station. `flagged` holds the distinct stored flags in the same schema, with a null hub.
    """
    size_by_weight = struct(
        col("dest_station_id").alias("parcel_hub_id"),
        rules.classify_bulky_by_weight().alias("bulky_type"),
    )
    size_by_flag = struct(lit(None).cast("bigint").alias("parcel_hub_id"), "bulky_type")
    versions = orders.filter(rules.is_standard_order()).groupBy("shipment_id")
    return versions.agg(
        collect_set(size_by_weight).alias("weighed"),
        collect_set(size_by_flag).alias("flagged"),
    )


def find_skewed_parcels(log: DataFrame, period: Period) -> list[str]:
    """Return the IDs of parcels with enough scans in `period` to skew the join to their order versions."""
    return find_hot_values(
        log.filter(period.holds("grass_date") & all_not_null("shipment_id")),
        "shipment_id",
        _ASSUMED_ORDER_VERSIONS,
    )


def build_driver_profiles(tables: Tables, period: Period) -> DataFrame:
    """Return the distinct last-mile driver records for each of their agency intervals within `period`.

    The agency in the driver list applies until a driver's first transfer. After that the latest transfer applies,
    even if it has no agency. Ties on transfer date are broken by the greatest agency name.
    """
    drivers = tables["driver_list"].filter(
        all_not_null("driver_id") & rules.is_last_mile_driver()
    )
    transfers = tables["agency_transfers"].filter(
        col("transfer_date") <= period.last_day
    )
    # Seed each timeline with a null-dated row. Transfers before the period are clamped to its first day, where only
    # the latest is kept, so a driver has at most one interval per day of the period.
    interval_starts = transfers.unionByName(
        drivers.select("driver_id"), allowMissingColumns=True
    ).withColumns(
        {
            "agency_history": trim("agency_history"),
            "valid_from": greatest("transfer_date", lit(period.first_day)),
        }
    )
    timeline = close_intervals(
        max_row_per_key(
            interval_starts, ["driver_id", "valid_from"], ["transfer_date"]
        ),
        ["driver_id"],
    )
    agency = when(isnull("transfer_date"), trim("agency")).otherwise(
        col("agency_history")
    )
    profiles = lookup(drivers, timeline, ["driver_id"], "inner").withColumn(
        "agency", agency
    )
    return profiles.drop("license_number", "transfer_date", "agency_history").distinct()


def add_driver_attributes(
    df: DataFrame, profiles: DataFrame, tables: Tables
) -> DataFrame:
    """Add the `ATTRIBUTE_COLUMNS` that are looked up by `status_date`, `driver_id` and `station_id`.

    Each row fans out to one row per distinct combination of matching driver and station records. Rows with no match
    in `profiles`, which must be deduplicated, are dropped. Distinct input rows therefore stay distinct.
    """
    stations = tables["station_lookup"].selectExpr(
        "station_id",
        "hub AS station_name",
        "region_gen AS driver_region",
        "subregion AS driver_subregion",
    )
    with_profiles = join_as_of(df, profiles, ["driver_id"], "status_date", "inner")
    return lookup(
        with_profiles.drop("valid_from", "valid_to"),
        stations.distinct(),
        ["station_id"],
    )


def add_hub_names(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `parcel_hub`, producing one row for each distinct name of `parcel_hub_id`."""
    hubs = tables["station_lookup"].selectExpr(
        "station_id AS parcel_hub_id", "hub AS parcel_hub"
    )
    return lookup(df, hubs.distinct(), ["parcel_hub_id"])


def get_active_driver_days(tables: Tables, period: Period) -> DataFrame:
    """Return the distinct `status_date` and `driver_id` of driver scans whose parcel has a standard order."""
    scanned_parcels = (
        get_driver_scans(tables, period)
        .select("status_date", "driver_id", "shipment_id")
        .distinct()
    )
    standard_parcels = get_standard_orders(tables).select("shipment_id").distinct()
    return (
        lookup(scanned_parcels, standard_parcels, ["shipment_id"], "left_semi")
        .drop("shipment_id")
        .distinct()
    )


def lastmile_scan_detail(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the parcel-level rows behind the productivity table, for tracing a metric to its parcels.

    Scans without a standard order or a last-mile driver are dropped. Conflicting order versions, driver records
    and station records each produce a separate row.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    scans = get_driver_scans(tables, period).select(*SCAN_GRAIN)
    orders = aggregate_orders_by_parcel(tables["delivery_orders"])
    skewed_parcels = find_skewed_parcels(tables["tracking_log"], period)
    parcels = join_distinct(scans, orders, "shipment_id", skewed_parcels).select(
        *SCAN_GRAIN, inline("weighed")
    )
    enriched = add_hub_names(
        add_driver_attributes(parcels, build_driver_profiles(tables, period), tables),
        tables,
    )
    return enriched.select(*ATTRIBUTE_COLUMNS, "shipment_id", "status", "bulky_type")
