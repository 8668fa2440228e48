"""Audits of undercounted and double-counted parcels in the productivity table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    when,
)

from hubtally import rules
from hubtally.functions.flags import flag
from hubtally.functions.text import parse_integer
from hubtally.operators.joins import lookup, flag_membership
from hubtally.operators.payloads import with_json_object
from hubtally.operators.skew import salted_lookup
from hubtally.operators.timeline import join_as_of
from hubtally.periods import FIRST_DAY, LAST_DAY, Period
from hubtally.plans.lastmile.counts import BULKY_TYPE_BY_SIZE
from hubtally.plans.lastmile.detail import (
    SCAN_GRAIN,
    get_active_driver_days,
    add_driver_attributes,
    add_hub_names,
    build_driver_profiles,
    get_standard_orders,
)
from hubtally.plans.lastmile.feeding import get_first_feedings
from hubtally.plans.lastmile.scans import (
    get_driver_scans,
    read_period_log,
    find_unknown_users,
)
from hubtally.sources.scratch import materialise
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, Warehouse

# Column groups on which a parcel's detail rows can conflict, keyed by output column name.
SCAN_COLUMN_GROUPS = {
    "dates": ("status_date",),
    "drivers": ("driver_id",),
    "driver_names": ("driver_name",),
    "agencies": ("agency",),
    "stations": ("station_id", "station_name"),
}
ORDER_COLUMN_GROUPS = {
    "parcel_hubs": ("parcel_hub_id", "parcel_hub"),
    "bulky_types": ("bulky_type",),
}


def lastmile_exclusion_reasons(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count a period's delivery scans by day and outcome: reported, or the first exclusion rule that matches."""
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    log = read_period_log(tables, period)
    scans = log.filter(rules.has_status(rules.DELIVERED)).select(
        "log_id",
        "shipment_id",
        "grass_date",
        "user_id",
        rules.scanner_id().alias("driver_id"),
        flag(rules.in_market()).alias("in_market"),
        isnotnull("content_station_id").alias("has_station"),
    )
    flagged_scans = flag_membership(
        scans.distinct(), get_standard_orders(tables), ["shipment_id"], "has_order"
    )
    # Only the order check depends on the parcel, so pre-aggregate per driver and day for the remaining rules.
    group_columns = [
        "grass_date",
        "user_id",
        "driver_id",
        "in_market",
        "has_station",
        "has_order",
    ]
    scan_counts = flagged_scans.groupBy(*group_columns).agg(count("*").alias("scans"))
    scan_counts = flag_membership(
        scan_counts, find_unknown_users(log), ["user_id"], "is_unknown"
    )
    scan_counts = flag_membership(
        scan_counts, tables["driver_list"], ["driver_id"], "is_listed"
    )
    agencies = (
        build_driver_profiles(tables, period)
        .groupBy("driver_id", "valid_from", "valid_to")
        .agg(F.max(flag(rules.is_agency_driver())).alias("has_agency"))
    )
    outcome = (
        when(col("in_market") == 0, "other_market")
        .when(isnull("user_id") | col("is_unknown"), "unknown_user")
        .when(~col("has_station"), "no_station")
        .when(~col("has_order"), "no_order")
        .when(~col("is_listed"), "no_driver")
        .when(isnull("has_agency"), "excluded_vehicle")
        .when(col("has_agency") == 0, "excluded_agency")
        .otherwise("reported")
    )
    enriched = join_as_of(scan_counts, agencies, ["driver_id"], "grass_date")
    return enriched.groupBy("grass_date", outcome.alias("outcome")).agg(
        F.sum("scans").alias("scans")
    )


def feeding_credit_reasons(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count a period's fed parcels by day and outcome: credited, or the first exclusion rule that matches.

    The rules, in order: the record has no feeder, the parcel has no standard order or no stored size, the
    feeder has no row in the productivity table that day, or none of those rows has a driver name.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    fed_parcels = get_first_feedings(read_period_log(tables, period)).filter(
        rules.has_status(rules.FED)
    )
    size_flags = (
        tables["delivery_orders"]
        .filter(rules.is_standard_order())
        .groupBy("shipment_id")
        .agg(
            F.max(flag(col("bulky_type").isin(*BULKY_TYPE_BY_SIZE.values()))).alias(
                "has_size"
            )
        )
    )
    reported_days = (
        join_as_of(
            get_active_driver_days(tables, period),
            build_driver_profiles(tables, period),
            ["driver_id"],
            "status_date",
        )
        .filter(rules.is_agency_driver())
        .groupBy(
            col("status_date").alias("grass_date"),
            col("driver_id").alias("pre_driver_id"),
        )
        .agg(count("driver_name").alias("named_rows"))
    )
    outcome = (
        when(isnull("pre_driver_id"), "no_feeder")
        .when(isnull("has_size"), "no_order")
        .when(col("has_size") == 0, "no_size")
        .when(isnull("named_rows"), "feeder_not_reported")
        .when(col("named_rows") == 0, "unnamed_feeder")
        .otherwise("credited")
    )
    enriched = lookup(
        lookup(fed_parcels, size_flags, ["shipment_id"]),
        reported_days,
        ["grass_date", "pre_driver_id"],
    )
    return enriched.groupBy("grass_date", outcome.alias("outcome")).agg(
        count("*").alias("parcels")
    )


def lastmile_double_counted_parcels(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """List delivered parcels with multiple scan detail rows, with a distinct count for each column group.

    A parcel's detail rows are the Cartesian product of its enriched scans and enriched orders, so their count
    is the product of the two row counts and the join itself is not needed.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    deliveries = (
        get_driver_scans(tables, period, rules.DELIVERED).select(*SCAN_GRAIN).distinct()
    )
    scans = materialise(
        _pack_column_groups(
            add_driver_attributes(
                deliveries, build_driver_profiles(tables, period), tables
            ),
            SCAN_COLUMN_GROUPS,
        )
    )
    orders = _pack_column_groups(
        add_hub_names(get_standard_orders(tables).distinct(), tables),
        ORDER_COLUMN_GROUPS,
    )
    combined = scans.unionByName(orders, allowMissingColumns=True)
    detail_counts = combined.groupBy("shipment_id").agg(
        (count("dates") * count("parcel_hubs")).alias("detail_rows")
    )
    # Multiple distinct counts expand their input rows, so filter to the few duplicated parcels first.
    return (
        lookup(
            combined, detail_counts.filter("detail_rows > 1"), ["shipment_id"], "inner"
        )
        .groupBy("shipment_id", "detail_rows")
        .agg(
            *[
                count_distinct(name).alias(name)
                for name in SCAN_COLUMN_GROUPS | ORDER_COLUMN_GROUPS
            ]
        )
    )


def _pack_column_groups(
    df: DataFrame, column_groups: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Pack each column group into a struct so that counts include null values."""
    return df.select(
        "shipment_id",
        *[struct(*columns).alias(name) for name, columns in column_groups.items()],
    )


def feeding_payload_audit(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Validate the JSON payloads of feeding scans, where an invalid value leaves a driver uncredited.

    Returns the number of scans per day and state. Those that aren't 'ok' go to the quarantine table at `target`.
    """
    tables = Warehouse(spark, source)
    feeding_log = tables["tracking_log"].filter(rules.has_status(rules.FEEDING))
    scans = with_json_object(
        feeding_log, "content", "pre_driver_id string", "payload"
    ).withColumn("driver_id", parse_integer(col("payload.pre_driver_id")))
    payload_state = (
        when(isnull("content") | (col("content") == ""), "empty")
        .when(isnull("payload"), "malformed")
        .when(isnull("payload.pre_driver_id"), "no_value")
        .when(isnull("driver_id"), "not_integer")
        .when(~col("is_listed"), "unknown_driver")
        .otherwise("ok")
    )
    validated = flag_membership(
        scans, tables["driver_list"], ["driver_id"], "is_listed", salted_lookup
    )
    validated = validated.withColumn("payload_state", payload_state)
    rejected_row = when(
        col("payload_state") != "ok", struct(*feeding_log.columns)
    ).alias("rejected")
    results = materialise(
        validated.select("log_id", "grass_date", "payload_state", rejected_row)
    )
    quarantine = (
        results.filter("payload_state <> 'ok'")
        .select("rejected.*", "payload_state")
        .distinct()
    )
    publish(quarantine, target, "feeding_payload_quarantine")
    return results.groupBy("grass_date", "payload_state").agg(
        count_distinct("log_id").alias("scans"), F.min("log_id").alias("first_log_id")
    )
