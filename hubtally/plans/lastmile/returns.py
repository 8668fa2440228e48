"""Reporting on returns and pick-ups, whose driver scans are recorded in a separate log."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    when,
)

from hubtally import rules
from hubtally.functions.flags import all_not_null
from hubtally.periods import FIRST_DAY, LAST_DAY, Period
from hubtally.plans.lastmile.counts import to_work_events, count_parcels_by_step
from hubtally.plans.lastmile.detail import (
    find_skewed_parcels,
    aggregate_orders_by_parcel,
)
from hubtally.plans.lastmile.feeding import FEEDING_STEPS
from hubtally.plans.lastmile.report import (
    DELIVERY_STEPS,
    get_delivery_and_feeding_events,
    build_productivity_table,
)
from hubtally.plans.lastmile.scans import (
    attribute_scans_to_drivers,
    read_period_log,
    find_unknown_users,
)
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, Warehouse

RETURNS_AS_OF = date(2024, 11, 1)


def return_and_pickup_productivity(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    target: str | None = None,
) -> DataFrame:
    """Publish the productivity table with the reserved return and pick-up counts populated.

    These come from a separate log and follow the same rules as deliveries, except that an operator tag in either log
    marks a user as known. Driver-days with only returns or pick-ups are included. Failed deliveries and failed returns
    aren't counted.
    """
    tables = Warehouse(spark, source)
    period = Period(first_day, last_day)
    steps = rules.RETURN_AND_PICKUP_STEPS
    log = read_period_log(tables, period, "return_pickup_log")
    unknown_users = find_unknown_users(log.unionByName(read_period_log(tables, period)))
    events = to_work_events(
        attribute_scans_to_drivers(log, list(chain(*steps.values())), unknown_users),
        steps,
    )
    counts = count_parcels_by_step(
        events.unionByName(get_delivery_and_feeding_events(tables, period)),
        aggregate_orders_by_parcel(tables["delivery_orders"]),
        DELIVERY_STEPS | FEEDING_STEPS | steps,
        find_skewed_parcels(
            tables["tracking_log"].unionByName(tables["return_pickup_log"]), period
        ),
    )
    return publish(
        build_productivity_table(counts, tables, period),
        target,
        "return_and_pickup_productivity",
    )


def return_to_seller_reconciliation(
    spark: SparkSession, source: Source, *, as_of: date = RETURNS_AS_OF
) -> DataFrame:
    """Reconcile parcels sent back by hubs with drivers' return scans, using records dated before `as_of`.

    `state` is the first match of: `not_sent_back` (no hub sent the parcel back), `returned` (it reached the seller),
    `unassigned` (no driver has scanned it), `failed` (its last attempt failed) or `with_driver`. `last_user_id` is the
    user on the latest return scan. `days_open` runs from the send-back date to the return date, or to `as_of` if the
    parcel hasn't been returned.
    """
    tables = Warehouse(spark, source)
    is_send_back = rules.has_status(rules.SENT_BACK)
    is_return_scan = rules.has_status(
        rules.RETURN_ASSIGNED + rules.RETURNED + rules.RETURN_FAILED
    )
    scans = (
        tables["tracking_log"]
        .filter(is_send_back)
        .unionByName(tables["return_pickup_log"].filter(is_return_scan))
    )
    parcels = (
        scans.filter(
            rules.in_market()
            & all_not_null("shipment_id")
            & (col("grass_date") < as_of)
        )
        .select("shipment_id", "log_id", "status", "grass_date", "ctime", "user_id")
        .distinct()
        .groupBy("shipment_id")
        .agg(
            F.min(when(is_send_back, col("grass_date"))).alias("sent_back_date"),
            F.min(when(rules.has_status(rules.RETURNED), col("grass_date"))).alias(
                "returned_date"
            ),
            count_if(rules.has_status(rules.RETURN_FAILED)).alias("failed_attempts"),
            F.max(
                when(is_return_scan, struct("ctime", "log_id", "status", "user_id"))
            ).alias("last"),
        )
    )
    state = (
        when(isnull("sent_back_date"), "not_sent_back")
        .when(all_not_null("returned_date"), "returned")
        .when(isnull("last"), "unassigned")
        .when(col("last.status").isin(*rules.RETURN_FAILED), "failed")
        .otherwise("with_driver")
    )
    return parcels.select(
        "shipment_id",
        state.alias("state"),
        "sent_back_date",
        "returned_date",
        "failed_attempts",
        col("last.user_id").alias("last_user_id"),
        datediff(coalesce("returned_date", lit(as_of)), "sent_back_date").alias(
            "days_open"
        ),
    )
