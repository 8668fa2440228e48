"""Distinct parcel counts by work step and size, the metric used by all productivity tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from hubtally import rules
from hubtally.operators.skew import join_distinct

BULKY_TYPE_BY_SIZE = {"bulky": 1, "non_bulky": 0}
DRIVER_DAY_KEY = ("status_date", "driver_id")


def get_count_columns(steps: Iterable[str]) -> list[str]:
    """Return the count column names for `steps`, such as `fed_success_bulky`."""
    return [f"{step}_{size}" for step in steps for size in BULKY_TYPE_BY_SIZE]


def to_work_events(
    scans: DataFrame, statuses_by_step: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the date, driver, station, parcel and `step` of each driver scan. Unmapped statuses get a null step."""
    step = coalesce(
        *[
            when(rules.has_status(statuses), name)
            for name, statuses in statuses_by_step.items()
        ]
    )
    return scans.filter("driver_id IS NOT NULL").select(
        *DRIVER_DAY_KEY, "station_id", "shipment_id", step.alias("step")
    )


def count_parcels_by_step(
    work_events: DataFrame,
    orders: DataFrame,
    steps: Iterable[str],
    skewed_parcels: Sequence[str],
) -> DataFrame:
    """Count distinct parcels with an order by step and size, per driver-day, `station_id` and `parcel_hub_id`.

    `orders` is the output of `aggregate_orders_by_parcel`. Events without a station are feeding events: they have no
    hub either, and are sized by the stored flag. This lets all event types share a single join to the orders,
    followed by plain counts.
    """
    joined = join_distinct(work_events, orders, "shipment_id", skewed_parcels)
    events_with_size = joined.selectExpr(
        *DRIVER_DAY_KEY,
        "station_id",
        "step",
        "inline(IF(station_id IS NULL, flagged, weighed))",
    )
    count_exprs = [
        expr(
            f"count_if(step = '{step}' AND bulky_type = {bulky_type}) AS {step}_{size}"
        )
        for step in steps
        for size, bulky_type in BULKY_TYPE_BY_SIZE.items()
    ]
    return events_with_size.groupBy(*DRIVER_DAY_KEY, "station_id", "parcel_hub_id").agg(
        *count_exprs
    )
