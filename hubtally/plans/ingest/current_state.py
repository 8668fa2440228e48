"""Current-state tables with one row per key, upserted from batches that may arrive in any order.

Each table is partitioned by a date derived from the row. Batches mostly affect recent rows, so old partitions
are rarely rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from hubtally.functions.clock import to_partition_date, month_start
from hubtally.operators.aggregates import max_row_per_key
from hubtally.operators.merges import merge
from hubtally.periods import DASHBOARD_START
from hubtally.plans.marketplace.orders import (
    DIGITAL_CHANNEL,
    MARKETPLACE_CHANNEL,
    get_attributed_orders,
)
from hubtally.sources.scratch import resolve_output_path
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import Source, Warehouse, read_table

ORDER_KEY = ("shipment_id", "grass_region", "tz_type")
VERSION_ORDER = (
    "mtime",
    "dest_station_id",
    "chargeable_weight",
    "bulky_type",
    "channel_id",
    "cod_amount",
    "ctime",
)


class CurrentOrders:
    """The latest version of each delivery order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = OutputTable(spark, path, slice_by="day", sort_by=ORDER_KEY)

    def merge(self, versions: DataFrame) -> None:
        """Upsert order versions. An older version never replaces a newer one."""
        merge(self.table, versions, ORDER_KEY, self._latest)

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self.table.read().drop("day")

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return max_row_per_key(versions, ORDER_KEY, VERSION_ORDER).withColumn(
            "day", to_partition_date("mtime")
        )


class FirstOrders:
    """The time and channel of each buyer's first order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = OutputTable(spark, path, slice_by="month", sort_by=["userid"])

    def merge(self, orders: DataFrame) -> None:
        """Upsert attributed orders. A late-arriving order replaces the stored one if it was placed earlier."""
        candidates = orders.selectExpr(
            "userid", "create_time AS first_order_time", "channel"
        )
        merge(self.table, candidates, ["userid"], self._earliest)

    def read(self) -> DataFrame:
        """Return one row per buyer."""
        return self.table.read().drop("month")

    @staticmethod
    def _earliest(candidates: DataFrame) -> DataFrame:
        order_time = col("first_order_time")
        marketplace_is_first = F.min(
            when(col("channel") == MARKETPLACE_CHANNEL, order_time)
        ) == F.min(order_time)
        first_orders = candidates.groupBy("userid").agg(
            F.min(order_time).alias("first_order_time"),
            when(marketplace_is_first, MARKETPLACE_CHANNEL)
            .otherwise(DIGITAL_CHANNEL)
            .alias("channel"),
        )
        return first_orders.withColumn(
            "month", month_start(to_partition_date("first_order_time"))
        )


def delivery_orders_upsert(
    spark: SparkSession, source: Source, *, batches: int = 2, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each delivery order, handling late-arriving and duplicate versions.

    Source versions are split into roughly equal batches by `mtime` modulo `batches`, and the table is written
    after each batch. The result does not depend on how versions are assigned to batches.
    """
    versions = read_table(spark, source, "delivery_orders")
    orders = CurrentOrders(spark, resolve_output_path(spark, target, "current_orders"))
    assigned_batch = coalesce(pmod("mtime", lit(batches)), lit(batches - 1))
    for batch_id in range(batches):
        orders.merge(versions.filter(assigned_batch == batch_id))
    return orders.read()


def first_order_merge(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DASHBOARD_START,
    target: str | None = None,
) -> DataFrame:
    """Upsert each buyer's first order from the orders with a `grass_date` on or after `since`.

    Older orders are read only for the initial load. The marketplace channel wins ties on order time.
    """
    orders = get_attributed_orders(Warehouse(spark, source))
    first_orders = FirstOrders(
        spark, resolve_output_path(spark, target, "first_orders")
    )
    if not first_orders.table.exists:
        first_orders.merge(orders.filter(col("grass_date") < since))
    first_orders.merge(orders.filter(col("grass_date") >= since))
    return first_orders.read()
