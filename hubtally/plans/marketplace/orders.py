"""Orders and purchases from both sales channels, normalised to common schemas.

*Orders* come from the order systems and determine each buyer's first order time. *Purchases* are the finance facts,
which determine each day's buyers and sellers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from hubtally import rules
from hubtally.functions.clock import epoch_micros, seconds_to_micros
from hubtally.functions.flags import all_not_null, flag
from hubtally.functions.text import parse_integer
from hubtally.operators.skew import salted_lookup
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, Tables, Warehouse

MARKETPLACE_CHANNEL = "marketplace"
DIGITAL_CHANNEL = "digital"


def get_reportable_digital_orders(tables: Tables) -> DataFrame:
    """Return digital orders that have a non-zero price or are free and completed. `orderid` is null unless numeric."""
    is_reportable = all_not_null("final_price") & (
        (col("final_price") != 0) | (col("payment_status") == rules.PAID)
    )
    return (
        tables["digital_orders"]
        .filter(is_reportable)
        .withColumn("orderid", parse_integer(col("order_id"), bits=64))
    )


def get_reportable_orders(tables: Tables) -> DataFrame:
    """Union both channels' order lines as `userid`, `orderid`, `create_time` (epoch), `channel`, `grass_date`."""
    order_lines = tables["order_items"].filter(
        (col("is_bi_excluded") == 0) & all_not_null("grass_date")
    )
    digital_orders = get_reportable_digital_orders(tables)
    marketplace = order_lines.select(
        "buyer_id",
        "order_id",
        "create_timestamp",
        lit(MARKETPLACE_CHANNEL),
        "grass_date",
    )
    digital = digital_orders.select(
        "user_id", "orderid", "create_time", lit(DIGITAL_CHANNEL), "grass_date"
    )
    return marketplace.union(digital).toDF(
        "userid", "orderid", "create_time", "channel", "grass_date"
    )


def get_attributed_orders(tables: Tables) -> DataFrame:
    """Return reportable orders with a non-null buyer and creation time."""
    return get_reportable_orders(tables).filter(all_not_null("userid", "create_time"))


def get_first_order_times(tables: Tables) -> DataFrame:
    """Return each buyer's `first_order_time`, in epoch seconds."""
    return (
        get_attributed_orders(tables)
        .groupBy("userid")
        .agg(F.min("create_time").alias("first_order_time"))
    )


def get_purchases(tables: Tables) -> DataFrame:
    """Union both channels' purchases as `grass_date`, `userid`, `shopid`, `create_micros`, `channel`.

    All digital purchases are assigned to a single shop ID.
    """
    facts = tables["marketplace_facts"].filter(col("is_shopid_excluded") == 0)
    marketplace = facts.select(
        "grass_date",
        "userid",
        "shopid",
        epoch_micros("create_time"),
        lit(MARKETPLACE_CHANNEL),
    )
    digital = tables["digital_orders"].select(
        "grass_date",
        "user_id",
        lit(rules.DIGITAL_SHOP_ID).cast("bigint"),
        seconds_to_micros("create_time"),
        lit(DIGITAL_CHANNEL),
    )
    return marketplace.union(digital).toDF(
        "grass_date", "userid", "shopid", "create_micros", "channel"
    )


def is_first_order() -> Column:
    """Check whether a purchase's timestamp equals `first_order_time`. Requires a join to `get_first_order_times`."""
    return col("create_micros") == seconds_to_micros("first_order_time")


def all_orders_union(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Union reportable marketplace order lines and digital orders into one table with a common schema.

    Digital orders with a non-numeric ID are kept with a null ID and also written to the table at `target`.
    """
    tables = Warehouse(spark, source)
    invalid_id_orders = (
        get_reportable_digital_orders(tables).filter(isnull("orderid")).drop("orderid")
    )
    publish(invalid_id_orders, target, "unreadable_order_ids")
    return get_reportable_orders(tables).drop("grass_date")


def purchases_first_order_marked(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise purchase times to epoch microseconds and flag those that match the buyer's first order time."""
    tables = Warehouse(spark, source)
    return salted_lookup(
        get_purchases(tables), get_first_order_times(tables), ["userid"]
    ).select(
        "grass_date",
        "userid",
        "shopid",
        "create_micros",
        flag(is_first_order()).alias("is_first_order"),
    )
