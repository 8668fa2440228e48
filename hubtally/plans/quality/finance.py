"""Reconciliation between the order system and the finance fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hubtally.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    local_date,
    seconds_to_micros,
)
from hubtally.functions.flags import all_not_null
from hubtally.operators.skew import salted_lookup
from hubtally.periods import AS_OF, DASHBOARD_START
from hubtally.plans.marketplace.accounts import (
    get_good_standing_accounts,
    get_previous_day_snapshot,
)
from hubtally.plans.marketplace.orders import get_first_order_times, get_purchases
from hubtally.sources.warehouse import Source, Warehouse


def order_fact_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders that are missing or mismatched between the order system and the finance fact table.

    Sub-second differences matter: a purchase marks a new buyer only at the exact timestamp of their first order.
    """
    tables = Warehouse(spark, source)
    order_totals = (
        tables["order_items"]
        .filter(all_not_null("order_id"))
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.sum("item_amount").alias("item_total"),
            F.min(seconds_to_micros("create_timestamp")).alias("item_time"),
        )
    )
    fact_totals = (
        tables["marketplace_facts"]
        .filter(all_not_null("order_id"))
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("facts"),
            F.sum("gross_amount").alias("fact_total"),
            F.min(epoch_micros("create_time")).alias("fact_time"),
        )
    )
    finding_expr = """CASE
        WHEN facts IS NULL THEN 'no_fact'
        WHEN items IS NULL THEN 'no_order'
        WHEN (item_time = fact_time) IS NOT TRUE THEN 'time_differs'
        WHEN (item_total = fact_total) IS NOT TRUE THEN 'amount_differs'
    END AS finding"""
    compared = order_totals.join(fact_totals, "order_id", "full").selectExpr(
        "order_id", finding_expr, "item_total", "fact_total"
    )
    return compared.filter(all_not_null("finding"))


def dashboard_missed_new_buyers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    first_day: date = DASHBOARD_START,
) -> DataFrame:
    """Count the new buyers the dashboard recognises per first order date, and break down the misses by reason.

    The dashboard requires a purchase at the exact timestamp of the first order. `off_by_fraction` counts missed
    buyers whose nearest purchase is less than a second away, and `without_purchase` those with none that close.
    """
    tables = Warehouse(spark, source)
    new_buyers = (
        get_first_order_times(tables)
        .withColumn("order_date", local_date("first_order_time"))
        .filter(col("order_date") >= first_day)
        .join(
            get_good_standing_accounts(
                get_previous_day_snapshot(tables["user_snapshots"], as_of)
            ),
            "userid",
            "left_semi",
        )
    )
    gap_micros = F.abs(col("create_micros") - seconds_to_micros("first_order_time"))
    purchases = salted_lookup(get_purchases(tables), new_buyers, ["userid"], "inner")
    min_gaps = (
        purchases.groupBy("userid")
        .agg(F.min(gap_micros).alias("distance"))
        .filter(col("distance") < MICROS_PER_SECOND)
    )
    return (
        new_buyers.join(min_gaps, "userid", "left")
        .groupBy("order_date")
        .agg(
            count("*").alias("new_buyers"),
            expr("count_if(distance = 0) AS recognised"),
            expr("count_if(distance > 0) AS off_by_fraction"),
            expr("count_if(distance IS NULL) AS without_purchase"),
        )
    )
