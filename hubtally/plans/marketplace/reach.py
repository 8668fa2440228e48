"""Approximate distinct counts with HyperLogLog (HLL), which shuffles one small sketch per group instead of every ID."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from hubtally.functions.flags import all_not_null, null_to_zero
from hubtally.sources.scratch import resolve_output_path
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import Source, read_table

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Estimates are nearly exact at low cardinality.
HLL_LG_CONFIG_K = 14


def upsert_daily_sketches(active_users: DataFrame, table: OutputTable) -> None:
    """Merge `active_users` into the stored daily HLL sketches. Duplicate users are not double-counted."""
    users_by_day = active_users.filter(all_not_null("user_id")).groupBy("grass_date")
    sketches = users_by_day.agg(
        hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users")
    )
    if table.exists:
        merged_sketch = hll_union_agg("users").alias("users")
        sketches = (
            table.read().unionByName(sketches).groupBy("grass_date").agg(merged_sketch)
        )
    table.replace(sketches)


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly, monthly and all-time distinct user estimates."""
    periods_sql = """stack(
        4, 'day', grass_date, 'week', trunc(grass_date, 'week'), 'month', trunc(grass_date, 'month'), 'all', NULL
    ) AS (grain, period)"""
    return (
        sketches.selectExpr("grass_date", "users", periods_sql)
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("grass_date")).alias("period_start"),
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
        .drop("period")
    )


def active_users_sketch_rollup(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Store a mergeable HLL sketch of each day's active users, and estimate reach from the sketches alone.

    With `since`, the load is incremental: only days on or after it are read and merged into the sketches at `target`.
    """
    visits = read_table(spark, source, "active_users")
    table = OutputTable(
        spark, resolve_output_path(spark, target, "active_user_sketches")
    )
    upsert_daily_sketches(
        visits.filter(col("grass_date") >= since) if since else visits, table
    )
    return estimate_reach_by_period(table.read())


def shop_reach_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers and orders per shop, plus a grand total row with a null `shop_id`."""
    order_items = read_table(spark, source, "order_items")
    order_lines = order_items.filter(
        (col("is_bi_excluded") == 0) & all_not_null("grass_date", "shop_id")
    )
    shop_sketches = order_lines.groupBy("shop_id").agg(
        count("*").alias("order_lines"),
        hll_sketch_agg("buyer_id", HLL_LG_CONFIG_K).alias("buyers"),
        hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
    )
    grand_total = shop_sketches.agg(
        null_to_zero(F.sum("order_lines")).alias("order_lines"),
        *[
            hll_union_agg(name, allowDifferentLgConfigK=True).alias(name)
            for name in ("buyers", "orders")
        ],
    )
    return shop_sketches.unionByName(grand_total, allowMissingColumns=True).select(
        "shop_id",
        "order_lines",
        hll_sketch_estimate("buyers").alias("buyers_estimate"),
        hll_sketch_estimate("orders").alias("orders_estimate"),
    )
