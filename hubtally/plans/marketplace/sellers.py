"""Seller activity and buyer acquisition metrics for marketplace shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    row_number,
)

from hubtally.functions.clock import month_start
from hubtally.functions.flags import all_not_null
from hubtally.operators.joins import lookup
from hubtally.operators.timeline import daily_window, running_total
from hubtally.sources.warehouse import Source, read_table


def filter_reportable_sales(facts: DataFrame) -> DataFrame:
    """Filter out finance facts with an excluded or null shop ID."""
    return facts.filter((col("is_shopid_excluded") == 0) & all_not_null("shopid"))


def daily_new_sellers(
    spark: SparkSession, source: Source, *, dormant_days: int = 30
) -> DataFrame:
    """Count daily active sellers, new sellers, and sellers reactivated after more than `dormant_days` days."""
    shop_days = (
        filter_reportable_sales(read_table(spark, source, "marketplace_facts"))
        .select("shopid", "grass_date")
        .distinct()
    )
    days_since_last_sale = datediff(
        "grass_date", lag("grass_date").over(daily_window(["shopid"], "grass_date"))
    )
    return (
        shop_days.withColumn("pause", days_since_last_sale)
        .groupBy("grass_date")
        .agg(
            count("*").alias("sellers"),
            count_if(isnull("pause")).alias("new_sellers"),
            count_if(col("pause") > dormant_days).alias("reactivated_sellers"),
        )
        .withColumn("sellers_to_date", running_total("new_sellers", [], "grass_date"))
    )


def shop_monthly_new_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Count each shop's monthly buyers, buyers new to the shop, and buyers new to the marketplace.

    A buyer counts as new to the marketplace for every shop they bought from on their first purchase date.
    """
    sales = filter_reportable_sales(
        read_table(spark, source, "marketplace_facts")
    ).filter(all_not_null("userid"))
    first_purchase_dates = sales.groupBy("userid").agg(
        F.min("grass_date").alias("debut")
    )
    shop_buyer_months = (
        sales.groupBy(
            "shopid", "userid", month_start("grass_date").alias("month_start")
        )
        .agg(F.min("grass_date").alias("first_day"))
        .withColumn(
            "month_no",
            row_number().over(daily_window(["shopid", "userid"], "month_start")),
        )
    )
    return (
        lookup(shop_buyer_months, first_purchase_dates, ["userid"], "inner")
        .groupBy("shopid", "month_start")
        .agg(
            count("*").alias("buyers"),
            expr("count_if(month_no = 1) AS new_to_shop"),
            expr("count_if(first_day = debut) AS new_to_marketplace"),
        )
    )
