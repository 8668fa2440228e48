"""Buyer acquisition, retention and churn metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    lit,
)

from hubtally import rules
from hubtally.functions.clock import (
    SECONDS_PER_DAY,
    local_date,
    month_start,
    calendar_months_between,
    week_start,
)
from hubtally.functions.flags import all_not_null
from hubtally.operators.skew import salted_lookup
from hubtally.operators.timeline import daily_window
from hubtally.periods import AS_OF
from hubtally.plans.marketplace.accounts import get_previous_day_snapshot
from hubtally.plans.marketplace.orders import (
    DIGITAL_CHANNEL,
    MARKETPLACE_CHANNEL,
    get_attributed_orders,
    get_purchases,
)
from hubtally.sources.warehouse import Source, Tables, Warehouse

CONVERSION_DAYS = (1, 7, 30)


def get_buyer_months(tables: Tables) -> DataFrame:
    """Return one row per `userid` and `month_start` in which the user placed an order, in local time."""
    order_month = month_start(local_date("create_time")).alias("month_start")
    return get_attributed_orders(tables).select("userid", order_month).distinct()


def buyer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month."""
    cohort_month = first("month_start").over(daily_window(["userid"], "month_start"))
    cohort_counts = (
        get_buyer_months(Warehouse(spark, source))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month_start").alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("buyers"))
    )
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size",
        first("buyers").over(daily_window(["cohort_month"], "months_since")),
    )
    return with_cohort_size.withColumn("retention", col("buyers") / col("cohort_size"))


def buyer_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, new, retained, returning and lapsed buyers per month."""
    month_gap = calendar_months_between(
        lag("month_start").over(daily_window(["userid"], "month_start")), "month_start"
    )
    count_exprs = {
        "buyers": "count(*)",
        "new_buyers": "count_if(pause IS NULL)",
        "retained_buyers": "count_if(pause = 1)",
        "returning_buyers": "count_if(pause > 1)",
    }
    active_months = (
        get_buyer_months(Warehouse(spark, source))
        .withColumn("pause", month_gap)
        .groupBy("month_start")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
    )
    # Fill gaps in the series: each month with orders also generates rows for the empty months that follow it.
    month_window = daily_window([], "month_start")
    months_to_next = coalesce(
        calendar_months_between("month_start", lead("month_start").over(month_window)),
        lit(1),
    )
    all_months = (
        active_months.withColumn("span", months_to_next)
        .withColumn("step", F.expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            "add_months(month_start, step) AS month_start",
            *[f"IF(step = 0, {name}, 0) AS {name}" for name in count_exprs],
        )
    )
    return all_months.withColumn(
        "lapsed_buyers",
        lag("buyers", default=0).over(month_window) - col("retained_buyers"),
    )


def registration_conversion(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Count new accounts that place an order within 1, 7 and 30 days, by registration week.

    Recent weeks have had less time to convert and aren't adjusted for it.
    """
    tables = Warehouse(spark, source)
    accounts = (
        get_previous_day_snapshot(tables["user_snapshots"], as_of)
        .filter(
            (col("status") == rules.GOOD_STANDING) & (col("is_backend_created") == 0)
        )
        .filter(all_not_null("user_id", "registration_timestamp"))
        .groupBy(col("user_id").alias("userid"))
        .agg(F.min("registration_timestamp").alias("registered_at"))
    )
    conversion_delays = (
        salted_lookup(get_attributed_orders(tables), accounts, ["userid"], "inner")
        .filter("create_time >= registered_at")
        .groupBy("userid")
        .agg(F.expr("min(create_time - registered_at) AS delay"))
    )
    return (
        accounts.join(conversion_delays, "userid", "left")
        .groupBy(week_start(local_date("registered_at")).alias("week_start"))
        .agg(
            count("*").alias("registered"),
            count("delay").alias("converted"),
            *[
                count_if(col("delay") <= days * SECONDS_PER_DAY).alias(
                    f"within_{days}d"
                )
                for days in CONVERSION_DAYS
            ],
        )
    )


def buyer_channel_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Segment each month's users by purchase channel: both, marketplace only, digital only or visit only."""
    tables = Warehouse(spark, source)
    visits = tables["active_users"].selectExpr(
        "grass_date", "user_id AS userid", "'visit' AS channel"
    )
    user_channels = (
        get_purchases(tables)
        .select(*visits.columns)
        .unionByName(visits)
        .filter(all_not_null("userid"))
        .groupBy(month_start("grass_date").alias("month_start"), "userid")
        .agg(
            *[
                bool_or(col("channel") == channel).alias(channel)
                for channel in (MARKETPLACE_CHANNEL, DIGITAL_CHANNEL)
            ]
        )
    )
    is_marketplace_buyer = col(MARKETPLACE_CHANNEL)
    is_digital_buyer = col(DIGITAL_CHANNEL)
    return user_channels.groupBy("month_start").agg(
        count_if(is_marketplace_buyer & is_digital_buyer).alias("both_channels"),
        count_if(is_marketplace_buyer & ~is_digital_buyer).alias("marketplace_only"),
        count_if(~is_marketplace_buyer & is_digital_buyer).alias("digital_only"),
        count_if(~is_marketplace_buyer & ~is_digital_buyer).alias("visit_only"),
    )
