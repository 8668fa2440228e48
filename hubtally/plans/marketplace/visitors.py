"""Daily and rolling active user metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import datediff, explode, expr, lead, least, lit

from hubtally.functions.flags import all_not_null
from hubtally.operators.joins import flag_membership
from hubtally.operators.timeline import daily_window, forward_fill_days, running_total
from hubtally.periods import AS_OF
from hubtally.plans.marketplace.accounts import (
    get_good_standing_accounts,
    get_previous_day_snapshot,
)
from hubtally.sources.warehouse import Source, Warehouse

WINDOW_DAYS = (1, 7, 30)


def get_active_user_days(active_users: DataFrame) -> DataFrame:
    """Deduplicate signed-in user activity across platforms to one row per `userid` and `grass_date`."""
    return (
        active_users.filter(all_not_null("user_id"))
        .selectExpr("user_id AS userid", "grass_date")
        .distinct()
    )


def daily_active_users(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Count daily active accounts in good standing and those excluded by the status filter."""
    tables = Warehouse(spark, source)
    eligible_accounts = get_good_standing_accounts(
        get_previous_day_snapshot(tables["user_snapshots"], as_of)
    )
    user_days = flag_membership(
        get_active_user_days(tables["active_users"]),
        eligible_accounts,
        ["userid"],
        "is_good",
    )
    return user_days.groupBy("grass_date").agg(
        expr("count_if(is_good) AS a1_user_count"),
        expr("count_if(NOT is_good) AS excluded_user_count"),
    )


def rolling_active_users(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts and stickiness (DAU/MAU) for every day.

    Each visit adds +1 on its date and -1 when the window expires or the user next visits, whichever comes first. A
    running total of these deltas gives exact distinct counts without exploding each visit into one row per day.
    """
    tables = Warehouse(spark, source)
    eligible_accounts = get_good_standing_accounts(
        get_previous_day_snapshot(tables["user_snapshots"], as_of)
    )
    user_days = get_active_user_days(tables["active_users"]).join(
        eligible_accounts, "userid", "left_semi"
    )
    gap_days = datediff(
        lead("grass_date").over(daily_window(["userid"], "grass_date")), "grass_date"
    )
    gap_counts = (
        user_days.withColumn("gap", least(gap_days, lit(max(WINDOW_DAYS))))
        .groupBy("grass_date", "gap")
        .count()
    )

    deltas_sql = (
        "stack(2, grass_date, count, date_add(grass_date, least(gap, width)), -count)"
    )
    daily_deltas = (
        gap_counts.withColumn("width", explode(lit(list(WINDOW_DAYS))))
        .selectExpr("width", f"{deltas_sql} AS (grass_date, change)")
        .groupBy("grass_date")
        .agg(
            *[
                expr(f"sum(IF(width = {days}, change, 0)) AS a{days}")
                for days in WINDOW_DAYS
            ]
        )
    )
    active_counts = daily_deltas.withColumns(
        {
            f"a{days}": running_total(f"a{days}", [], "grass_date")
            for days in WINDOW_DAYS
        }
    )
    full_window = daily_window([], "grass_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active_counts = active_counts.withColumn(
        "last_visit", expr("max(IF(a1 > 0, grass_date, NULL))").over(full_window)
    )
    return (
        forward_fill_days(active_counts, [], "grass_date")
        .filter("grass_date <= last_visit")
        .selectExpr(
            "grass_date", "a1", "a7", "a30", "try_divide(a1, a30) AS stickiness"
        )
    )
