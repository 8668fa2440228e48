"""Dashboard metrics for buyers, sellers, registrations and visitors, limited to accounts in good standing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    when,
)

from hubtally.functions.clock import month_start, week_start
from hubtally.functions.flags import all_not_null
from hubtally.operators.skew import salted_lookup
from hubtally.periods import AS_OF, DASHBOARD_START
from hubtally.plans.marketplace.accounts import (
    get_good_standing_accounts,
    filter_good_standing,
    count_daily_registrations,
    get_previous_day_snapshot,
)
from hubtally.plans.marketplace.orders import (
    get_first_order_times,
    is_first_order,
    get_purchases,
)
from hubtally.plans.marketplace.visitors import get_active_user_days
from hubtally.sources.scratch import ScratchSpace
from hubtally.sources.tables import (
    OutputTable,
    publish,
    resolve_target,
    build_table_target,
)
from hubtally.sources.warehouse import Source, Tables, Warehouse

METRICS = [
    "daily_new_buyer",
    "daily_buyer",
    "daily_seller",
    "daily_new_user",
    "a1_user_count",
]
GRAINS = ("week", "month", "quarter")


def dashboard(
    tables: Tables, as_of: date, first_day: date = DASHBOARD_START
) -> DataFrame:
    """Compute `METRICS` for each day with a purchase from `first_day` on, using the account status known on `as_of`."""
    snapshot = get_previous_day_snapshot(tables["user_snapshots"], as_of)
    is_in_range = col("grass_date") >= first_day
    # Combine account status and first order time per user so that purchases are joined only once.
    buyers = get_good_standing_accounts(snapshot).join(
        get_first_order_times(tables), "userid", "left"
    )
    # Each purchase is shuffled once per grouping set: by buyer, which provides the new-buyer flag, and by shop.
    buyer_and_shop_days = (
        salted_lookup(
            get_purchases(tables).filter(is_in_range), buyers, ["userid"], "inner"
        )
        .groupingSets(
            [["grass_date", "userid"], ["grass_date", "shopid"]],
            "grass_date",
            "userid",
            "shopid",
        )
        .agg(bool_or(is_first_order()).alias("is_new"))
    )
    purchase_metrics = buyer_and_shop_days.groupBy("grass_date").agg(
        count(when(col("is_new"), col("userid"))).alias("daily_new_buyer"),
        count("userid").alias("daily_buyer"),
        count("shopid").alias("daily_seller"),
    )
    signup_counts = (
        count_daily_registrations(snapshot)
        .withColumnRenamed("registration_date", "grass_date")
        .filter(is_in_range)
    )
    visits = filter_good_standing(
        get_active_user_days(tables["active_users"].filter(is_in_range)), snapshot
    )
    visitor_counts = visits.groupBy("grass_date").agg(count("*").alias("a1_user_count"))
    return purchase_metrics.join(signup_counts, "grass_date", "left").join(
        visitor_counts, "grass_date", "left"
    )


def diff_dashboards(old_dashboard: DataFrame, new_dashboard: DataFrame) -> DataFrame:
    """Return the metric values that differ between two dashboards. A missing value differs from any number."""
    old_metrics = old_dashboard.unpivot("grass_date", METRICS, "metric", "old_value")
    new_metrics = new_dashboard.unpivot("grass_date", METRICS, "metric", "new_value")
    return old_metrics.join(new_metrics, ["grass_date", "metric"], "full").filter(
        "NOT old_value <=> new_value"
    )


def marketplace_daily_dashboard(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    first_day: date = DASHBOARD_START,
    target: str | None = None,
) -> DataFrame:
    """Publish daily counts of new buyers, buyers, sellers, registrations and active users across both sales channels.

    Only accounts in good standing on the day before `as_of` are counted, including for historical dates. Registration
    and active user counts are null on days without any.
    """
    return publish(
        dashboard(Warehouse(spark, source), as_of, first_day), target, "daily_dashboard"
    )


def dashboard_restatement(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the stored dashboard with the `as_of` version and return the restated metric values.

    Values change when accounts are blocked, restored or removed. The dashboard is stored at `<target>/dashboard` and is
    initialised as of the previous day if it doesn't exist. Under the same target, `previous_dashboard` stores the
    replaced version and `restatements` stores each day's changes.
    """
    tables = Warehouse(spark, source)
    base_target = resolve_target(spark, target, "dashboard_restatement")
    current_table, previous_table = (
        OutputTable(spark, build_table_target(base_target, name))
        for name in ("dashboard", "previous_dashboard")
    )
    restatements = OutputTable(
        spark, build_table_target(base_target, "restatements"), slice_by="as_of"
    )
    if not current_table.exists:
        current_table.replace(dashboard(tables, as_of - timedelta(days=1)))

    # Keep reruns idempotent: a rerun for the same `as_of` compares against the same baseline as the first run.
    if current_table.notes.get("as_of") != as_of.isoformat():
        previous_table.replace(current_table.read())
    with ScratchSpace(spark) as scratch:
        new_dashboard = scratch.save(dashboard(tables, as_of))
        restatements.replace_slices(
            diff_dashboards(previous_table.read(), new_dashboard).withColumn(
                "as_of", lit(as_of)
            ),
            [as_of],
        )
        current_table.replace(new_dashboard, as_of=as_of.isoformat())
    return restatements.read([as_of]).drop("as_of")


def dashboard_period_rollup(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute exact distinct counts of buyers, sellers and active users per week, month and quarter.

    Distinct counts aren't additive, so these can't be summed from the daily dashboard.
    """
    tables = Warehouse(spark, source)
    snapshot = get_previous_day_snapshot(tables["user_snapshots"], as_of)
    # Dates in the same week and month map to the same periods, so bucket them before exploding rows by grain.
    date_bucket = greatest(week_start("grass_date"), month_start("grass_date")).alias(
        "span"
    )
    period_structs = [
        expr(f"struct('{grain}' AS grain, trunc(span, '{grain}') AS period_start)")
        for grain in GRAINS
    ]
    periods = inline(array(*period_structs))
    period_key = ["grain", "period_start"]

    def count_users(df: DataFrame, metric_name: str) -> DataFrame:
        # Deduplicating by date bucket removes user skew, so the join and the count can share one partitioning.
        user_buckets = (
            df.filter(all_not_null("userid"))
            .select(date_bucket, "userid")
            .distinct()
            .repartition("userid")
        )
        eligible_buckets = user_buckets.join(
            get_good_standing_accounts(snapshot), "userid", "left_semi"
        )
        return (
            eligible_buckets.select("userid", periods)
            .groupBy(period_key)
            .agg(count_distinct("userid").alias(metric_name))
        )

    buyer_counts = count_users(get_purchases(tables), "buyers")
    visitor_counts = count_users(
        tables["active_users"].withColumnRenamed("user_id", "userid"),
        "active_user_count",
    )
    sales = salted_lookup(
        get_purchases(tables),
        get_good_standing_accounts(snapshot),
        ["userid"],
        "left_semi",
    ).select(date_bucket, "shopid")
    seller_counts = (
        sales.select("shopid", periods)
        .groupBy(period_key)
        .agg(count_distinct("shopid").alias("sellers"))
    )
    return (
        buyer_counts.join(seller_counts, period_key)
        .join(visitor_counts, period_key, "full")
        .fillna(0)
    )
