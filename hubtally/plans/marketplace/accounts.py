"""Shopper accounts, which are loaded into the warehouse as full daily snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lag, lead, struct

from hubtally import rules
from hubtally.functions.clock import local_date
from hubtally.functions.flags import all_not_null, flag
from hubtally.operators.joins import lookup
from hubtally.operators.skew import aggregate_by_key
from hubtally.operators.timeline import daily_window, running_total
from hubtally.periods import AS_OF
from hubtally.sources.warehouse import Source, read_table


def get_previous_day_snapshot(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the snapshot for the day before `as_of`, since the `as_of` snapshot may still be incomplete."""
    return snapshots.filter(col("grass_date") == as_of - timedelta(days=1))


def get_good_standing_accounts(snapshot: DataFrame) -> DataFrame:
    """Return the distinct `userid` values with at least one good-standing row in `snapshot`."""
    return (
        snapshot.filter(col("status") == rules.GOOD_STANDING)
        .selectExpr("user_id AS userid")
        .distinct()
    )


def filter_good_standing(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Filter an already deduplicated `df` to rows whose `userid` is in good standing."""
    return lookup(df, get_good_standing_accounts(snapshot), ["userid"], "left_semi")


def count_daily_registrations(snapshot: DataFrame) -> DataFrame:
    """Count self-registered accounts in good standing per `registration_date`, as `daily_new_user`."""
    registrations = snapshot.filter(
        (col("is_backend_created") == 0) & all_not_null("registration_timestamp")
    ).select(
        col("user_id").alias("userid"),
        local_date("registration_timestamp").alias("registration_date"),
    )
    grouped_by_date = filter_good_standing(registrations.distinct(), snapshot).groupBy(
        "registration_date"
    )
    return grouped_by_date.agg(count("*").alias("daily_new_user"))


def user_snapshot_yesterday(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Read accounts from the previous day's snapshot with their fraud flag and registration date.

    Any status other than good standing is flagged as fraud. An account with conflicting rows appears once per version.
    """
    snapshot = get_previous_day_snapshot(
        read_table(spark, source, "user_snapshots"), as_of
    )
    return snapshot.select(
        col("user_id").alias("userid"),
        "status",
        (1 - flag(col("status") == rules.GOOD_STANDING)).alias("is_fraud"),
        local_date("registration_timestamp").alias("registration_date"),
        "is_backend_created",
    ).distinct()


def daily_new_registrations(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Count self-registered accounts in good standing by registration day, with a running total."""
    daily_counts = count_daily_registrations(
        get_previous_day_snapshot(read_table(spark, source, "user_snapshots"), as_of)
    )
    return daily_counts.withColumn(
        "running_total", running_total("daily_new_user", [], "registration_date")
    )


def user_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Build a change feed of accounts added, removed or changed between consecutive snapshots."""
    snapshots = read_table(spark, source, "user_snapshots")
    date_window = daily_window([], "grass_date")
    snapshot_dates = snapshots.select("grass_date").distinct()
    adjacent_dates = snapshot_dates.withColumns(
        {
            "reload_before": lag("grass_date").over(date_window),
            "reload_after": lead("grass_date").over(date_window),
        }
    )

    account_history = aggregate_by_key(
        snapshots, ["user_id"], _build_account_state_history
    )
    # Each row emits any 'added' or 'changed' event, plus 'removed' if the account is missing from the next snapshot.
    events_expr = """inline(array(
        struct(
            grass_date,
            user_id,
            CASE WHEN NOT seen_before <=> reload_before THEN 'added'
                 WHEN state_before <> state THEN 'changed' END AS change_type,
            IF(seen_before = reload_before, state_before.status, NULL) AS old_status,
            state.status AS new_status
        ),
        struct(
            reload_after AS grass_date,
            user_id,
            IF(seen_after <=> reload_after, NULL, 'removed') AS change_type,
            state.status AS old_status,
            int(NULL) AS new_status
        )
    ))"""
    # The date lookup has one row per day, so it is small enough to broadcast.
    return (
        account_history.join(broadcast(adjacent_dates), "grass_date")
        .selectExpr(events_expr)
        .filter(all_not_null("change_type"))
    )


def _build_account_state_history(snapshots: DataFrame) -> DataFrame:
    """Return each account's maximum `state` per snapshot, its previous state, and the previous and next dates seen."""
    state = F.max(
        struct("status", "registration_timestamp", "is_backend_created")
    ).alias("state")
    user_window = daily_window(["user_id"], "grass_date")
    states = snapshots.groupBy("user_id", "grass_date").agg(state)
    return states.withColumns(
        {
            "state_before": lag("state").over(user_window),
            "seen_before": lag("grass_date").over(user_window),
            "seen_after": lead("grass_date").over(user_window),
        }
    )
