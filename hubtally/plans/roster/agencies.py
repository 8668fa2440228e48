"""Driver agency membership and transfers between agencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    trim,
    when,
)

from hubtally.functions.clock import week_start
from hubtally.functions.flags import all_not_null, flag
from hubtally.operators.joins import lookup
from hubtally.operators.timeline import (
    daily_window,
    close_intervals,
    join_as_of,
    filter_run_starts,
)
from hubtally.sources.warehouse import Source, Tables, Warehouse, read_table


def get_agency_starts(transfers: DataFrame) -> DataFrame:
    """Return `driver_id`, `valid_from` and trimmed `agency` for transfers with a non-null driver and date."""
    valid_transfers = transfers.filter(all_not_null("driver_id", "transfer_date"))
    return valid_transfers.selectExpr(
        "driver_id", "transfer_date AS valid_from", "trim(agency_history) AS agency"
    )


def build_agency_intervals(starts: DataFrame) -> DataFrame:
    """Build each driver's agency validity intervals, breaking same-day ties by the maximum agency name."""
    deduplicated = starts.groupBy("driver_id", "valid_from").agg(
        F.max("agency").alias("agency")
    )
    return close_intervals(deduplicated, ["driver_id"]).select(
        "driver_id", "valid_from", "valid_to", "agency"
    )


def add_effective_agency(driver_days: DataFrame, tables: Tables) -> DataFrame:
    """Add `agency`, its `transfer_date` and `is_listed` to rows with `driver_id` and `status_date`.

    Uses the latest transfer as of that date, even if its agency is missing. Falls back to the driver list
    before the first transfer.
    """
    listed_agencies = (
        tables["driver_list"]
        .groupBy("driver_id")
        .agg(F.max(trim("agency")).alias("listed_agency"), lit(True).alias("is_listed"))
    )
    history = build_agency_intervals(get_agency_starts(tables["agency_transfers"]))
    joined = join_as_of(
        lookup(driver_days, listed_agencies, ["driver_id"]),
        history,
        ["driver_id"],
        "status_date",
    )
    return joined.withColumns(
        {
            "transfer_date": col("valid_from"),
            "agency": when(isnull("valid_from"), col("listed_agency")).otherwise(
                col("agency")
            ),
            "is_listed": isnotnull("is_listed"),
        }
    ).drop("listed_agency", "valid_from", "valid_to")


def driver_day_agency_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each driver's agency as of each roster day, and flag mismatches with the roster."""
    tables = Warehouse(spark, source)
    driver_days = (
        tables["driver_days"]
        .filter(all_not_null("driver_id", "status_date"))
        .groupBy("driver_id", "status_date")
        .agg(
            F.min(trim("agency")).alias("least_noted"),
            F.max(trim("agency")).alias("greatest_noted"),
        )
    )
    agency_source = (
        when(all_not_null("transfer_date"), "history")
        .when(col("is_listed"), "list")
        .otherwise("none")
    )
    return add_effective_agency(driver_days, tables).select(
        "driver_id",
        "status_date",
        "transfer_date",
        "agency",
        agency_source.alias("found_in"),
        flag(expr("agency <> least_noted OR agency <> greatest_noted")).alias(
            "roster_differs"
        ),
    )


def agency_transfer_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count transfers and drivers for each pair of agencies, with the mean tenure before the transfer.

    Transfers to a blank agency or to the driver's current agency are ignored.
    """
    starts = get_agency_starts(read_table(spark, source, "agency_transfers")).filter(
        col("agency") != ""
    )
    tenure_starts = filter_run_starts(
        build_agency_intervals(starts), ["agency"], ["driver_id"], "valid_from"
    )
    driver_window = daily_window(["driver_id"], "valid_from")
    transitions = tenure_starts.select(
        "driver_id",
        lag("agency").over(driver_window).alias("from_agency"),
        col("agency").alias("to_agency"),
        datediff("valid_from", lag("valid_from").over(driver_window)).alias(
            "stay_days"
        ),
    )
    return (
        transitions.filter(all_not_null("from_agency"))
        .groupBy("from_agency", "to_agency")
        .agg(
            count("*").alias("moves"),
            count_distinct("driver_id").alias("drivers"),
            avg("stay_days").alias("mean_stay_days"),
        )
    )


def agency_weekly_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each agency's weekly roster headcount, with week-over-week joiners and leavers."""
    roster = read_table(spark, source, "driver_days").filter(
        all_not_null("driver_id", "status_date", "agency")
    )
    week = week_start("status_date")
    # Explode each row into its own week and the next, where it records prior-week membership.
    exploded = roster.select(
        "driver_id",
        trim("agency").alias("agency"),
        posexplode(array(week, date_add(week, 7))).alias("weeks_ago", "week_start"),
    )
    members = exploded.groupBy("week_start", "agency", "driver_id").agg(
        expr("bool_or(weeks_ago = 0) AS is_member"),
        expr("bool_or(weeks_ago = 1) AS was_member"),
    )
    counts = members.groupBy("week_start", "agency").agg(
        expr("count_if(is_member) AS headcount"),
        expr("count_if(NOT was_member) AS joiners"),
        expr("count_if(NOT is_member) AS leavers"),
    )
    return counts.filter(
        col("week_start") <= roster.select(F.max("status_date")).scalar()
    )
