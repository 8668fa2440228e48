"""Impact of roster changes on driver productivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, try_divide, when

from hubtally import rules
from hubtally.functions.flags import all_not_null, null_to_zero
from hubtally.operators.aggregates import count_distinct_where
from hubtally.plans.roster.changes import driver_change_log
from hubtally.sources.warehouse import Source, read_table

CHANGE_COLUMNS = ("driver_id", "status_date", "attribute", "old_value", "new_value")


def driver_change_before_after(
    spark: SparkSession, source: Source, *, days: int = 14
) -> DataFrame:
    """Compare a driver's deliveries per worked day before and after each roster change.

    Each window spans `days` days regardless of other changes, and the after window starts on the change date.
    A worked day has an assignment or a delivery; the rate is null for a window with none. Scans are
    pre-aggregated by driver and day, which limits join fan-out to one row per calendar day for each change.
    """
    log = read_table(spark, source, "tracking_log").withColumn(
        "driver_id", rules.scanner_id()
    )
    work_scans = log.filter(
        rules.in_market()
        & rules.has_status(rules.ASSIGNED + rules.DELIVERED)
        & all_not_null("shipment_id", "driver_id")
    )
    daily_counts = count_distinct_where(
        work_scans,
        ["driver_id", "grass_date"],
        "shipment_id",
        {"delivered": rules.has_status(rules.DELIVERED)},
    ).withColumnRenamed("driver_id", "worker_id")

    day_offset = datediff("grass_date", "status_date")
    join_condition = (col("driver_id") == col("worker_id")) & day_offset.between(
        -days, days - 1
    )
    windows = {"before": day_offset < 0, "after": day_offset >= 0}
    window_totals = (
        driver_change_log(spark, source)
        .join(daily_counts, join_condition, "left")
        .groupBy(*CHANGE_COLUMNS)
        .agg(
            *[
                count_if(condition).alias(f"days_{window}")
                for window, condition in windows.items()
            ],
            *[
                null_to_zero(F.sum(when(condition, daily_counts.delivered))).alias(
                    f"delivered_{window}"
                )
                for window, condition in windows.items()
            ],
        )
    )
    return window_totals.withColumns(
        {
            f"rate_{window}": try_divide(f"delivered_{window}", f"days_{window}")
            for window in windows
        }
    )
