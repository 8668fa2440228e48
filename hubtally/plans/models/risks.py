"""Risk models for delivery failure, account fraud and driver attrition."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    trim,
    weekday,
    when,
)

from hubtally import rules
from hubtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    UTC_OFFSET_SECONDS,
)
from hubtally.functions.flags import all_not_null, flag
from hubtally.operators.aggregates import min_row_per_key
from hubtally.periods import AS_OF, LAST_DAY
from hubtally.plans.marketplace.accounts import get_previous_day_snapshot
from hubtally.plans.models.training import train_and_score_risk, add_target_encoding
from hubtally.plans.parcels.journeys import PARCEL_KEY, read_parcel_scans
from hubtally.sources.scratch import ScratchSpace, resolve_output_path
from hubtally.sources.warehouse import Source, Warehouse, read_table

# Candidate features are derived uniformly from everything known at first assignment; the model selects among them.
PARCEL_NUMERIC_COLUMNS = ("cod_amount", "chargeable_weight", "hour_assigned")
PARCEL_CATEGORICAL_COLUMNS = (
    "station_id",
    "driver_id",
    "dest_station_id",
    "channel_id",
    "bulky_type",
    "weekday_assigned",
)
PARCEL_FEATURES = {
    f"{transform}_{column}": f"{transform}(greatest({column}, 0))"
    for column in PARCEL_NUMERIC_COLUMNS
    for transform in ("sign", "log1p", "sqrt")
} | {f"{column}_rate": f"{column}_rate" for column in PARCEL_CATEGORICAL_COLUMNS}

ACCOUNT_FEATURES = {
    "is_backend_created": "is_backend_created",
    "has_orders": "orders > 0",
    "orders": "log1p(orders)",
    "same_shop_share": "1 - shops / orders",
    "item_amount": "log1p(greatest(item_amount, 0))",
    "days_to_first_order": f"log1p(greatest(first_order - registered_at, 0) / {SECONDS_PER_DAY})",
    "days_ordering": f"log1p((last_order - first_order) / {SECONDS_PER_DAY})",
    "digital_orders": "log1p(digital_orders)",
    "free_digital_share": "free_orders / digital_orders",
    "visit_days": "log1p(visit_days)",
    "app_share": "app_share",
}

DRIVER_FEATURES = {
    "days_last_week": "days_last_week",
    "days_week_before": "days_week_before",
    "days_unseen": "days_unseen",
    "tenure": "log1p(tenure)",
    "attendance": "days / (tenure + 1)",
    "is_independent": "is_independent",
    "is_temporary": "is_temporary",
    "inactive_share": "inactive_days / days",
    "changed_agency": "changed_agency",
    "changed_station": "changed_station_name",
    "changed_vehicle": "changed_fms_vehicle_type",
}


def delivery_failure_model(
    spark: SparkSession,
    source: Source,
    *,
    train_until: date = LAST_DAY,
    target: str | None = None,
) -> DataFrame:
    """Train a model that predicts, at a parcel's first assignment, the risk of a failed delivery attempt.

    Features come from that assignment and the earliest version of the order. Parcels first assigned after
    `train_until` are held out as the test set and excluded from feature selection.
    """
    is_assignment = rules.has_status(rules.ASSIGNED)
    assignment = struct(
        "grass_date",
        isnull("ctime"),
        "ctime",
        "log_id",
        "content_station_id",
        "driver_id",
    )
    parcel_outcomes = (
        read_parcel_scans(spark, source)
        .filter(
            rules.has_status(rules.ASSIGNED + rules.DELIVERED + rules.ATTEMPT_FAILED)
        )
        .withColumn("driver_id", rules.scanner_id())
        .groupBy(*PARCEL_KEY)
        .agg(
            F.min(when(is_assignment, assignment)).alias("assignment"),
            F.max(
                when(~is_assignment, flag(rules.has_status(rules.ATTEMPT_FAILED)))
            ).alias("failed"),
        )
        .filter(all_not_null("assignment", "failed"))
    )
    order_versions = read_table(spark, source, "delivery_orders").filter(
        rules.in_market()
    )
    order_versions = order_versions.select(
        *PARCEL_KEY,
        "mtime",
        "dest_station_id",
        "chargeable_weight",
        "cod_amount",
        "channel_id",
        "bulky_type",
    )
    parcels = parcel_outcomes.join(
        min_row_per_key(order_versions, PARCEL_KEY, ["mtime"]), "shipment_id"
    ).withColumns(
        {
            "station_id": col("assignment.content_station_id"),
            "driver_id": col("assignment.driver_id"),
            "hour_assigned": pmod(
                col("assignment.ctime") + UTC_OFFSET_SECONDS, lit(SECONDS_PER_DAY)
            )
            / SECONDS_PER_HOUR,
            "weekday_assigned": weekday("assignment.grass_date"),
            "is_test": flag(col("assignment.grass_date") > train_until),
        }
    )
    output_path = resolve_output_path(spark, target, "delivery_failure_model")
    with ScratchSpace(spark) as scratch:
        examples = add_target_encoding(
            scratch.save(parcels), "shipment_id", "failed", *PARCEL_CATEGORICAL_COLUMNS
        )
        return train_and_score_risk(
            examples,
            "shipment_id",
            "failed",
            PARCEL_FEATURES,
            output_path,
            selects=True,
        )


def fraud_account_model(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Train a fraud model on order and visit features to rank accounts for review.

    The label is whether the dashboard's fraud filter excludes the account. Every fifth ID is held out for testing.
    """
    tables = Warehouse(spark, source)
    accounts = (
        get_previous_day_snapshot(tables["user_snapshots"], as_of)
        .groupBy("user_id")
        .agg(
            (1 - F.max(flag(col("status") == rules.GOOD_STANDING))).alias("is_fraud"),
            flag(col("user_id") % 5 == 0).alias("is_test"),
            F.min("registration_timestamp").alias("registered_at"),
            F.max("is_backend_created").alias("is_backend_created"),
        )
    )
    marketplace_features = (
        tables["order_items"]
        .groupBy(col("buyer_id").alias("user_id"))
        .agg(
            count_distinct("order_id").alias("orders"),
            count_distinct("shop_id").alias("shops"),
            avg("item_amount").alias("item_amount"),
            F.min("create_timestamp").alias("first_order"),
            F.max("create_timestamp").alias("last_order"),
        )
    )
    digital_features = (
        tables["digital_orders"]
        .groupBy("user_id")
        .agg(
            count("*").alias("digital_orders"),
            expr("count_if(final_price = 0) AS free_orders"),
        )
    )
    visit_features = (
        tables["active_users"]
        .groupBy("user_id")
        .agg(
            count_distinct("grass_date").alias("visit_days"),
            expr("avg(int(platform = 'app')) AS app_share"),
        )
    )
    for features_df in (marketplace_features, digital_features, visit_features):
        accounts = accounts.join(features_df, "user_id", "left")
    return train_and_score_risk(
        accounts,
        "user_id",
        "is_fraud",
        ACCOUNT_FEATURES,
        resolve_output_path(spark, target, "fraud_model"),
    )


def driver_attrition_model(
    spark: SparkSession,
    source: Source,
    *,
    last_day: date = LAST_DAY,
    horizon_days: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Train a driver attrition model on attendance, contract type and attribute changes.

    Scores drivers rostered in the week ending on `last_day`, using features as of that date. A driver is labelled as
    churned if they aren't rostered `horizon_days` or more days later. Every fifth ID is held out for testing.
    """
    roster = read_table(spark, source, "driver_days").filter(
        all_not_null("driver_id", "status_date")
    )
    tracked_columns = ("agency", "station_name", "fms_vehicle_type")
    driver_days = (
        roster.filter(col("status_date") <= last_day)
        .groupBy("driver_id", datediff(lit(last_day), "status_date").alias("days_ago"))
        .agg(
            bool_or(col("contract_type") == rules.INDEPENDENT_CONTRACT).alias(
                "is_independent"
            ),
            expr("bool_or(contract_type IN ('Probation', 'Seasonal')) AS is_temporary"),
            expr("bool_or(driver_status IN ('Inactive', 'Suspended')) AS is_inactive"),
            *[F.max(trim(column)).alias(column) for column in tracked_columns],
        )
    )
    driver_features = driver_days.groupBy("driver_id").agg(
        count("*").alias("days"),
        expr("count_if(days_ago < 7) AS days_last_week"),
        expr("count_if(days_ago BETWEEN 7 AND 13) AS days_week_before"),
        F.min("days_ago").alias("days_unseen"),
        F.max("days_ago").alias("tenure"),
        bool_or("is_independent").alias("is_independent"),
        bool_or("is_temporary").alias("is_temporary"),
        count_if("is_inactive").alias("inactive_days"),
        *[
            expr(f"min({column}) <> max({column}) AS changed_{column}")
            for column in tracked_columns
        ],
    )
    future_roster = roster.filter(
        col("status_date") >= last_day + timedelta(days=horizon_days)
    )
    examples = (
        driver_features.filter("days_last_week > 0")
        .join(
            future_roster.groupBy("driver_id").agg(count("*").alias("later_rows")),
            "driver_id",
            "left",
        )
        .withColumns(
            {
                "has_left": flag(isnull("later_rows")),
                "is_test": flag(col("driver_id") % 5 == 0),
            }
        )
    )
    return train_and_score_risk(
        examples,
        "driver_id",
        "has_left",
        DRIVER_FEATURES,
        resolve_output_path(spark, target, "attrition_model"),
    )
