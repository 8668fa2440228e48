"""Week-ahead parcel volume forecast for each hub."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from hubtally import rules
from hubtally.functions.flags import all_not_null, null_to_zero
from hubtally.operators.joins import lookup, flag_membership
from hubtally.operators.timeline import forward_fill_days
from hubtally.sources.scratch import ScratchSpace, resolve_output_path
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, Warehouse

LAST_KNOWN_DAY = date(2024, 10, 24)
DAYS_PER_WEEK = 7

# Exponential decay: an observation this many days old has half the weight of the latest one.
HALF_LIFE_DAYS = 28

# Parcels ordered on a campaign day reach the hubs this many days later.
SALE_LAG_DAYS = 2


def forecast_week(history: DataFrame, calendar: DataFrame, last_day: date) -> DataFrame:
    """Return a `forecast` per `station_id` and `day` for the week after `last_day`, from daily `volume` up to then.

    A single hub's daily volume is too noisy to model, so the network total is forecast from weekday seasonality and
    campaign uplift, then allocated to hubs by their recent share of volume.
    """
    weight = F.pow(0.5, datediff(lit(last_day), "day") / HALF_LIFE_DAYS)
    weighted_volume = F.sum(weight * col("volume"))
    campaign_days = calendar.filter(
        (col("is_campaign") == 1) & (col("grass_region") == rules.MARKET)
    )
    peak_days = campaign_days.select(date_add("date_id", SALE_LAG_DAYS).alias("day"))

    def add_calendar_features(df: DataFrame) -> DataFrame:
        return flag_membership(df, peak_days, ["day"], "is_peak").withColumn(
            "weekday", weekday("day")
        )

    totals = forward_fill_days(
        history.groupBy("day").agg(F.sum("volume").alias("volume")),
        [],
        "day",
        lit(last_day),
    )
    network_volumes = add_calendar_features(
        totals.selectExpr("day", "IF(is_filled, 0, volume) AS volume")
    )
    weighted_mean = try_divide(weighted_volume, F.sum(weight))
    baseline = (
        network_volumes.filter("NOT is_peak")
        .groupBy("weekday")
        .agg(weighted_mean.alias("usual"))
    )
    uplift = (
        network_volumes.filter("is_peak")
        .join(baseline, "weekday")
        .selectExpr("try_divide(sum(volume), sum(usual))")
        .scalar()
    )

    hub_share = try_divide("recent_volume", history.select(weighted_volume).scalar())
    hub_volumes = history.groupBy("station_id").agg(
        weighted_volume.alias("recent_volume")
    )
    forecast_dates = sequence(
        date_add(lit(last_day), 1), date_add(lit(last_day), DAYS_PER_WEEK)
    )
    forecast_inputs = lookup(
        add_calendar_features(hub_volumes.withColumn("day", explode(forecast_dates))),
        baseline,
        ["weekday"],
    )
    forecast = (
        hub_share * col("usual") * coalesce(when(col("is_peak"), uplift), lit(1.0))
    )
    return forecast_inputs.select(
        "station_id", "day", null_to_zero(forecast).alias("forecast")
    )


def hub_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    last_day: date = LAST_KNOWN_DAY,
    target: str | None = None,
) -> DataFrame:
    """Forecast each hub's daily assigned parcels for the week after `last_day`, for driver capacity planning.

    Writes forecasts and actuals to `<target>/forecasts`. Writes the squared errors of the model and of a seasonal
    naive baseline (repeating last week) to `<target>/quality`.
    """
    tables = Warehouse(spark, source)
    output_path = resolve_output_path(spark, target, "hub_volume_forecast")
    daily_volumes = (
        tables["tracking_log"]
        .filter(
            rules.in_market()
            & rules.has_status(rules.ASSIGNED)
            & all_not_null("content_station_id")
        )
        .groupBy(
            col("content_station_id").alias("station_id"),
            col("grass_date").alias("day"),
        )
        .agg(count_distinct("shipment_id").alias("volume"))
    )
    join_keys = ["station_id", "forecast_date"]
    with ScratchSpace(spark) as scratch:
        volumes = scratch.save(daily_volumes)
        predictions = forecast_week(
            volumes.filter(col("day") <= last_day), tables["calendar_days"], last_day
        )
        with_actuals = predictions.toDF(*join_keys, "forecast").join(
            volumes.toDF(*join_keys, "actual"), join_keys, "left"
        )
        forecasts = publish(
            with_actuals.select(
                *join_keys, null_to_zero("actual").alias("actual"), "forecast"
            ),
            f"{output_path}/forecasts",
        )

        naive_forecasts = volumes.select(
            "station_id", date_add("day", DAYS_PER_WEEK), "volume"
        ).toDF(*join_keys, "last_week")
        errors = forecasts.join(naive_forecasts, join_keys, "left").selectExpr(
            "sum(pow(forecast - actual, 2)) AS model_squared_error",
            "sum(pow(coalesce(last_week, 0) - actual, 2)) AS last_week_squared_error",
        )
        publish(errors, f"{output_path}/quality")
    return forecasts
