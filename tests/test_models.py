"""Tests for model accuracy on held-out data and for train/test leakage."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import expr

from hubtally.definitions import load_sql_definition
from hubtally.plans.models.forecast import hub_volume_forecast
from hubtally.plans.models.risks import (
    delivery_failure_model,
    driver_attrition_model,
    fraud_account_model,
)
from hubtally.plans.models.segments import driver_productivity_segments
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    day,
    order,
    collect_sorted_rows,
    make_scan,
    source,
)


def roc_auc(labels, scores):
    num_positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


@pytest.mark.parametrize(
    ("job", "labels", "least_auc"),
    [
        (delivery_failure_model, "delivery_failure_labels", 0.6),
        (fraud_account_model, "fraud_account_labels", 0.62),
        (driver_attrition_model, "driver_attrition_labels", 0.6),
    ],
)
def test_risk_model_meets_minimum_holdout_auc(
    spark, large_tables, tmp_path, job, labels, least_auc
):
    scores_df = job(spark, large_tables, target=tmp_path)
    assert_matches_sql(
        scores_df.drop("risk"), load_sql_definition(labels), large_tables
    )
    label, is_test, risk = np.array(
        [row[1:] for row in collect_sorted_rows(scores_df)]
    ).T
    assert ((risk >= 0) & (risk <= 1)).all()
    holdout_auc = roc_auc(label[is_test == 1], risk[is_test == 1])
    assert holdout_auc >= least_auc

    metrics = OutputTable(spark, f"{tmp_path}/quality").read().first()
    assert metrics.roc_auc == pytest.approx(holdout_auc, abs=0.005)
    assert LogisticRegressionModel.load(metrics.model_path).numFeatures == len(
        metrics.features
    )


def test_holdout_labels_do_not_leak_into_failure_risk(spark, rough_tables):
    tables = dict(Warehouse(spark, rough_tables))
    baseline_df = delivery_failure_model(spark, tables)
    assert_matches_sql(
        baseline_df.drop("risk"),
        load_sql_definition("delivery_failure_labels"),
        rough_tables,
    )
    flipped_status = expr("IF(is_test = 1 AND status IN (4, 150), 5, status)")
    tables["tracking_log"] = (
        tables["tracking_log"]
        .join(baseline_df, "shipment_id", "left")
        .withColumn("status", flipped_status)
    )
    risk_by_shipment = dict(
        collect_sorted_rows(
            delivery_failure_model(spark, tables), "shipment_id", "risk"
        )
    )
    assert risk_by_shipment == pytest.approx(
        dict(collect_sorted_rows(baseline_df, "shipment_id", "risk"))
    )


@pytest.mark.parametrize(("driver_ids", "risk"), [([5], 1 / 2), ([1, 2, 5], 3 / 4)])
def test_risk_falls_back_to_base_rate_when_training_set_lacks_a_class(
    spark, driver_ids, risk
):
    driver_days = [
        {"driver_id": driver_id, "status_date": day(10)} for driver_id in driver_ids
    ]
    scores_df = driver_attrition_model(spark, source(spark, driver_days=driver_days))
    assert dict(collect_sorted_rows(scores_df, "driver_id", "risk")) == pytest.approx(
        dict.fromkeys(driver_ids, risk)
    )


def test_segments_meet_minimum_explained_variance(spark, medium_tables, tmp_path):
    result_df = driver_productivity_segments(spark, medium_tables, target=tmp_path)
    assert_matches_sql(
        result_df.drop("segment"),
        load_sql_definition("driver_work_profiles"),
        medium_tables,
    )
    _, days, workload, feeding, segment = np.array(collect_sorted_rows(result_df)).T
    features = np.column_stack([np.log(days), np.log(workload), feeding])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3}
    inertia = sum(
        ((scaled[segment == s] - scaled[segment == s].mean(axis=0)) ** 2).sum()
        for s in range(4)
    )
    assert inertia <= 0.55 * (scaled**2).sum()

    centroids = np.array(
        [
            centroid
            for _, centroid in collect_sorted_rows(
                OutputTable(spark, f"{tmp_path}/centres").read()
            )
        ]
    )
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segment
    ).all()


@pytest.mark.parametrize("drivers", [0, 3])
def test_drivers_with_identical_features_share_one_segment(spark, drivers):
    tracking_log = [make_scan("a", 4, user_id=n + 1) for n in range(drivers)]
    assert (
        collect_sorted_rows(
            driver_productivity_segments(
                spark, source(spark, tracking_log=tracking_log)
            ),
            "segment",
        )
        == [(0,)] * drivers
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, large_tables, tmp_path
):
    result_df = hub_volume_forecast(spark, large_tables, target=tmp_path)
    volumes_sql = load_sql_definition("hub_forecast_volumes")
    assert_matches_sql(
        result_df.drop("forecast"),
        f"SELECT * EXCLUDE (last_week) FROM ({volumes_sql})",
        large_tables,
    )
    metrics_df = OutputTable(spark, f"{tmp_path}/quality").read()
    baseline_error_sql = f"SELECT sum(pow(actual - last_week, 2)) AS last_week_squared_error FROM ({volumes_sql})"
    assert_matches_sql(
        metrics_df.select("last_week_squared_error"), baseline_error_sql, large_tables
    )

    actual, forecast = np.array([row[2:] for row in collect_sorted_rows(result_df)]).T
    model_error, baseline_error = metrics_df.first()
    assert (forecast >= 0).all()
    assert model_error == pytest.approx(((forecast - actual) ** 2).sum())
    assert model_error < baseline_error

    tables = dict(Warehouse(spark, large_tables))
    tables["tracking_log"] = tables["tracking_log"].where("grass_date <= '2024-10-24'")
    assert [
        row[3] for row in collect_sorted_rows(hub_volume_forecast(spark, tables))
    ] == pytest.approx(forecast)


def test_failure_model_learns_synthetic_signal_despite_nulls_and_duplicates(spark):
    tracking_log, orders = [], []
    for n in range(40):
        null_fields = (
            {"ctime": None, "user_id": None, "content_station_id": None}
            if n % 5 == 0
            else {}
        )
        tracking_log += [
            make_scan(f"p{n}", status, grass_date=day(n // 2), **null_fields)
            for status in (2, 5 if n % 2 else 4)
        ]
        orders += [
            order(
                f"p{n}",
                None if n % 3 else -1,
                cod_amount=Decimal(900) if n % 2 else None,
            )
        ]
    scores_df = delivery_failure_model(
        spark, source(spark, tracking_log=tracking_log * 2, delivery_orders=orders * 2)
    )
    assert scores_df.count() == 40
    assert (
        roc_auc(
            *np.array(
                collect_sorted_rows(scores_df.where("is_test = 1"), "failed", "risk")
            ).T
        )
        == 1
    )


def test_fraud_model_learns_synthetic_signal_for_accounts_without_other_activity(spark):
    snapshot_fields = {"grass_date": date(2022, 3, 31)}
    accounts = [
        snapshot_fields | {"user_id": n, "status": None if n % 2 else 1}
        for n in range(-10, 30)
    ]
    free_orders = [
        {"order_id": str(n), "user_id": n, "final_price": Decimal(0)}
        for n in range(-9, 30, 2)
    ]
    scores_df = fraud_account_model(
        spark, source(spark, user_snapshots=accounts * 2, digital_orders=free_orders)
    )
    assert scores_df.count() == 40
    assert (
        roc_auc(
            *np.array(
                collect_sorted_rows(scores_df.where("is_test = 1"), "is_fraud", "risk")
            ).T
        )
        == 1
    )


def test_forecast_captures_weekday_and_sale_effects(spark):
    def get_daily_volume(day_number):
        return (
            0 if day(day_number).weekday() == 6 else 6 if day_number in (12, 28) else 2
        )

    tracking_log = [
        make_scan(f"p{parcel}", 2, grass_date=day(n))
        for n in range(1, 25)
        for parcel in range(get_daily_volume(n))
    ]
    calendar = [(day(n), "PH", int(n in (10, 26))) for n in range(1, 32)]
    tables = source(
        spark,
        tracking_log=[
            *tracking_log,
            *tracking_log,
            make_scan(None, 2, content_station_id=2),
        ],
        calendar_days=calendar,
    )
    forecasts = [
        row[3] for row in collect_sorted_rows(hub_volume_forecast(spark, tables))
    ]
    assert forecasts == pytest.approx(
        [get_daily_volume(n) for n in range(25, 32)] + [0] * 7
    )
