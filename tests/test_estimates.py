"""Test that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from hubtally.plans.marketplace.reach import (
    active_users_sketch_rollup,
    shop_reach_approx,
)
from hubtally.plans.parcels.weights import parcel_weight_quantiles_approx
from hubtally.sources.warehouse import read_table
from tests.support import connect_duckdb, day, order, collect_sorted_rows, source


def test_sketch_rollup_is_within_tolerance_after_overlapping_loads(
    spark, large_tables, tmp_path
):
    initial_load_df = read_table(spark, large_tables, "active_users").filter(
        "grass_date < '2022-02-01'"
    )
    active_users_sketch_rollup(
        spark, {"active_users": initial_load_df}, target=tmp_path
    )
    estimates = collect_sorted_rows(
        active_users_sketch_rollup(
            spark, large_tables, since=date(2022, 1, 1), target=tmp_path
        )
    )
    exact = connect_duckdb(large_tables).sql("""
        SELECT grain, coalesce(period, min(grass_date)), count(DISTINCT grass_date), count(DISTINCT user_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
                   unnest([grass_date, date_trunc('week', grass_date), date_trunc('month', grass_date)])::DATE AS period
            FROM active_users WHERE user_id IS NOT NULL
        )
        GROUP BY grain, period ORDER BY ALL""")
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["large_tables", "rough_tables"])
def test_shop_reach_is_within_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(tables_dir).sql("""
        SELECT shop_id, count(*), count(DISTINCT buyer_id), count(DISTINCT order_id) FROM order_items
        WHERE is_bi_excluded = 0 AND grass_date IS NOT NULL AND shop_id IS NOT NULL
        GROUP BY ROLLUP (shop_id) ORDER BY ALL""")
    for estimate, expected in zip(
        collect_sorted_rows(shop_reach_approx(spark, tables_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_shop_reach_without_orders_is_zero(spark):
    assert collect_sorted_rows(shop_reach_approx(spark, source(spark))) == [
        (None, 0, 0, 0)
    ]


def test_weight_quantiles_are_within_rank_error_bounds(spark, large_tables):
    exact = connect_duckdb(large_tables).sql("""
        SELECT dest_station_id, list_sort(list(chargeable_weight)) FROM delivery_orders
        WHERE channel_id = 1 AND grass_region = 'PH' AND tz_type = 'local'
          AND dest_station_id IS NOT NULL AND chargeable_weight > 0
        GROUP BY ROLLUP (dest_station_id) ORDER BY dest_station_id""")
    estimates = collect_sorted_rows(parcel_weight_quantiles_approx(spark, large_tables))
    for (hub, row_count, *quantiles), (expected_hub, weights) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert (hub, row_count) == (expected_hub, len(weights))
        for probability, weight in zip((0.5, 0.9, 0.99), quantiles):
            assert weight in weights
            assert bisect_left(weights, weight) <= (probability + 0.005) * row_count + 1
            assert (
                bisect_right(weights, weight) >= (probability - 0.005) * row_count - 1
            )


def test_estimates_are_exact_for_small_groups_with_nulls_and_duplicates(spark):
    order_item = {
        "order_id": 1,
        "shop_id": 1,
        "is_bi_excluded": 0,
        "grass_date": day(1),
    }
    tables = source(
        spark,
        active_users=[
            (1, day(0), "app"),
            (1, day(0), None),
            (1, day(1), "app"),
            (0, day(1), ""),
            (None, day(2), ""),
        ],
        order_items=[
            order_item,
            order_item,
            order_item | {"shop_id": 2, "buyer_id": 5},
            order_item | {"shop_id": None, "buyer_id": 6},
        ],
        delivery_orders=[
            order("a", grams) for grams in (None, 0, -5, 0.1, 0.1, 99_999_999_999.9)
        ],
    )
    assert collect_sorted_rows(active_users_sketch_rollup(spark, tables)) == [
        ("all", day(0), 2, 2),
        ("day", day(0), 1, 1),
        ("day", day(1), 1, 2),
        ("month", date(2024, 9, 1), 1, 1),
        ("month", day(1), 1, 2),
        ("week", day(0), 2, 2),
    ]
    assert collect_sorted_rows(shop_reach_approx(spark, tables)) == [
        (1, 2, 0, 1),
        (2, 1, 1, 1),
        (None, 3, 1, 1),
    ]
    weights = [
        tuple(map(str, row))
        for row in collect_sorted_rows(parcel_weight_quantiles_approx(spark, tables))
    ]
    assert weights == [
        (hub, "3", "0.1", "99999999999.9", "99999999999.9") for hub in ("1", "None")
    ]
