"""Edge cases for the roster, marketplace and parcel jobs, using synthetic data."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import create_map, lit

from hubtally.plans.lastmile.performance import (
    driver_work_sessions,
    top_drivers_per_station,
)
from hubtally.plans.marketplace.buyers import buyer_growth_accounting
from hubtally.plans.marketplace.dashboard import (
    dashboard_restatement,
    marketplace_daily_dashboard,
)
from hubtally.plans.marketplace.orders import all_orders_union
from hubtally.plans.marketplace.visitors import rolling_active_users
from hubtally.plans.parcels.hubs import station_scan_gaps
from hubtally.plans.quality.lastmile import feeding_payload_audit
from hubtally.plans.quality.sources import source_key_audit
from hubtally.plans.roster.attendance import (
    driver_day_deduplicate,
    driver_day_duplicate_flags,
)
from hubtally.plans.roster.changes import driver_change_tags
from hubtally.plans.roster.drivers import driver_identity_clusters
from tests.support import (
    MIDNIGHT_EPOCH,
    day,
    make_driver,
    collect_sorted_rows,
    make_scan,
    source,
)

YESTERDAY = date(2022, 3, 31)


def make_account(user_id, status=1, reload=YESTERDAY):
    return {"user_id": user_id, "grass_date": reload, "status": status}


def make_digital_order(user_id, create_time, price=1):
    return (
        f"{user_id}{create_time}",
        user_id,
        create_time,
        Decimal(price),
        "P1",
        day(1),
    )


def test_extra_roster_columns_are_preserved(spark, tmp_path):
    rows = [
        {"driver_id": 1, "driver_name": "Ana", "agency": name}
        for name in ("Swift", "Able")
    ]
    extra_columns = {"shift note": lit("early"), "tags": create_map(lit("a"), lit(1))}
    roster_df = source(spark, driver_days=rows)["driver_days"].withColumns(
        extra_columns
    )
    roster_df.write.parquet(f"{tmp_path}/driver_days.parquet")
    tagged_df = driver_change_tags(spark, str(tmp_path))
    flagged_df = driver_day_duplicate_flags(spark, str(tmp_path))
    assert tagged_df.columns[:12] == flagged_df.columns[:12] == roster_df.columns
    assert collect_sorted_rows(
        tagged_df, "agency", "prev_agency", "is_agency_transfer"
    ) == [("Able", None, 0), ("Swift", "Able", 1)]


def test_identity_matching_is_transitive_and_never_matches_names_to_licenses(spark):
    drivers = [
        make_driver(5, "Ana Cruz", license_number="N/A"),
        make_driver(3, " ANA\u00a0cruz", license_number="X1"),
        make_driver(4, "A. Cruz", license_number="x1"),
        make_driver(1, "X1", license_number="n/a"),
        make_driver(None, "X1", license_number="X1"),
    ]
    clusters_df = driver_identity_clusters(spark, source(spark, driver_list=drivers))
    assert collect_sorted_rows(clusters_df) == [
        (1, 1, 1),
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
    ]


def test_new_buyer_requires_exact_timestamp_match_and_digital_counts_as_one_shop(spark):
    base_fact = {"grass_date": day(1), "shopid": 5, "is_shopid_excluded": 0}
    base_item = {
        "create_timestamp": MIDNIGHT_EPOCH,
        "is_bi_excluded": 0,
        "grass_date": day(1),
    }
    tables = source(
        spark,
        user_snapshots=[
            make_account(1),
            make_account(2),
            make_account(3),
            make_account(4, status=2),
        ],
        order_items=[base_item | {"buyer_id": 1}, base_item | {"buyer_id": 2}],
        marketplace_facts=[
            base_fact | {"userid": 1, "create_time": datetime(2024, 10, 1)},
            base_fact
            | {"userid": 2, "create_time": datetime(2024, 10, 1, microsecond=1)},
        ],
        digital_orders=[
            make_digital_order(3, MIDNIGHT_EPOCH, price=0),
            make_digital_order(4, MIDNIGHT_EPOCH),
        ],
    )
    assert collect_sorted_rows(marketplace_daily_dashboard(spark, tables)) == [
        (day(1), 1, 3, 2, None, None)
    ]


def test_dashboard_restatement_is_idempotent(spark, tmp_path):
    snapshots = [make_account(1, reload=date(2022, 3, 30)), make_account(1, status=2)]
    tables = source(
        spark,
        user_snapshots=snapshots,
        digital_orders=[make_digital_order(1, MIDNIGHT_EPOCH, price=0)],
    )
    for _ in range(2):
        restated_df = dashboard_restatement(spark, tables, target=tmp_path)
        assert collect_sorted_rows(restated_df, "metric", "old_value", "new_value") == [
            ("daily_buyer", 1, None),
            ("daily_new_buyer", 0, None),
            ("daily_seller", 1, None),
        ]


def test_rolling_windows_include_inactive_days(spark):
    tables = source(
        spark,
        user_snapshots=[make_account(1)],
        active_users=[(1, day(1), "app"), (1, day(33), "app")],
    )
    daily_metrics = [
        row[1:] for row in collect_sorted_rows(rolling_active_users(spark, tables))
    ]
    assert daily_metrics == [
        (1, 1, 1, 1),
        *[(0, 1, 1, 0)] * 6,
        *[(0, 0, 1, 0)] * 23,
        *[(0, 0, 0, None)] * 2,
        (1, 1, 1, 1),
    ]


def test_growth_accounting_includes_empty_months(spark):
    tables = source(
        spark,
        digital_orders=[
            make_digital_order(1, MIDNIGHT_EPOCH - 1),
            make_digital_order(1, MIDNIGHT_EPOCH + 70 * 86_400),
        ],
    )
    assert collect_sorted_rows(buyer_growth_accounting(spark, tables)) == [
        (date(2024, 9, 1), 1, 1, 0, 0, 0),
        (date(2024, 10, 1), 0, 0, 0, 0, 1),
        (date(2024, 11, 1), 0, 0, 0, 0, 0),
        (date(2024, 12, 1), 1, 0, 0, 1, 0),
    ]


def test_gap_of_exactly_four_hours_does_not_end_session(spark):
    scans = [
        make_scan("a", 4, ctime=ctime) for ctime in (-1, 14_399, 28_799, 43_200, 43_200)
    ]
    sessions_df = driver_work_sessions(spark, source(spark, tracking_log=scans + scans))
    assert collect_sorted_rows(sessions_df) == [
        (7, -1, 28_799, 3, 1),
        (7, 43_200, 43_200, 2, 1),
    ]


def test_tied_drivers_have_same_rank(spark):
    deliveries_by_driver = {1: 3, 2: 2, 3: 2, 4: 2, 5: 1}
    scans = [
        make_scan(f"p{n}", 4, user_id=driver_id)
        for driver_id, count in deliveries_by_driver.items()
        for n in range(count)
    ]
    top_drivers_df = top_drivers_per_station(spark, source(spark, tracking_log=scans))
    assert collect_sorted_rows(top_drivers_df, "driver_id", "place", "share") == [
        (1, 1, 0.3),
        (2, 2, 0.2),
        (3, 2, 0.2),
        (4, 2, 0.2),
    ]


def test_scan_gap_must_exceed_both_thresholds(spark):
    scan_times = {
        1: [*range(30), 629, 1230],
        2: [*range(0, 1000, 100), 1800],
        3: [*range(0, 1000, 100), 1801],
        4: [5],
    }
    scans = [
        make_scan("a", 8, content_station_id=station, ctime=ctime)
        for station in scan_times
        for ctime in scan_times[station]
    ]
    gaps_df = station_scan_gaps(spark, source(spark, tracking_log=scans))
    assert collect_sorted_rows(gaps_df) == [(1, 629, 1230, 601), (3, 900, 1801, 901)]


def test_key_audit_distinguishes_same_value_in_different_columns(spark):
    tables = source(
        spark,
        station_lookup=[
            (1, "North", None, None),
            (1, None, "North", None),
            (None, "", "", ""),
        ],
    )
    counts_by_table = {
        name: counts
        for name, *counts in collect_sorted_rows(source_key_audit(spark, tables))
    }
    assert counts_by_table["station_lookup"] == [3, 1, 1, 1, 1, 2]
    assert counts_by_table["tracking_log"] == [0] * 6


def test_roster_rows_with_null_keys_are_quarantined(spark, tmp_path):
    valid_key = {"driver_id": 1, "status_date": day(1)}
    rows = [
        valid_key | {"agency": "A"},
        valid_key | {"agency": "a", "parcel_hub": "North"},
        {"driver_id": 2},
        {"driver_id": 2},
    ]
    deduplicated_df = driver_day_deduplicate(
        spark, source(spark, driver_days=rows), target=tmp_path
    )
    assert collect_sorted_rows(
        deduplicated_df, "agency", "source_rows", "conflicts"
    ) == [("a", 2, "agency")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "driver_id"
    ) == [(2,), (2,)]


def test_orders_with_unparseable_ids_are_retained_and_reported(spark, tmp_path):
    prices = {"007 ": 1, "DP-8": -1, "DP-9": 0}
    orders = [
        {"order_id": order_id, "final_price": Decimal(price)}
        for order_id, price in prices.items()
    ]
    all_orders_df = all_orders_union(
        spark, source(spark, digital_orders=orders), target=tmp_path
    )
    assert collect_sorted_rows(all_orders_df, "orderid") == [(7,), (None,)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "order_id") == [
        ("DP-8",)
    ]


def test_invalid_feeding_payloads_are_quarantined_once_with_payload_state(
    spark, tmp_path
):
    expected_states = {
        "": "empty",
        "[7]": "malformed",
        '{"last": {"pre_driver_id": 7}}': "no_value",
        '{"pre_driver_id": 7.0}': "not_integer",
        '{"pre_driver_id": "8"}': "unknown_driver",
    }
    scans = [
        make_scan("a", 50, content=content)
        for content in [*expected_states, '{"pre_driver_id": 7}']
    ]
    audit_df = feeding_payload_audit(
        spark,
        source(spark, tracking_log=scans + scans, driver_list=[make_driver()]),
        target=tmp_path,
    )
    assert dict(
        collect_sorted_rows(audit_df, "payload_state", "scans")
    ) == dict.fromkeys([*expected_states.values(), "ok"], 1)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "content", "payload_state"
    ) == sorted(expected_states.items())
