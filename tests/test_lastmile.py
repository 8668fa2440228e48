"""Tests for the last-mile productivity business rules, using small synthetic scan datasets."""

from datetime import date, datetime

import pytest

from hubtally.periods import Period
from hubtally.plans.lastmile import upkeep
from hubtally.plans.lastmile.detail import lastmile_scan_detail
from hubtally.plans.lastmile.feeding import (
    FED_COUNT_COLUMNS,
    fed_counts_by_driver_day,
    first_feeding_records,
)
from hubtally.plans.lastmile.report import (
    DELIVERED_COUNT_COLUMNS,
    RESERVED_COUNT_COLUMNS,
    lastmile_driver_day_totals,
    lastmile_productivity_report,
)
from hubtally.plans.lastmile.returns import (
    return_and_pickup_productivity,
    return_to_seller_reconciliation,
)
from hubtally.plans.lastmile.scans import lastmile_driver_scans
from tests.support import (
    MIDNIGHT_EPOCH,
    day,
    make_driver,
    list_parquet_files,
    order,
    collect_sorted_rows,
    make_scan,
    source,
)

LATE_INGEST_TIME = datetime(2024, 10, 16)


def make_feeder_content(feeder_id):
    return f'{{"pre_driver_id": {feeder_id}}}'


def test_half_month_boundaries_and_period_validation():
    assert Period.half_month(date(2024, 2, 15)) == Period(
        date(2024, 2, 1), date(2024, 2, 15)
    )
    assert Period.half_month(date(2024, 2, 16)) == Period(
        date(2024, 2, 16), date(2024, 2, 29)
    )
    with pytest.raises(ValueError, match="before it starts"):
        Period(day(2), day(1))


def test_driver_id_resolves_from_any_operator_tag_in_period(spark):
    tracking_log = [
        make_scan("vouched for", 4, user_id=1, operator=""),
        make_scan("other market", 8, user_id=1, grass_region="ZZ", grass_date=day(15)),
        make_scan("tagged too late", 4, user_id=2, operator=None),
        make_scan("after the period", 4, user_id=2, grass_date=day(16)),
        make_scan("read from tag", 4, user_id=0, operator="[ 3 ]Bo"),
        make_scan("unreadable tag", 4, user_id=0, operator="sorter"),
        make_scan("no station", 4, content_station_id=None, order_path="[1]"),
    ]
    scans_df = lastmile_driver_scans(spark, source(spark, tracking_log=tracking_log))
    driver_by_shipment = dict(collect_sorted_rows(scans_df, "shipment_id", "driver_id"))
    assert driver_by_shipment == {
        "vouched for": 1,
        "read from tag": 3,
        "unreadable tag": None,
    }


def test_latest_transfer_determines_agency_even_if_null(spark):
    tables = source(
        spark,
        tracking_log=[make_scan("a", 4, grass_date=day(n)) for n in (1, 2, 3)]
        + [make_scan("a", 4, user_id=8)],
        delivery_orders=[order("a")],
        driver_list=[
            make_driver(agency=" Listed "),
            make_driver(agency="Also listed"),
            make_driver(8),
        ],
        agency_transfers=[
            *[(7, day(2), agency) for agency in (" Zed", "Able", None)],
            (7, day(3), None),
            (7, None, "Undated"),
            (8, day(-9), "Zed"),
            (8, day(-2), "Able"),
        ],
    )
    assert collect_sorted_rows(
        lastmile_scan_detail(spark, tables), "driver_id", "status_date", "agency"
    ) == [
        (7, day(1), "Also listed"),
        (7, day(1), "Listed"),
        (7, day(2), "Zed"),
        (7, day(3), None),
        (8, day(1), "Able"),
    ]


def test_first_feeding_record_preserves_nulls(spark):
    tracking_log = [
        make_scan("a", 137, ctime=MIDNIGHT_EPOCH, content="{}"),
        make_scan("a", 137, ctime=MIDNIGHT_EPOCH, content=make_feeder_content(1)),
        make_scan("a", 137, ctime=None, content=make_feeder_content(2)),
        make_scan("b", 137, ctime=None, content=make_feeder_content(3)),
    ]
    records_df = first_feeding_records(spark, source(spark, tracking_log=tracking_log))
    assert collect_sorted_rows(records_df) == [
        (day(1), "a", 137, datetime(2024, 10, 1), None),
        (day(1), "b", 137, None, None),
    ]


def test_bulky_classification_uses_weight_for_deliveries_and_stored_flag_for_feeding(
    spark,
):
    tables = source(
        spark,
        tracking_log=[
            *[
                make_scan(shipment_id, status)
                for shipment_id in ("heavy", "disputed", "unweighed")
                for status in (2, 149, 4)
            ],
            make_scan("heavy", 137, user_id=8, content=make_feeder_content(7)),
            make_scan("heavy", 50, user_id=8, content=make_feeder_content(8)),
            *[
                make_scan("heavy", 4, user_id=excluded_id)
                for excluded_id in (9, 10, 11)
            ],
        ],
        delivery_orders=[
            order("heavy", 4000),
            order("disputed", 3999),
            order("disputed", 9000),
            order("unweighed", None),
        ],
        driver_list=[
            make_driver(7, "Ana  Cruz"),
            make_driver(7, "Ana Cruz", fms_vehicle_type="2WL"),
            make_driver(8, None),
            make_driver(9, agency="In-House Fleet"),
            make_driver(10, agency=None),
            make_driver(11, fms_vehicle_type=None),
        ],
    )
    report_df = lastmile_productivity_report(spark, tables)
    assert collect_sorted_rows(
        report_df, "driver_name", *DELIVERED_COUNT_COLUMNS, *FED_COUNT_COLUMNS
    ) == [
        ("Ana Cruz", 2, 1, 2, 1, 0, 0, 0, 1),
        (None, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_backfill_resumes_from_incomplete_periods(spark, tmp_path, monkeypatch):
    tracking_log = [make_scan("a", 4), make_scan("a", 4, grass_date=day(20))]
    tables = source(
        spark,
        tracking_log=tracking_log,
        delivery_orders=[order("a")],
        driver_list=[make_driver()],
    )
    original_productivity = upkeep.productivity
    attempts = []

    def fail_on_second_call(tables, period, **options):
        attempts.append(period.first_day)
        if len(attempts) == 2:
            raise RuntimeError("stopped")
        return original_productivity(tables, period, **options)

    monkeypatch.setattr(upkeep, "productivity", fail_on_second_call)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.lastmile_half_month_backfill(spark, tables, target=tmp_path)
    result_df = upkeep.lastmile_half_month_backfill(spark, tables, target=tmp_path)
    assert attempts == [day(1), day(16), day(16)]
    assert collect_sorted_rows(result_df, "period_start", "status_date") == [
        (day(1), day(1)),
        (day(16), day(20)),
    ]

    rebuilt_df = upkeep.lastmile_half_month_backfill(
        spark, source(spark), rebuild_day=day(3), target=tmp_path
    )
    assert collect_sorted_rows(rebuilt_df, "period_start") == [(day(16),)]


def test_late_arriving_scans_restate_all_affected_days(spark, tmp_path):
    tracking_log = [
        make_scan("a", 4, grass_date=day(1)),
        make_scan("a", 4, grass_date=day(2)),
        make_scan("b", 4, grass_date=day(2), ingest_time=LATE_INGEST_TIME),
        make_scan("a", 4, grass_date=day(3)),
        make_scan("a", 4, grass_date=day(3), user_id=8, operator=""),
        make_scan("a", 8, grass_date=day(4), user_id=8, ingest_time=LATE_INGEST_TIME),
    ]
    orders = [order("a"), order("b")]
    tables = source(
        spark,
        tracking_log=tracking_log,
        delivery_orders=orders,
        driver_list=[make_driver(), make_driver(8)],
    )
    files_per_run = []
    for _ in range(2):
        result_df = upkeep.lastmile_late_scan_refresh(
            spark, tables, target=tmp_path / "table"
        )
        files_per_run.append(
            list_parquet_files(tmp_path / "table" / f"status_date={day(1)}")
        )
        assert collect_sorted_rows(
            result_df,
            "status_date",
            "driver_id",
            "delivered_success_non_bulky",
            "is_restated",
        ) == [
            (day(1), 7, 1, 0),
            (day(2), 7, 2, 1),
            (day(3), 7, 1, 0),
            (day(3), 8, 1, 1),
        ]
    assert files_per_run[0] == files_per_run[1] != set()
    at_close_df = spark.read.parquet(f"{tmp_path}/table_at_close")
    assert collect_sorted_rows(
        at_close_df, "status_date", "delivered_success_non_bulky"
    ) == [(day(n), 1) for n in (1, 2, 3)]


def test_fed_counts_cover_each_name_of_drivers_active_in_period(spark):
    tables = source(
        spark,
        tracking_log=[
            make_scan("a", 4, grass_date=day(15)),
            make_scan("a", 4, user_id=8, grass_date=day(16)),
            make_scan("unordered", 4, user_id=9),
            make_scan("a", 4, user_id=10),
            *[
                make_scan(
                    f"by {feeder_id}",
                    137,
                    user_id=99,
                    content=make_feeder_content(feeder_id),
                )
                for feeder_id in (7, 7, 8, 9, 10)
            ],
            make_scan(
                "unflagged",
                50,
                user_id=99,
                content=make_feeder_content(7),
                grass_date=day(2),
            ),
        ],
        delivery_orders=[
            *map(order, ("a", "by 7", "by 8", "by 9", "by 10")),
            order("by 7", bulky_type=1, dest_station_id=2),
            order("by 7", dest_station_id=3),
            order("unflagged", bulky_type=None),
        ],
        driver_list=[
            make_driver(),
            make_driver(7, None, fms_vehicle_type="6WH"),
            make_driver(8),
            make_driver(9),
        ]
        + [make_driver(10, fms_vehicle_type="6WH")],
    )
    assert collect_sorted_rows(fed_counts_by_driver_day(spark, tables)) == [
        *[(day(1), 7, name, 0, 0, 1, 1) for name in ("Ana", None)],
        *[(day(2), 7, name, 0, 0, 0, 0) for name in ("Ana", None)],
    ]


def test_driver_day_totals_deduplicate_parcels_and_use_report_feeding_attribution(
    spark,
):
    tables = source(
        spark,
        tracking_log=[
            *[
                make_scan("reweighed", 4, content_station_id=station_id)
                for station_id in (1, 2)
            ],
            make_scan("reweighed", 137, user_id=8, content=make_feeder_content(7)),
            make_scan("reweighed", 50, user_id=8, content=make_feeder_content(8)),
        ],
        delivery_orders=[
            order("reweighed", 9000),
            order("reweighed", 500, bulky_type=1, mtime=MIDNIGHT_EPOCH + 1),
        ],
        driver_list=[make_driver(), make_driver(agency="Zed"), make_driver(8, None)],
    )
    assert collect_sorted_rows(lastmile_driver_day_totals(spark, tables)) == [
        (day(1), 7, "Zed", 0, 0, 0, 1, 0, 0, 1, 0),
        (day(1), 8, "Swift", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_returns_and_pickups_populate_reserved_count_columns(spark):
    delivery_scans = [
        make_scan("retried", 5),
        make_scan("retried", 4),
        make_scan("returned", 10, user_id=8),
    ]
    return_scans = [
        *[
            make_scan("returned", status, user_id=8, operator="")
            for status in (201, 203, 201, 202, 202)
        ],
        *[make_scan("heavy", status) for status in (211, 212, 221, 223)],
        make_scan("retried", 232),
        make_scan("retried", 231, tz_type="regional"),
        make_scan("retried", 231, grass_date=day(16)),
        make_scan("retried", 231, user_id=9, operator=None),
    ]
    tables = source(
        spark,
        tracking_log=delivery_scans,
        return_pickup_log=return_scans,
        delivery_orders=[order("retried"), order("returned"), order("heavy", 4000)],
        driver_list=[make_driver(), make_driver(8), make_driver(9)],
    )
    result_df = return_and_pickup_productivity(spark, tables)
    count_columns = DELIVERED_COUNT_COLUMNS + RESERVED_COUNT_COLUMNS
    assert {
        row.driver_id: {name: row[name] for name in count_columns if row[name]}
        for row in result_df.collect()
    } == {
        7: {
            "delivered_success_non_bulky": 1,
            "pick_up_from_seller_assigned_bulky": 1,
            "pick_up_from_seller_success_bulky": 1,
            "pick_up_from_buyer_assigned_bulky": 1,
            "ros_success_non_bulky": 1,
        },
        8: {"rts_assigned_non_bulky": 1, "rts_success_non_bulky": 1},
    }
    assert result_df.dtypes == lastmile_productivity_report(spark, tables).dtypes


def test_populating_reserved_counts_preserves_other_metrics(spark, medium_tables):
    populated_df = return_and_pickup_productivity(spark, medium_tables)
    report_df = lastmile_productivity_report(spark, medium_tables).drop(
        *RESERVED_COUNT_COLUMNS
    )
    assert report_df.exceptAll(populated_df.drop(*RESERVED_COUNT_COLUMNS)).isEmpty()
    assert set(
        collect_sorted_rows(
            populated_df.drop(*RESERVED_COUNT_COLUMNS).exceptAll(report_df),
            *DELIVERED_COUNT_COLUMNS,
        )
    ) == {(0, 0, 0, 0)}
    assert all(
        populated_df.groupBy()
        .sum(*[name for name in RESERVED_COUNT_COLUMNS if "non_bulky" in name])
        .first()
    )


def test_return_reconciliation_assigns_first_matching_state(spark):
    sent_back_scans = [
        make_scan(shipment_id, 10, grass_date=day(2))
        for shipment_id in ("done", "waiting", "failed", "out", None)
    ]
    failure_scan = make_scan("failed", 203, user_id=0)
    return_scans = [
        make_scan("stray", 202),
        *[make_scan("done", status) for status in (202, 203)],
        *[failure_scan, failure_scan, make_scan("failed", 201, ctime=None)],
        *[make_scan("out", 203), make_scan("out", 201, user_id=None)],
        make_scan("waiting", 201, grass_date=day(5)),
        make_scan("picked up", 212),
    ]
    tables = source(spark, tracking_log=sent_back_scans, return_pickup_log=return_scans)
    assert collect_sorted_rows(
        return_to_seller_reconciliation(spark, tables, as_of=day(5))
    ) == [
        ("done", "returned", day(2), day(1), 1, 7, -1),
        ("failed", "failed", day(2), None, 1, 0, 3),
        ("out", "with_driver", day(2), None, 1, None, 3),
        ("stray", "not_sent_back", None, day(1), 0, 7, None),
        ("waiting", "unassigned", day(2), None, 0, None, 3),
    ]
