"""Tests for audit rules on nulls, ties and boundaries, using synthetic rows and hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

from tests.support import MIDNIGHT_EPOCH, day, make_driver, order, make_scan


def test_delivery_scan_is_excluded_by_first_matching_rule(job):
    scans = [
        make_scan("unordered", 4, grass_region=None, user_id=None),
        make_scan("unordered", 4, user_id=1, operator="", content_station_id=None),
        make_scan("unordered", 4, content_station_id=None),
        make_scan(None, 4, user_id=2),
        *[make_scan("a", 4, user_id=user_id) for user_id in (2, 3, 4, 7)],
    ]
    drivers = [
        make_driver(3, fms_vehicle_type="6WH"),
        make_driver(4, agency=None),
        make_driver(),
        make_driver(agency="In-House Fleet"),
    ]
    reasons = job(
        "lastmile_exclusion_reasons",
        tracking_log=scans * 2,
        delivery_orders=[order("a")] * 2,
        driver_list=drivers,
    )
    outcomes = "other_market unknown_user no_station no_order no_driver excluded_vehicle excluded_agency reported"
    assert reasons == [(day(1), outcome, 1) for outcome in sorted(outcomes.split())]


def test_feeder_parcel_is_credited_or_has_one_exclusion_reason(job):
    feeders = {
        "no_feeder": "null",
        "no_order": 9,
        "no_size": 9,
        "feeder_not_reported": 9,
        "unnamed_feeder": 8,
        "credited": 7,
    }
    scans = [
        make_scan(outcome, 137, content=f'{{"pre_driver_id": {feeder}}}')
        for outcome, feeder in feeders.items()
    ]
    assert job(
        "feeding_credit_reasons",
        tracking_log=[
            *scans * 2,
            make_scan("credited", 4, user_id=8),
            make_scan("credited", 4, user_id=9, grass_date=day(2)),
        ],
        delivery_orders=[
            order("no_size", bulky_type=None),
            *map(order, list(feeders)[3:]),
        ],
        driver_list=[make_driver(), make_driver(8, None), make_driver(9)],
    ) == [(day(1), outcome, 1) for outcome in sorted(feeders)]


def test_conflicting_rows_double_count_parcels_but_duplicates_do_not(job):
    assert job(
        "lastmile_double_counted_parcels",
        tracking_log=[
            make_scan("a", 4),
            make_scan("a", 4, grass_date=day(2)),
            make_scan("b", 4),
            make_scan("b", 4),
            make_scan("b", 2),
        ],
        delivery_orders=[order("a"), order("a", None), order("b"), order("b", 600)],
        driver_list=[make_driver()] * 2,
    ) == [("a", 4, 2, 1, 1, 1, 1, 1, 2)]


def test_reconciliation_detects_mismatches_at_microsecond_precision(job):
    order_time = datetime(2024, 10, 1)
    timestamps = {
        1: MIDNIGHT_EPOCH,
        2: MIDNIGHT_EPOCH,
        4: MIDNIGHT_EPOCH,
        5: MIDNIGHT_EPOCH,
        6: None,
    }
    items = [
        {
            "order_id": order_id,
            "item_id": 1,
            "item_amount": Decimal(5),
            "create_timestamp": timestamp,
        }
        for order_id, timestamp in timestamps.items()
    ]
    fact_values = [
        (1, 7, order_time),
        (1, -2, None),
        (3, 5, order_time),
        (4, 6, order_time.replace(microsecond=1)),
        (5, None, order_time),
    ]
    facts = [
        {
            "order_id": order_id,
            "gross_amount": amount and Decimal(amount),
            "create_time": create_time,
        }
        for order_id, amount, create_time in [*fact_values, (6, 5, None)]
    ]
    assert job(
        "order_fact_reconciliation",
        order_items=items * 2,
        marketplace_facts=[*facts * 2, {}],
    ) == [
        (2, "no_fact", 5, None),
        (3, "no_order", None, 5),
        (4, "time_differs", 5, 6),
        (5, "amount_differs", 5, None),
        (6, "time_differs", 5, 5),
    ]


def test_reference_audit_lists_all_foreign_keys_and_excludes_nulls_from_orphans(job):
    scans = [
        make_scan(shipment_id, 8, user_id=0, content_station_id=None)
        for shipment_id in ("a", "A", "A", None)
    ]
    assert job(
        "source_reference_audit",
        tracking_log=scans,
        delivery_orders=[order("a")] * 2,
        station_lookup=[{}],
    ) == [
        ("active_user", 0, 0, 0, 0),
        ("order_station", 2, 0, 2, 1),
        ("purchase_user", 0, 0, 0, 0),
        ("scan_driver", 4, 0, 4, 1),
        ("scan_order", 4, 1, 2, 1),
        ("scan_station", 4, 4, 0, 0),
        ("transfer_driver", 0, 0, 0, 0),
    ]


def test_coverage_includes_empty_days_in_months_with_scans(job):
    late_ingest_time = datetime(2024, 10, 2)
    scans = [
        make_scan("a", 8),
        *[make_scan(None, 8, ingest_time=late_ingest_time)] * 2,
        make_scan("a", 8, grass_date=day(3)),
    ]
    calendar = [(day(n), region, 0) for n in (0, 1, 2) for region in ("PH", "ZZ")]
    coverage = job("calendar_log_coverage", tracking_log=scans, calendar_days=calendar)
    assert coverage == [
        (day(1), 3, 2, 1, 1, late_ingest_time),
        (day(2), 0, 0, 0, 0, None),
    ]


def test_heavy_keys_include_one_percent_boundary_and_exclude_nulls(job):
    shipment_ids = ["heavy"] * 3 + list(map(str, range(297)))
    scans = [make_scan(shipment_id, 8, user_id=None) for shipment_id in shipment_ids]
    assert job("tracking_heavy_keys", tracking_log=scans) == [
        ("content_station_id", "1", 300),
        ("shipment_id", "heavy", 3),
    ]
