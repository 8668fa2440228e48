"""Test null handling, tie-breaking and boundary conditions in the fleet and parcel jobs.

Expected results are calculated by hand from synthetic rows. Day 0 is a Monday.
"""

import json

from hubtally.functions.clock import SECONDS_PER_DAY
from tests.support import MIDNIGHT_EPOCH, day, make_driver, order, make_scan


def make_handover(parcel_id, feeder_id, rider_id, status=137, **overrides):
    return make_scan(
        parcel_id,
        status,
        content=json.dumps({"pre_driver_id": feeder_id, "driver_id": rider_id}),
        **overrides,
    )


def make_journey(parcel_id, *events):
    """Build a parcel's scans from (status, seconds after midnight, station ID) tuples."""
    return [
        make_scan(
            parcel_id,
            status,
            ctime=MIDNIGHT_EPOCH + seconds,
            content_station_id=station_id,
        )
        for status, seconds, station_id in events
    ]


def test_handovers_are_directed_and_require_distinct_positive_driver_ids(job):
    scans = [
        make_handover("a", 1, 2),
        make_handover("a", "1", 2, grass_date=day(3)),
        make_handover("b", 2, 1),
    ]
    scans += [
        make_handover("c", 1, 1),
        make_handover("c", 0, 2),
        make_handover("c", 2**31, 2),
        make_handover("c", 1, 2, 50),
        make_handover(None, 1, 3),
    ]
    assert job("feeder_rider_handovers", tracking_log=scans) == [
        (1, 2, 1, 2, day(1), day(3)),
        (2, 1, 1, 1, day(1), day(1)),
    ]


def test_crews_are_connected_components_and_count_distinct_delivered_parcels(job):
    scans = [make_handover(None, *pair) for pair in ((3, 2), (2, 3), (2, 1), (8, 9))]
    scans += [
        make_scan("a", 4, user_id=1),
        make_scan("a", 150, user_id=3),
        make_scan(None, 4, user_id=2),
        make_scan("b", 4, user_id=5),
    ]
    assert job("feeding_crew_productivity", tracking_log=scans) == [
        (1, 3, 2, 1),
        (8, 2, 1, 0),
    ]


def test_investigation_flags_duplicates_and_agency_transfers_in_report_rows(job):
    assert job(
        "productivity_change_investigation",
        *(
            "status_date",
            "station_id",
            "is_duplicate",
            "is_agency_transfer",
            "is_agency_transfer_all",
        ),
        tracking_log=[
            make_scan("a", 4),
            *[
                make_scan("a", 4, grass_date=day(2), content_station_id=station_id)
                for station_id in (1, 2)
            ],
        ],
        delivery_orders=[order("a")],
        driver_list=[make_driver()],
        agency_transfers=[(7, day(2), "Zed")],
    ) == [(day(1), 1, 0, 0, 1), (day(2), 1, 1, 1, 1), (day(2), 2, 1, 0, 1)]


def test_flows_count_each_distinct_order_destination(job):
    assert job(
        "station_hub_flows",
        tracking_log=[
            make_scan("a", 4),
            make_scan("a", 150),
            make_scan("b", 4),
            make_scan("a", 4, content_station_id=None),
        ],
        delivery_orders=[
            *[order("a", dest_station_id=hub_id) for hub_id in (1, 1, 2, None)],
            order("b", channel_id=2),
        ],
        station_lookup=[
            {"station_id": 1, "hub": name} for name in ("North", "East", None)
        ],
    ) == [
        (1, 1, "East", "East", 0, 1),
        (1, 2, "East", None, 1, 1),
        (1, None, "East", None, None, 1),
    ]


def test_scorecard_attributes_scans_to_agency_as_of_scan_date(job):
    scans = [
        make_scan("a", 2),
        make_scan("b", 149),
        make_scan("a", 4, grass_date=day(2)),
        make_scan("b", 4, grass_date=day(6)),
    ]
    scans += [make_scan(None, 2, grass_date=day(7)), make_scan("a", 4, user_id=8)]
    transfers = [(7, day(6), " Zed"), (7, day(7), None)]
    assert job(
        "agency_weekly_scorecard",
        tracking_log=scans,
        driver_list=[make_driver()] * 2,
        agency_transfers=transfers,
    ) == [
        (day(0), "Swift", 1, 2, 2, 1, 0.5),
        (day(0), "Zed", 1, 1, 0, 1, None),
        (day(7), None, 1, 1, 0, 0, None),
    ]


def test_rollup_computes_distinct_counts_at_each_level(job):
    scans = [make_scan("a", 4), make_scan("a", 4, content_station_id=2, user_id=0)]
    stations = [(1, "One", "North", "Luzon"), (1, "One", "South", "Luzon")]
    assert [
        row[1:]
        for row in job(
            "region_delivery_rollup", tracking_log=scans, station_lookup=stations
        )
    ] == [
        ("region", "Luzon", None, None, 1, 1),
        ("region", None, None, None, 1, 0),
        ("station", "Luzon", "North", 1, 1, 1),
        ("station", "Luzon", "South", 1, 1, 1),
        ("station", None, None, 2, 1, 0),
        ("subregion", "Luzon", "North", None, 1, 1),
        ("subregion", "Luzon", "South", None, 1, 1),
        ("subregion", None, None, None, 1, 0),
        ("total", None, None, None, 1, 1),
    ]


def test_null_station_falls_back_to_last_path_element_only(job):
    paths = ("[1,2, -3 ]", "[1,]", "[1,2.5]", "[2147483648]", None)
    scans = [
        make_scan("a", 8, order_path="[9]"),
        *[
            make_scan("a", 8, content_station_id=None, order_path=path)
            for path in paths
        ],
    ]
    rows = job("scan_station_from_path", tracking_log=scans * 2)
    assert [row[1:] for row in rows] == [
        (1, "column"),
        (-3, "path"),
        *[(None, "none")] * 4,
    ]


def test_operator_directory_takes_name_from_highest_log_id(job):
    first_scan = make_scan("a", 8, grass_date=day(3))
    scans = [
        first_scan,
        first_scan,
        make_scan("a", 8, user_id=0, operator="[7] A]na"),
        make_scan("a", 8, operator=""),
    ]
    scans += [
        make_scan("a", 8, user_id=8, operator="sorter"),
        make_scan("a", 8, user_id=0, operator="9"),
        make_scan("a", 8, user_id=None),
    ]
    assert job("operator_directory", tracking_log=scans) == [
        (7, " A]na", 2, 1, day(1), day(3)),
        (8, "sorter", 1, 0, day(1), day(1)),
    ]


def test_lead_time_percentiles_are_discrete_and_three_days_is_on_time(job):
    lead_times = {
        "a": 0,
        "b": 10,
        "c": 3 * SECONDS_PER_DAY,
        "d": 3 * SECONDS_PER_DAY + 1,
        "negative": -1,
    }
    scans = [
        make_scan(parcel_id, 4, ctime=MIDNIGHT_EPOCH + lead_time)
        for parcel_id, lead_time in lead_times.items()
    ]
    scans += [
        make_scan("a", 4, content_station_id=2),
        make_scan("negative", 4, ctime=MIDNIGHT_EPOCH + 5),
        make_scan("unordered", 4),
    ]
    orders = [*map(order, lead_times), order("b", ctime=MIDNIGHT_EPOCH + 5)]
    assert job(
        "hub_lead_time_percentiles", tracking_log=scans, delivery_orders=orders
    ) == [(1, 4, 10, 3 * SECONDS_PER_DAY + 1, 0.75)]


def test_backlog_fills_date_gaps_and_never_closes_parcels_before_arrival(job):
    events = [
        ("a", 1, 1, 1),
        ("a", 1, 1, 2),
        ("a", 10, 3, 9),
        ("b", 4, 1, 1),
        ("b", 1, 3, 1),
        ("c", 1, 3, 1),
        (None, 8, 4, 1),
    ]
    scans = [
        make_scan(
            parcel_id, status, grass_date=day(day_offset), content_station_id=station_id
        )
        for parcel_id, status, day_offset, station_id in events
    ]
    assert job("hub_daily_backlog", tracking_log=scans) == [
        (1, day(1), 1, 0, 1),
        (1, day(2), 0, 0, 1),
        (1, day(3), 2, 2, 1),
        (1, day(4), 0, 0, 1),
    ]


def test_failure_with_null_parcel_id_counts_as_attempt(job):
    away_scans = [
        make_scan(parcel_id, 5, content='{"reason": " away "}')
        for parcel_id in ("a", "a", None)
    ]
    missing_reason_scans = [
        make_scan("b", 5, content=content, grass_date=day(7))
        for content in ('{"reason": ""}', '{"reason": "x', None)
    ]
    reasons = job(
        "hub_failure_reasons",
        tracking_log=[
            *away_scans,
            away_scans[0],
            *missing_reason_scans,
            make_scan("a", 4),
        ],
    )
    assert reasons == [(day(0), 1, "away", 3, 1), (day(7), 1, None, 3, 1)]


def test_milestones_use_earliest_timestamps_and_delivered_overrides_returned(job):
    scans = make_journey("a", (5, 3, 1), (4, 9, 2), (150, 8, None), (10, 1, 2)) * 2 + [
        make_scan("b", 10, ctime=None),
        make_scan("c", None),
    ]
    assert job("parcel_milestones", tracking_log=scans) == [
        (
            "a",
            MIDNIGHT_EPOCH + 1,
            None,
            None,
            None,
            MIDNIGHT_EPOCH + 8,
            MIDNIGHT_EPOCH + 1,
            4,
            1,
            2,
            "delivered",
        ),
        ("b", *[None] * 6, 1, 0, 1, "returned"),
        ("c", MIDNIGHT_EPOCH, *[None] * 5, 1, 0, 1, "open"),
    ]


def test_attempt_outcome_is_determined_by_next_relevant_scan(job):
    events = [(4, 0), (2, 1), (149, 2), (8, 3), (5, 6), (4, 7), (2, 8), (4, 8), (2, 9)]
    scans = make_journey("a", *[(*event, 1) for event in events]) * 2
    attempts = job(
        "delivery_attempts",
        "attempt_no",
        "outcome",
        "seconds_taken",
        tracking_log=scans,
    )
    assert attempts == [
        (1, "reassigned", None),
        (2, "failed", 4),
        (3, "delivered", 0),
        (4, "open", None),
    ]


def test_transitions_ignore_duplicate_scans_and_null_statuses(job):
    scans = make_journey("a", (2, 0, 1), (2, 0, 1), (None, 1, 1), (4, 6, 1)) * 2 + [
        make_scan("b", 2)
    ]
    assert job("status_transition_counts", tracking_log=scans) == [
        (2, 2, 1, 1, 0.0, 0.5),
        (2, 4, 1, 1, 6.0, 0.5),
    ]


def test_transit_times_count_repeated_legs_and_use_lower_median(job):
    scans = make_journey(
        "a", (8, 0, 1), (15, 5, 1), (8, 6, None), (8, 15, 2), (8, 20, 1), (8, 50, 2)
    )
    assert job("station_transit_times", tracking_log=scans) == [
        (1, 2, 2, 10, 10, 30),
        (2, 1, 1, 5, 5, 5),
    ]


def test_route_uses_longest_valid_path_and_breaks_ties_by_latest_scan(job):
    paths = ["[5,6,7,8,9]", "[1,2,2,1,2]", "[3,4]", "[1,2,3,4,5,x]", None]
    scans = [make_scan("a", 8, order_path=path) for path in paths]
    assert job("route_leg_volumes", tracking_log=scans) == [(1, 2, 2, 1), (2, 1, 1, 1)]


def test_weight_equal_to_threshold_is_not_bulky(job):
    parcel_weights = [
        ("a", 3999),
        ("a", -1),
        ("b", 3999.1),
        ("c", 4999),
        ("c", 5000),
        ("d", None),
    ]
    flags = job(
        "bulky_rule_comparison",
        delivery_orders=[order(*parcel_weight) for parcel_weight in parcel_weights],
    )
    assert flags == [
        (1, 0, 0, 0, 1),
        (1, 1, 0, 0, 2),
        (1, 1, 1, 0, 1),
        (1, None, None, 0, 1),
    ]
