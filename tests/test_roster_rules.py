"""Check null, tie and boundary handling in the roster jobs against hand-computed results. Day 0 is a Monday."""

from tests.support import day, make_driver, make_scan


def make_driver_day(day_number, driver_id=7, **attributes):
    return {
        "driver_id": driver_id,
        "status_date": None if day_number is None else day(day_number),
        **attributes,
    }


def test_agency_asof_uses_latest_transfer_and_falls_back_to_driver_list(job):
    roster = [
        make_driver_day(1, agency=" Swift"),
        make_driver_day(2, agency="Zed"),
        make_driver_day(2, agency="zed"),
        make_driver_day(3, agency="Zed"),
    ]
    transfers = [
        (7, day(2), " Zed "),
        (7, day(2), "Able"),
        (7, day(2), None),
        (7, day(3), None),
        (7, None, "Undated"),
    ]
    assert job(
        "driver_day_agency_asof",
        driver_days=[
            *roster,
            make_driver_day(1, 8, agency="Able"),
            make_driver_day(None),
            make_driver_day(1, None),
        ],
        agency_transfers=transfers,
        driver_list=[make_driver(agency="Able"), make_driver(agency=" Swift ")],
    ) == [
        (7, day(1), None, "Swift", "list", 0),
        (7, day(2), day(2), "Zed", "history", 1),
        (7, day(3), day(3), None, "history", 0),
        (8, day(1), None, None, "none", 0),
    ]


def test_agency_tenure_ignores_repeated_and_blank_transfers(job):
    history = [
        (1, "A"),
        (3, "A "),
        (4, ""),
        (5, None),
        (11, "B"),
        (11, "A"),
        (12, "A"),
        (14, "B"),
    ]
    transfer_matrix = job(
        "agency_transfer_matrix",
        agency_transfers=[(7, day(n), agency) for n, agency in history],
    )
    assert transfer_matrix == [("A", "B", 2, 1, 6.0), ("B", "A", 1, 1, 1.0)]


def test_headcount_reports_leavers_in_empty_week_but_not_after_last_week(job):
    roster = [
        make_driver_day(0, agency="A"),
        make_driver_day(6, agency=" A"),
        make_driver_day(6, agency="B"),
        make_driver_day(14, agency="A"),
        make_driver_day(21),
    ]
    assert job("agency_weekly_headcount", driver_days=roster) == [
        (day(0), "A", 1, 1, 0),
        (day(0), "B", 1, 1, 0),
        (day(7), "A", 0, 0, 1),
        (day(7), "B", 0, 0, 1),
        (day(14), "A", 1, 1, 0),
    ]


def test_streak_requires_seven_distinct_consecutive_days(job):
    days = [*range(1, 8), *range(9, 15), 14, None]
    roster = [make_driver_day(n) for n in days] + [
        make_driver_day(n, None) for n in days
    ]
    assert job("driver_work_streaks", driver_days=roster) == [(7, day(1), day(7), 7)]


def test_attendance_counts_driver_scans_and_parses_operator_tag(job):
    scans = [
        make_scan("a", 5),
        make_scan("b", 4),
        make_scan("a", 8, user_id=8),
        make_scan("a", 2, user_id=0, operator="[9]Cy"),
    ]
    scans += [
        make_scan("a", 4, user_id=0, operator="untagged"),
        make_scan("a", 4, user_id=8, grass_region="ZZ"),
    ]
    roster = [
        make_driver_day(1),
        make_driver_day(1),
        make_driver_day(1, 8),
        make_driver_day(1, None),
        make_driver_day(2),
    ]
    assert job("roster_scan_attendance", tracking_log=scans, driver_days=roster) == [
        (day(1), 2, 2, 1, 1),
        (day(2), 1, 0, 1, 0),
    ]


def test_change_summary_includes_only_names_with_changes_between_consecutive_rows(job):
    agencies_by_name = {
        "Ana": ["A", "B", "A", "A"],
        "Bo": ["A", None, "B"],
        None: ["A", "B"],
    }
    roster = [
        make_driver_day(n, driver_name=name, agency=agency)
        for name, agencies in agencies_by_name.items()
        for n, agency in enumerate(agencies)
    ]
    columns = ("driver_name", "agency_changes", "driver_id_changes", "last_change_date")
    assert job("driver_change_summary", *columns, driver_days=roster) == [
        ("Ana", 2, 0, day(2))
    ]


def test_change_log_skips_nulls_and_uses_max_value_per_day(job):
    roster = [
        make_driver_day(1, agency="A"),
        make_driver_day(2),
        make_driver_day(3, agency="A"),
        make_driver_day(3, agency="a"),
        make_driver_day(4, agency="a", parcel_hub="H"),
    ]
    assert job("driver_change_log", driver_days=roster) == [
        (7, day(3), "agency", "A", "a", day(1))
    ]


def test_before_and_after_windows_each_span_fourteen_days(job):
    roster = [
        make_driver_day(n, driver_id, agency=agency)
        for driver_id in (7, 8)
        for n, agency in ((1, "A"), (20, "B"))
    ]
    events = [
        (5, "early", 4),
        (6, "a", 4),
        (6, "a", 150),
        (19, "b", 2),
        (20, "c", 4),
        (20, "d", 4),
        (34, "late", 4),
    ]
    events += [(21, None, 4), (22, "failed", 5)]
    scans = [
        make_scan(shipment_id, status, grass_date=day(n))
        for n, shipment_id, status in events
    ]
    scans.append(make_scan("c", 4, user_id=0, grass_date=day(33)))
    assert job(
        "driver_change_before_after", driver_days=roster, tracking_log=scans
    ) == [
        (7, day(20), "agency", "A", "B", 2, 2, 1, 3, 0.5, 1.5),
        (8, day(20), "agency", "A", "B", 0, 0, 0, 0, None, None),
    ]


def test_assignment_spell_spans_date_gaps_but_ends_on_null(job):
    roster = [
        make_driver_day(1, agency="A"),
        make_driver_day(5, agency="A"),
        make_driver_day(5, agency="B"),
        make_driver_day(5),
        make_driver_day(6),
        make_driver_day(7, agency="A"),
    ]
    assert job("driver_assignment_spells", driver_days=roster) == [
        (7, 1, "A", None, None, day(1), day(5), 2),
        (7, 2, None, None, None, day(6), day(6), 1),
        (7, 3, "A", None, None, day(7), day(7), 1),
    ]


def test_normalisation_preserves_all_rows_and_uses_exact_matching(job):
    independent_contract = "Independent Contractor (IC)"
    agency_contract = "Subcontractor (Agency)"
    drivers = [
        make_driver(
            1,
            "\tA \n B\tC",
            contract_type=independent_contract,
            fms_vehicle_type="Tricycle",
        )
    ]
    drivers += [
        make_driver(
            None,
            None,
            contract_type=independent_contract.lower(),
            fms_vehicle_type="tricycle",
        )
    ] * 2
    assert job("driver_list_normalised", driver_list=drivers) == [
        (1, "\tA \n B\tC", " A B\tC", independent_contract, "3WC"),
        *[(None, None, None, agency_contract, "tricycle")] * 2,
    ]
