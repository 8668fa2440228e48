"""Tests for file ingestion and batch merges. All file contents, including corrupt records, are synthetic."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from hubtally.definitions import load_sql_definition
from hubtally.functions.clock import SECONDS_PER_DAY
from hubtally.jobs import JOBS
from hubtally.plans.ingest.current_state import CurrentOrders, FirstOrders
from hubtally.plans.ingest.histories import AgencyHistory, StatusHistory
from hubtally.plans.ingest.scan_files import ingest_scan_lines, load_scan_files
from hubtally.plans.ingest.station_sheet import import_station_sheet
from hubtally.sources.schemas import get_schema_ddl
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import read_table
from tests.support import (
    MIDNIGHT_EPOCH,
    assert_matches_sql,
    day,
    failing,
    list_parquet_files,
    make_df,
    order,
    get_physical_plan,
    collect_sorted_rows,
    make_scan,
)


def test_scan_file_load_is_idempotent_and_preserves_values(spark, tmp_path):
    ingest_time = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    edge_case_scan = make_scan(
        " a\tñ𝒳\u2028", 4, operator="", content='{"x": "\\n"}', ingest_time=ingest_time
    )
    valid_scans = [edge_case_scan, make_scan("b", 4, operator=None)]
    invalid_scans = [
        make_scan("", None),
        make_scan("c", None, ctime=None),
        make_scan("c", 4, ctime=None),
        make_scan("c", 4, log_id=None),
    ]
    lines = [
        json.dumps(row, default=lambda value: value.isoformat())
        for row in [*valid_scans, valid_scans[0], *invalid_scans]
    ]
    corrupt_lines = [lines[0][:20], lines[0][:-1], lines[0] + " junk"]
    (tmp_path / "scans.json").write_text("\n".join(lines + corrupt_lines))

    for _ in range(2):
        summary_df = load_scan_files(
            spark, f"{tmp_path}/scans.json", target=f"{tmp_path}/out"
        )
        assert collect_sorted_rows(summary_df) == [
            (day(1), "copy", 1),
            (day(1), "loaded", 2),
            *[
                (day(1), outcome, 1)
                for outcome in ("no_shipment", "no_status", "no_time", "not_filed")
            ],
            (None, "unreadable", 3),
        ]
        assert collect_sorted_rows(
            OutputTable(spark, f"{tmp_path}/out/scans").read()
        ) == collect_sorted_rows(
            make_df(spark, get_schema_ddl("tracking_log"), valid_scans)
        )
        quarantined = collect_sorted_rows(
            OutputTable(spark, f"{tmp_path}/out/quarantine").read(), "line"
        )
        assert quarantined == [(line,) for line in sorted(lines[3:] + corrupt_lines)]


def to_json_line(row):
    return json.dumps(row, default=lambda value: value.isoformat())


def test_load_does_not_rescan_valid_lines_for_partitions_or_quarantine(
    spark, monkeypatch, tmp_path
):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or write_parquet(writer, path),
    )
    monkeypatch.setattr(
        OutputTable,
        "slices_of",
        lambda *_: pytest.fail("the lines were read for their slices"),
    )
    (tmp_path / "scans.json").write_text(
        "\n".join(
            [to_json_line(make_scan("a", 4)), to_json_line(make_scan(None, 4)), "{"]
        )
    )
    load_scan_files(spark, f"{tmp_path}/scans.json", target=f"{tmp_path}/out")
    file_scans = [
        line
        for line in "\n".join(plans).splitlines()
        if "FileScan parquet" in line and "is_faulty" in line
    ]
    filter_negations = [
        re.search(r"PartitionFilters: \[[^]]*?(NOT )?is_faulty#\d+\]", line)[1]
        for line in file_scans
    ]
    assert (filter_negations.count("NOT "), filter_negations.count(None)) == (2, 2)


def test_load_handles_empty_all_invalid_and_all_valid_batches(spark, tmp_path):
    def load_lines(*lines):
        return collect_sorted_rows(
            ingest_scan_lines(
                make_df(spark, "file string, line string", [("f", x) for x in lines]),
                str(tmp_path),
            )
        )

    first_line = to_json_line(make_scan("a", 4))
    second_line = to_json_line(make_scan("b", 4))
    invalid_lines = [
        None,
        "",
        "",
        to_json_line(make_scan("c", 4, log_id=None, grass_date=day(40))),
    ]
    assert load_lines() == []
    assert load_lines(*invalid_lines) == [
        (day(40), "not_filed", 1),
        (None, "unreadable", 3),
    ]
    assert load_lines(*invalid_lines[1:]) == [
        (day(40), "not_filed", 1),
        (None, "unreadable", 2),
    ]
    assert load_lines(first_line, second_line) == [(day(1), "loaded", 2)]
    assert load_lines(first_line, first_line) == [
        (day(1), "copy", 1),
        (day(1), "loaded", 1),
    ]
    (tmp_path / "nothing").mkdir()
    assert (
        collect_sorted_rows(
            load_scan_files(spark, f"{tmp_path}/nothing", target=str(tmp_path))
        )
        == []
    )

    assert collect_sorted_rows(
        OutputTable(spark, f"{tmp_path}/scans").read(), "shipment_id"
    ) == [("a",), ("b",)]
    quarantined = collect_sorted_rows(
        OutputTable(spark, f"{tmp_path}/quarantine").read(),
        "month",
        "line",
        "line_count",
    )
    assert quarantined == [
        (day(32), invalid_lines[-1], 1),
        (None, "", 2),
        (None, None, 1),
    ]


def test_station_sheet_import_keeps_most_complete_record(spark, tmp_path):
    complete_record = '1," Peña, ""Old""\nMarket ",North,Luzon'
    records = [
        complete_record,
        "1,Able,,Luzon",
        "1,Able, ,Luzon",
        ",,,",
        "two,Typed,,",
        "3,a\\,,",
    ]
    (tmp_path / "sheet.csv").write_text(
        "\n".join(["station_id,hub,subregion,region_gen", *records]), "utf-8"
    )
    stations_df = import_station_sheet(
        spark, f"{tmp_path}/sheet.csv", target=f"{tmp_path}/out"
    )
    assert collect_sorted_rows(stations_df) == [
        (1, 'Peña, "Old"\nMarket', "North", "Luzon", 3, 2),
        (3, "a\\", None, None, 1, 1),
    ]
    rejected = collect_sorted_rows(
        OutputTable(spark, f"{tmp_path}/out/rejected").read(), "typed_id", "reason"
    )
    assert rejected == [
        *[("1", "losing_variant")] * 2,
        ("two", "no_station_id"),
        (None, "no_station_id"),
    ]


def test_station_sheet_import_rejects_header_mismatch(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("station_id,subregion,hub,region_gen\n1,a,b,c")
    with pytest.raises(Exception, match="header"):
        import_station_sheet(spark, f"{tmp_path}/sheet.csv", target=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_order_upsert_handles_out_of_order_replayed_and_failed_batches(
    spark, small_tables, tmp_path
):
    versions_df = read_table(spark, small_tables, "delivery_orders")
    first_batch_df, second_batch_df = (
        versions_df.filter(f"pmod(hash(mtime, ctime), 2) = {part}") for part in (1, 0)
    )
    orders = CurrentOrders(spark, tmp_path)
    orders.merge(first_batch_df)
    rows_before = collect_sorted_rows(orders.read())
    with pytest.raises(Exception, match="stopped"):
        orders.merge(failing(second_batch_df))
    assert collect_sorted_rows(orders.read()) == rows_before
    orders.merge(second_batch_df)
    orders.merge(first_batch_df)
    assert_matches_sql(
        orders.read(), load_sql_definition("delivery_orders_upsert"), small_tables
    )


def test_order_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_order_versions(*rows):
        return make_df(
            spark,
            get_schema_ddl("delivery_orders"),
            [
                order(
                    parcel_id, grams, mtime=MIDNIGHT_EPOCH + (n - 1) * SECONDS_PER_DAY
                )
                for parcel_id, grams, n in rows
            ],
        )

    orders = CurrentOrders(spark, tmp_path)
    orders.merge(
        make_order_versions(
            *[(f"p{n:02}", 500, n) for n in range(1, 21)], ("neighbour", 500, 1)
        )
    )
    files_before = list_parquet_files(tmp_path)
    # Two updates, one stale version, and one duplicate of a stored version.
    orders.merge(
        make_order_versions(
            ("p01", 600, 21), ("p20", 600, 20), ("p10", 600, 9), ("p05", 500, 5)
        )
    )
    assert {
        name.partition("/")[0] for name in files_before ^ list_parquet_files(tmp_path)
    } == {f"day={day(n)}" for n in (1, 20, 21)}
    assert orders.read().count() == 21
    assert collect_sorted_rows(
        orders.read().filter("chargeable_weight = 600"), "shipment_id"
    ) == [("p01",), ("p20",)]


def test_late_arriving_earlier_order_replaces_first_order(spark, tmp_path):
    first_orders = FirstOrders(spark, tmp_path)
    schema = "userid bigint, create_time bigint, channel string"
    first_orders.merge(
        make_df(
            spark,
            schema,
            [(1, 50, "marketplace"), (2, 50, "digital"), (3, 50, "digital")],
        )
    )
    first_orders.merge(
        make_df(
            spark,
            schema,
            [(1, 40, "digital"), (2, 50, "marketplace"), (3, 60, "marketplace")],
        )
    )
    assert collect_sorted_rows(first_orders.read()) == [
        (1, 40, "digital"),
        (2, 50, "marketplace"),
        (3, 50, "digital"),
    ]


def test_backdated_transfer_splits_validity_interval(spark, tmp_path):
    history = AgencyHistory(spark, tmp_path)
    history.merge(
        make_df(
            spark,
            get_schema_ddl("agency_transfers"),
            [(1, day(-50), "Able"), (1, day(9), "Zed"), (1, None, "Lost")],
        )
    )
    history.merge(
        make_df(
            spark,
            get_schema_ddl("agency_transfers"),
            [(1, day(5), " Able "), (1, None, "Lost")],
        )
    )
    assert collect_sorted_rows(history.read()) == [
        (1, day(-50), day(5), "Able", 0),
        (1, day(5), day(9), "Able", 0),
        (1, day(9), None, "Zed", 1),
    ]
    assert collect_sorted_rows(history.quarantine.read()) == [(1, None, "Lost")]


def test_status_history_carries_status_forward_and_rejects_stale_snapshots(
    spark, tmp_path
):
    def make_snapshots(*rows):
        return make_df(spark, "user_id bigint, grass_date date, status int", rows)

    history = StatusHistory(spark, tmp_path)
    history.merge(
        make_snapshots(
            (1, day(1), 1), (1, day(2), 2), (2, day(1), 1), (2, day(2), None)
        )
    )
    for _ in range(2):
        history.merge(make_snapshots((1, day(3), 1), (2, day(3), 1)))
    assert collect_sorted_rows(history.read()) == [
        (1, day(1), day(2), 1),
        (1, day(2), day(3), 2),
        (1, day(3), None, 1),
        (2, day(1), None, 1),
    ]
    with pytest.raises(ValueError, match="older than the history"):
        history.merge(make_snapshots((2, day(2), 3)))


@pytest.mark.parametrize(
    "name", ["first_order_merge", "agency_history_merge", "user_status_history_merge"]
)
def test_merge_job_is_idempotent(spark, small_tables, tmp_path, name):
    JOBS[name](spark, small_tables, target=tmp_path)
    assert_matches_sql(
        JOBS[name](spark, small_tables, target=tmp_path),
        load_sql_definition(name),
        small_tables,
    )
