"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubtally.sources.schemas import SCHEMAS, get_schema_ddl

DAY_ONE = date(2024, 10, 1)
# Midnight of DAY_ONE in the market's time zone, in epoch seconds.
MIDNIGHT_EPOCH = 1_727_712_000

_log_ids = count(1)


def day(day_number: int) -> date:
    """Return the date for `day_number`, where day 1 is `DAY_ONE`."""
    return DAY_ONE + timedelta(days=day_number - 1)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


def source(
    spark: SparkSession, **tables: Iterable[tuple | Mapping[str, Any]]
) -> dict[str, DataFrame]:
    """Build all source tables. The calendar defaults to dates around `DAY_ONE`; other omitted tables are empty."""
    tables.setdefault(
        "calendar_days",
        [(day(n), region, 0) for n in range(-30, 62) for region in ("PH", "ZZ")],
    )
    return {
        name: make_df(spark, get_schema_ddl(name), tables.get(name, []))
        for name in SCHEMAS
    }


# The people, parcels and agencies in these builders are fictional test data.
def make_scan(
    shipment_id: str | None, status: int | None, **changes: Any
) -> dict[str, Any]:
    """Build a valid log row with a unique `log_id`, defaulting to driver 7 at station 1 on `DAY_ONE`."""
    scan_date = changes.get("grass_date", DAY_ONE)
    return {
        "log_id": next(_log_ids),
        "shipment_id": shipment_id,
        "user_id": 7,
        "operator": "[7]Ana",
        "status": status,
        "content_station_id": 1,
        "ctime": MIDNIGHT_EPOCH,
        "grass_date": scan_date,
        "grass_region": "PH",
        "tz_type": "local",
        "ingest_time": datetime(scan_date.year, scan_date.month, scan_date.day, 12),
    } | changes


def order(
    shipment_id: str, grams: float | None = 500, **changes: Any
) -> dict[str, Any]:
    """Build a standard delivery order to station 1."""
    return {
        "shipment_id": shipment_id,
        "dest_station_id": 1,
        "chargeable_weight": None if grams is None else Decimal(str(grams)),
        "bulky_type": 0,
        "channel_id": 1,
        "ctime": MIDNIGHT_EPOCH,
        "mtime": MIDNIGHT_EPOCH,
        "grass_region": "PH",
        "tz_type": "local",
    } | changes


def make_driver(
    driver_id: int | None = 7, name: str | None = "Ana", **changes: Any
) -> dict[str, Any]:
    """Build a `driver_list` row for an agency motorcycle rider."""
    return {
        "driver_id": driver_id,
        "driver_name": name,
        "agency": "Swift",
        "fms_vehicle_type": "2WH",
    } | changes


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls last."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*[column.to_pylist() for column in result.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> int:
    """Assert that `result` matches the schema and rows of `sql` run on `data_dir`, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once `df` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().simpleString().split("\n+- == Initial Plan ==")[0]


def list_parquet_files(table_dir: str | Path) -> set[str]:
    """List the Parquet files visible to readers of `table_dir`. Each write produces new file names."""
    names = {
        path.relative_to(table_dir).as_posix()
        for path in Path(table_dir).rglob("part-*.parquet")
    }
    return {name for name in names if not name.startswith("_")}


def failing(rows: DataFrame) -> DataFrame:
    """Return `rows` with a filter that raises on evaluation, simulating an interrupted job."""
    return rows.where("raise_error('stopped') IS NULL")


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable[[str], Any]
) -> Iterator[dict[str, Future]]:
    """Submit `func` for the `name` parameter of each selected test that uses the calling fixture, and yield the futures.

    Jobs on small tables leave most cores idle, so running several at a time is much faster.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(func, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


def _is_close(got: Any, wanted: Any) -> bool:
    return (
        math.isclose(got, wanted)
        if isinstance(got, float) and isinstance(wanted, float)
        else got == wanted
    )
