"""Generate source tables with synthetic data quality issues: nulls, skewed keys, duplicates and calendar gaps."""

from __future__ import annotations

from pathlib import Path

from hubtally.sources.schemas import SCHEMAS
from tests.support import connect_duckdb

NON_NULL_COLUMNS = {
    "tracking_log": ("log_id", "grass_date", "ingest_time"),
    "return_pickup_log": ("log_id", "grass_date", "ingest_time"),
    "delivery_orders": ("shipment_id",),
    "user_snapshots": ("user_id", "grass_date"),
    "order_items": ("order_id", "item_id"),
    "marketplace_facts": ("grass_date",),
    "digital_orders": ("order_id", "grass_date"),
    "active_users": ("grass_date",),
}

# A third of the rows get each column's most frequent value. The hot shipment_id is the same across tables.
SKEWED_COLUMNS = {
    "tracking_log": ("shipment_id", "content_station_id"),
    "delivery_orders": ("shipment_id",),
    "return_pickup_log": ("shipment_id",),
    "driver_days": ("driver_name",),
    "agency_transfers": ("driver_id",),
    "order_items": ("buyer_id",),
    "marketplace_facts": ("userid", "shopid"),
    "active_users": ("user_id",),
}


def write_corrupted_tables(source_dir: str, output_dir: Path) -> None:
    """Write corrupted copies of the tables in `source_dir`. Corruption is deterministic, so duplicates are preserved."""
    connection = connect_duckdb(source_dir)
    for table in SCHEMAS:
        connection.sql(_build_corrupted_table_sql(table)).write_parquet(
            str(output_dir / f"{table}.parquet")
        )


def _build_corrupted_table_sql(table: str) -> str:
    if table == "calendar_days":
        return "SELECT * FROM calendar_days WHERE day(date_id) NOT IN (9, 23)"
    select_sql = f"SELECT {', '.join(_build_corrupted_column_sql(table, column) for column in SCHEMAS[table])} FROM {table} AS t"
    if table == "digital_orders":
        return select_sql
    copy_count_sql = (
        "CASE WHEN hash(t) % 1000 = 0 THEN 150 WHEN hash(t) % 20 = 0 THEN 2 ELSE 1 END"
    )
    return f"SELECT * EXCLUDE (copy) FROM (SELECT *, unnest(range({copy_count_sql})) AS copy FROM ({select_sql}) AS t)"


def _build_corrupted_column_sql(table: str, column: str) -> str:
    value_sql = column
    hash_sql = _build_row_hash_sql(column)
    if column == "dest_station_id":
        # Reports have one row per hub of the hot parcel, so limit its hubs to keep the results small enough to compare.
        value_sql = f"IF({_build_row_hash_sql('shipment_id')} % 3 = 0, 100 + {column} % 3, {column})"
    if column in SKEWED_COLUMNS.get(table, ()):
        hot_key_table = "tracking_log" if column == "shipment_id" else table
        hot_key_sql = f"SELECT {column} FROM {hot_key_table} GROUP BY ALL ORDER BY count({column}) DESC, {column} LIMIT 1"
        value_sql = f"IF({hash_sql} % 3 = 0, ({hot_key_sql}), {column})"
    if column not in NON_NULL_COLUMNS.get(table, ()):
        value_sql = f"IF({hash_sql} % 31 = 0, NULL, {value_sql})"
    return f"{value_sql} AS {column}"


def _build_row_hash_sql(column: str) -> str:
    return f"md5_number_lower(t::VARCHAR || '{column}')"
