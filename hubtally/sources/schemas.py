"""Schemas of the source tables."""

from __future__ import annotations

SCHEMAS: dict[str, dict[str, str]] = {
    "tracking_log": {
        "log_id": "bigint",
        "shipment_id": "string",
        "user_id": "bigint",
        "operator": "string",
        "status": "int",
        "content_station_id": "bigint",
        "order_path": "string",
        "content": "string",
        "ctime": "bigint",
        "grass_date": "date",
        "grass_region": "string",
        "tz_type": "string",
        "ingest_time": "timestamp_ntz",
    },
    "delivery_orders": {
        "shipment_id": "string",
        "dest_station_id": "bigint",
        "chargeable_weight": "decimal(12,1)",
        "bulky_type": "int",
        "channel_id": "int",
        "cod_amount": "decimal(12,2)",
        "ctime": "bigint",
        "mtime": "bigint",
        "grass_region": "string",
        "tz_type": "string",
    },
    "driver_list": {
        "driver_id": "bigint",
        "driver_name": "string",
        "license_number": "string",
        "agency": "string",
        "contract_type": "string",
        "driver_status": "string",
        "fms_vehicle_type": "string",
        "driver_group_name": "string",
    },
    "agency_transfers": {
        "driver_id": "bigint",
        "transfer_date": "date",
        "agency_history": "string",
    },
    "driver_days": {
        "driver_id": "bigint",
        "status_date": "date",
        "driver_name": "string",
        "agency": "string",
        "fms_vehicle_type": "string",
        "station_name": "string",
        "parcel_hub": "string",
        "driver_status": "string",
        "driver_group_name": "string",
        "contract_type": "string",
    },
    "station_lookup": {
        "station_id": "bigint",
        "hub": "string",
        "subregion": "string",
        "region_gen": "string",
    },
    "calendar_days": {
        "date_id": "date",
        "grass_region": "string",
        "is_campaign": "int",
    },
    "user_snapshots": {
        "user_id": "bigint",
        "grass_date": "date",
        "status": "int",
        "registration_timestamp": "bigint",
        "is_backend_created": "int",
    },
    "order_items": {
        "order_id": "bigint",
        "item_id": "bigint",
        "buyer_id": "bigint",
        "shop_id": "bigint",
        "item_amount": "decimal(12,2)",
        "create_timestamp": "bigint",
        "is_bi_excluded": "int",
        "grass_date": "date",
    },
    "marketplace_facts": {
        "order_id": "bigint",
        "grass_date": "date",
        "create_time": "timestamp_ntz",
        "shopid": "bigint",
        "userid": "bigint",
        "is_shopid_excluded": "int",
        "gross_amount": "decimal(12,2)",
    },
    "digital_orders": {
        "order_id": "string",
        "user_id": "bigint",
        "create_time": "bigint",
        "final_price": "decimal(12,2)",
        "payment_status": "string",
        "grass_date": "date",
    },
    "active_users": {"user_id": "bigint", "grass_date": "date", "platform": "string"},
}
# Return and pickup scans have the same schema as delivery scans, so the two logs can be unioned.
SCHEMAS["return_pickup_log"] = SCHEMAS["tracking_log"]


def get_schema_ddl(table_name: str) -> str:
    """Return a source table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )
