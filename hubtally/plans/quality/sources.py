"""Source table quality checks: key uniqueness, referential integrity, date coverage and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from hubtally.functions.clock import month_start
from hubtally.functions.flags import all_not_null
from hubtally.operators.joins import union_all
from hubtally.operators.skew import aggregate_by_key
from hubtally.sources.warehouse import Source, Warehouse, read_table

EXPECTED_KEYS = {
    "tracking_log": ("log_id",),
    "delivery_orders": ("shipment_id", "grass_region", "tz_type"),
    "driver_list": ("driver_id",),
    "station_lookup": ("station_id",),
    "agency_transfers": ("driver_id", "transfer_date"),
    "driver_days": ("driver_id", "status_date"),
    "user_snapshots": ("user_id", "grass_date"),
}

# Maps each relationship to its foreign key column and the column it references.
FOREIGN_KEYS = {
    "scan_order": ("tracking_log.shipment_id", "delivery_orders.shipment_id"),
    "scan_driver": ("tracking_log.user_id", "driver_list.driver_id"),
    "scan_station": ("tracking_log.content_station_id", "station_lookup.station_id"),
    "order_station": ("delivery_orders.dest_station_id", "station_lookup.station_id"),
    "transfer_driver": ("agency_transfers.driver_id", "driver_list.driver_id"),
    "purchase_user": ("marketplace_facts.userid", "user_snapshots.user_id"),
    "active_user": ("active_users.user_id", "user_snapshots.user_id"),
}

LOG_KEYS = ["user_id", "content_station_id", "shipment_id"]


def audit_key_uniqueness(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the null, duplicate and conflicting keys in `df`.

    Rows with the same key conflict if their 64-bit hashes differ, so only keys and hashes are shuffled.
    """
    # xxhash64 skips nulls, so each column's null indicator is hashed too.
    row_hash = expr(
        "xxhash64({})".format(", ".join(f"isnull({c}), {c}" for c in df.columns))
    )
    key_stats = df.groupBy(*key_columns).agg(
        count("*").alias("size"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicts"),
        all_not_null(*key_columns).alias("is_whole"),
    )
    return key_stats.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "coalesce(sum(size) FILTER (WHERE NOT is_whole), 0) AS null_key_rows",
        "count_if(is_whole) AS key_count",
        "count_if(is_whole AND size > 1) AS repeated_keys",
        "count_if(is_whole AND conflicts) AS conflicting_keys",
        "coalesce(max(size) FILTER (WHERE is_whole), 0) AS max_rows_per_key",
    )


def audit_foreign_key(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return a one-row summary of null and orphaned foreign keys. Both inputs must have a single column."""
    child_counts = child_df.toDF("value").groupBy("value").agg(count("*").alias("size"))
    parent_keys = parent_df.toDF("value").distinct().withColumn("is_known", lit(True))
    joined = child_counts.join(parent_keys, "value", "left").withColumn(
        "is_orphan", all_not_null("value") & isnull("is_known")
    )
    return joined.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "coalesce(sum(size) FILTER (WHERE value IS NULL), 0) AS null_rows",
        "coalesce(sum(size) FILTER (WHERE is_orphan), 0) AS orphan_rows",
        "count_if(is_orphan) AS orphan_values",
    )


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each source table's expected key for nulls, and for duplicates and conflicts that cause join fan-out."""
    tables = Warehouse(spark, source)
    return union_all(
        audit_key_uniqueness(tables[name], key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in EXPECTED_KEYS.items()
    )


def source_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with no matching order, driver, station or user, which joins would drop or pad with nulls."""

    def read_column(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return read_table(spark, source, table).select(column)

    return union_all(
        audit_foreign_key(read_column(child_column), read_column(parent_column)).select(
            lit(relationship).alias("link"), "*"
        )
        for relationship, (child_column, parent_column) in FOREIGN_KEYS.items()
    )


def calendar_log_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw, deduplicated and late-arriving scans for every day of the log's months, including empty days."""
    tables = Warehouse(spark, source)
    parcel_days = aggregate_by_key(
        tables["tracking_log"], ["shipment_id"], _aggregate_parcel_days
    )
    daily_stats = parcel_days.groupBy(col("grass_date").alias("date_id")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("scans").alias("scans"),
        count("shipment_id").alias("parcels"),
        F.sum("late_scans").alias("late_scans"),
        F.max("last_ingest_time").alias("last_ingest_time"),
    )
    months = (
        tables["tracking_log"]
        .select(month_start("grass_date").alias("month"))
        .distinct()
    )
    calendar = tables["calendar_days"].select("date_id").distinct()
    days = calendar.join(months, month_start("date_id") == col("month"), "left_semi")
    return days.join(daily_stats, "date_id", "left").fillna(0)


def _aggregate_parcel_days(log: DataFrame) -> DataFrame:
    scans = log.groupBy("log_id", "shipment_id", "grass_date", "ingest_time").count()
    return scans.groupBy("shipment_id", "grass_date").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("scans"),
        expr("count_if(date(ingest_time) > grass_date) AS late_scans"),
        F.max("ingest_time").alias("last_ingest_time"),
    )


def tracking_heavy_keys(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys, such as shared logins: users, stations and parcels with at least `min_share` of the log's rows.

    A bounded-memory `freqItems` pass finds the candidates and a second pass counts them exactly, so the
    many rare values are never shuffled.
    """
    log = read_table(spark, source, "tracking_log")
    candidates = dict(
        zip(LOG_KEYS, log.freqItems(LOG_KEYS, support=min_share / 2).first())
    )
    masked_log = log.withColumns(
        {
            name: when(col(name).isin(values), col(name).cast("string"))
            for name, values in candidates.items()
        }
    )
    return (
        masked_log.unpivot([], LOG_KEYS, "column_name", "key_value")
        .filter(all_not_null("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("rows_estimate"))
        .filter(col("rows_estimate") / log.select(count("*")).scalar() >= min_share)
    )
