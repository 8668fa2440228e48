"""Change detection for driver attributes in the daily roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, inline, min_by, struct
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from hubtally.functions.flags import all_not_null, flag
from hubtally.operators.aggregates import nulls_last
from hubtally.operators.changes import tag_changes
from hubtally.operators.skew import aggregate_by_key
from hubtally.operators.timeline import running_total, is_run_start
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, read_table

# Maps each change flag to the column it tracks.
CHANGE_FLAGS = {
    "is_driver_id_change": "driver_id",
    "is_agency_transfer": "agency",
    "is_fms_vehicle_type_change": "fms_vehicle_type",
    "is_station_change": "station_name",
    "is_parcel_hub_change": "parcel_hub",
    "is_driver_status_change": "driver_status",
    "is_driver_name_change": "driver_name",
    "is_driver_group_name_change": "driver_group_name",
}
LOGGED_ATTRIBUTES = [
    column for column in CHANGE_FLAGS.values() if column != "driver_id"
]
ASSIGNMENT_COLUMNS = ("agency", "station_name", "fms_vehicle_type")


def change_tags(roster: DataFrame) -> DataFrame:
    """Add previous values and `CHANGE_FLAGS` to `roster`, partitioning by driver name.

    The other orderable columns break ties within a date, so the result doesn't depend on input order.
    """
    tiebreakers = [
        f.name
        for f in roster.schema
        if f.name not in ("driver_name", "status_date") and _is_orderable(f.dataType)
    ]
    return tag_changes(
        roster, "driver_name", ["status_date", *tiebreakers], CHANGE_FLAGS
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def driver_change_tags(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Publish the roster with each row's previous values, change flags and ever-changed flags per name.

    Partitioning by name rather than id detects drivers who return under a new id. All input columns are kept.
    """
    roster = read_table(spark, source, "driver_days", as_stored=True)
    return publish(change_tags(roster), target, "driver_change_tags")


def driver_change_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change count per attribute and the last change date for each flagged driver name.

    Intended for reviewing the tagged roster, with one row per name instead of one per day.
    """
    tagged = change_tags(
        read_table(spark, source, "driver_days").filter(all_not_null("driver_name"))
    )
    flags = {
        name: column for name, column in CHANGE_FLAGS.items() if column != "driver_name"
    }
    return (
        tagged.filter(greatest(*flags) == 1)
        .groupBy("driver_name")
        .agg(
            *[F.sum(name).alias(f"{column}_changes") for name, column in flags.items()],
            F.max("status_date").alias("last_change_date"),
        )
    )


def driver_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """List each driver attribute change with its old and new value, ignoring nulls.

    Conflicts within a day resolve to the maximum value.
    """
    roster = read_table(spark, source, "driver_days").filter(
        all_not_null("driver_id", "status_date")
    )
    return aggregate_by_key(roster, ["driver_id"], _detect_attribute_changes)


def _detect_attribute_changes(roster: DataFrame) -> DataFrame:
    driver_days = roster.groupBy("driver_id", "status_date").agg(
        *[F.max(c).alias(c) for c in LOGGED_ATTRIBUTES]
    )
    preceding_window = "PARTITION BY driver_id ORDER BY status_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # All attributes share one window and are exploded into separate rows only after the last shuffle.
    change_structs = [f"""struct(
            '{column}' AS attribute,
            last({column}, true) OVER ({preceding_window}) AS old_value,
            {column} AS new_value,
            max(IF({column} IS NULL, NULL, status_date)) OVER ({preceding_window}) AS previous_date
        )""" for column in LOGGED_ATTRIBUTES]
    compared = driver_days.selectExpr(
        "driver_id", "status_date", f"array({', '.join(change_structs)}) AS steps"
    )
    return compared.select("driver_id", "status_date", inline("steps")).filter(
        "old_value <> new_value"
    )


def driver_assignment_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse the roster into intervals in which a driver kept the same agency, station and vehicle.

    Gaps in the roster don't end an interval. Conflicts within a day resolve to the first row in sort order.
    """
    roster = read_table(spark, source, "driver_days").filter(
        all_not_null("driver_id", "status_date")
    )
    return aggregate_by_key(roster, ["driver_id"], _build_assignment_intervals)


def _build_assignment_intervals(roster: DataFrame) -> DataFrame:
    first_assignment = min_by(
        struct(*ASSIGNMENT_COLUMNS), nulls_last(ASSIGNMENT_COLUMNS)
    ).alias("first")
    driver_days = (
        roster.groupBy("driver_id", "status_date")
        .agg(first_assignment)
        .select("driver_id", "status_date", "first.*")
    )
    return (
        driver_days.withColumn(
            "is_start",
            flag(is_run_start(ASSIGNMENT_COLUMNS, ["driver_id"], "status_date")),
        )
        .withColumn(
            "spell_no",
            running_total("is_start", ["driver_id"], "status_date").cast("int"),
        )
        .groupBy("driver_id", "spell_no", *ASSIGNMENT_COLUMNS)
        .agg(
            F.min("status_date").alias("first_date"),
            F.max("status_date").alias("last_date"),
            count("*").alias("roster_days"),
        )
    )
