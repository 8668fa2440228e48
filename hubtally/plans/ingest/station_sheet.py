"""Ingestion of the manually maintained station spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from hubtally.functions.flags import all_not_null
from hubtally.functions.text import blank_to_null, parse_integer
from hubtally.operators.aggregates import most_complete_row
from hubtally.operators.joins import lookup
from hubtally.sources.scratch import ScratchSpace, resolve_output_path
from hubtally.sources.tables import publish

STATION_ATTRIBUTES = ("hub", "subregion", "region_gen")

# Spreadsheet CSV export format: a header, doubled quotes, and line breaks inside quoted values.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def read_station_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet with all columns as strings. The read fails if a file's header doesn't match the schema."""
    schema = ", ".join(f"{name} string" for name in ("station_id", *STATION_ATTRIBUTES))
    return spark.read.csv(path, schema=schema, enforceSchema=False, **CSV_OPTIONS)


def import_stations(records: DataFrame, base_path: str) -> DataFrame:
    """Overwrite `<base_path>/stations` with each station's most complete record, and return the table.

    Records without a valid ID and discarded variants are written to `<base_path>/rejected` with a `reason`.
    """
    cleaned = records.select(
        col("station_id").alias("typed_id"),
        parse_integer(col("station_id"), bits=64).alias("station_id"),
        *[blank_to_null(name).alias(name) for name in STATION_ATTRIBUTES],
    )
    with ScratchSpace(records.sparkSession) as scratch:
        staged = scratch.save(cleaned)
        deduplicated = (
            staged.filter(all_not_null("station_id"))
            .groupBy("station_id", *STATION_ATTRIBUTES)
            .count()
            .groupBy("station_id")
            .agg(
                most_complete_row(STATION_ATTRIBUTES).alias("kept"),
                F.sum("count").alias("sheet_rows"),
                count("*").alias("variants"),
            )
        )
        stations = publish(
            deduplicated.select("station_id", "kept.*", "sheet_rows", "variants"),
            f"{base_path}/stations",
        )
        rejected = lookup(
            staged,
            stations,
            ["station_id", *STATION_ATTRIBUTES],
            "left_anti",
            nulls_match=True,
        )
        reason = when(isnull("station_id"), "no_station_id").otherwise("losing_variant")
        publish(rejected.withColumn("reason", reason), f"{base_path}/rejected")
    return stations


def import_station_sheet(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Import the station spreadsheet, saved as CSV at `source`, as a lookup table with one row per station."""
    return import_stations(
        read_station_sheet(spark, source),
        resolve_output_path(spark, target, "station_sheet"),
    )
