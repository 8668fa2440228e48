"""Ingestion of JSON Lines scan files into a table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, isnull, trunc, when

from hubtally.functions.flags import all_not_null
from hubtally.operators.joins import union_all
from hubtally.operators.merges import insert_new
from hubtally.operators.payloads import with_json_object
from hubtally.sources.schemas import SCHEMAS, get_schema_ddl
from hubtally.sources.scratch import ScratchSpace, resolve_output_path
from hubtally.sources.tables import PartitionValues, OutputTable, publish


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at a path or glob pattern, returning each `line` with its source `file`."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file", "value AS line"
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the tracking log schema. Invalid lines get an `outcome` and keep their raw text and file."""
    rejection_reason = (
        when(isnull("scan"), "unreadable")
        .when(
            isnull("scan.shipment_id") | (col("scan.shipment_id") == ""), "no_shipment"
        )
        .when(isnull("scan.status"), "no_status")
        .when(isnull("scan.ctime"), "no_time")
        .when(
            ~all_not_null("scan.log_id", "scan.grass_date", "scan.ingest_time"),
            "not_filed",
        )
    )
    quarantine_exprs = [
        f"IF(outcome IS NULL, NULL, {name}) AS {name}" for name in ("file", "line")
    ]
    parsed = with_json_object(lines, "line", get_schema_ddl("tracking_log"), "scan")
    return parsed.withColumn("outcome", rejection_reason).selectExpr(
        "scan.*", "outcome", *quarantine_exprs
    )


def _stage_valid_and_invalid(
    validated: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, PartitionValues, DataFrame, PartitionValues]:
    """Stage `validated` in one pass and return the valid lines, their days, the invalid lines and their months.

    Valid and invalid lines are written to separate files, so reading the invalid lines doesn't scan the valid ones.
    """
    flagged = validated.withColumn("is_faulty", all_not_null("outcome"))
    observation = Observation()
    target_partition = expr(
        "struct(is_faulty, string(IF(is_faulty, trunc(grass_date, 'month'), grass_date)))"
    )
    staged = scratch.save_parts(
        flagged.observe(observation, collect_set(target_partition).alias("places")),
        "is_faulty",
    )
    partitions = observation.get["places"]
    days = [day for is_invalid, day in partitions if not is_invalid]
    months = [month for is_invalid, month in partitions if is_invalid]
    return staged.filter("NOT is_faulty"), days, staged.filter("is_faulty"), months


def ingest_scan_lines(lines: DataFrame, base_path: str) -> DataFrame:
    """Insert new scans from `lines` into `<base_path>/scans` and new invalid lines into `<base_path>/quarantine`.

    Returns `line_count` per day and outcome, which is also written to `<base_path>/last_load`.
    """
    spark = lines.sparkSession
    scans = OutputTable(spark, f"{base_path}/scans", slice_by="grass_date")
    quarantine = OutputTable(spark, f"{base_path}/quarantine", slice_by="month")
    with ScratchSpace(spark) as scratch:
        valid, days, invalid, months = _stage_valid_and_invalid(
            parse_and_validate_lines(lines), scratch
        )
        insert_new(scans, valid.select(*SCHEMAS["tracking_log"]), ["log_id"], days)
        grouped_invalid = invalid.groupBy(
            trunc("grass_date", "month").alias("month"), "file", "line", "outcome"
        )
        insert_new(
            quarantine,
            grouped_invalid.agg(count("*").alias("line_count")),
            ["file", "line"],
            months,
        )

        incoming_counts = valid.groupBy("log_id").agg(count("*").alias("lines"))
        valid_counts = (
            scans.read(days)
            .join(incoming_counts, "log_id")
            .groupBy("grass_date")
            .agg(count("*").alias("loaded"), expr("sum(lines - 1) AS copy"))
            .unpivot("grass_date", ["loaded", "copy"], "outcome", "line_count")
        )
        invalid_counts = invalid.groupBy("grass_date", "outcome").agg(
            count("*").alias("line_count")
        )
        return publish(
            union_all([valid_counts.filter("line_count > 0"), invalid_counts]),
            f"{base_path}/last_load",
        )


def load_scan_files(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Load the JSON Lines scan files at `source`, dropping duplicates and quarantining invalid lines.

    Every line is accounted for in the result. The load is idempotent: reloading the same files adds no rows.
    """
    return ingest_scan_lines(
        read_lines(spark, source), resolve_output_path(spark, target, "scan_files")
    )
