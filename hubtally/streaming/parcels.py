"""Streaming jobs that maintain the scan and parcel tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_add, explode, isnull, struct, when

from hubtally import rules
from hubtally.functions.clock import SECONDS_PER_HOUR, to_partition_date
from hubtally.functions.flags import all_not_null, flag
from hubtally.operators.aggregates import min_row_per_key
from hubtally.operators.joins import lookup
from hubtally.operators.merges import insert_new, merge, replace_groups
from hubtally.operators.sequences import join_next_event
from hubtally.operators.skew import salted_lookup
from hubtally.plans.lastmile.feeding import get_feeding_scans
from hubtally.plans.parcels.journeys import PARCEL_KEY, SCAN_ORDER
from hubtally.sources.scratch import ScratchSpace
from hubtally.sources.tables import PartitionValues, OutputTable
from hubtally.sources.warehouse import Source, Tables
from hubtally.streaming.job import StreamJob

# An assignment is missed unless its parcel is delivered within this many seconds. Must not exceed one day.
DELIVERY_DEADLINE = 12 * SECONDS_PER_HOUR


class ScanIngest(StreamJob):
    """Ingest the scan feed, deduplicating on `log_id`."""

    unused_columns = ()

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self.scans = OutputTable(spark, f"{self.folder}/scans", slice_by="grass_date")

    def select(self, streams: Tables) -> DataFrame:
        return streams["tracking_log"]

    def absorb(self, batch_df: DataFrame) -> None:
        insert_new(self.scans, batch_df, ["log_id"])

    def result(self) -> DataFrame:
        return self.scans.read()


class FirstFeeding(StreamJob):
    """Maintain the earliest feeding record per day, parcel and status."""

    unused_columns = ("operator", "order_path")
    key = ("grass_date", "shipment_id", "status")

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self.records = OutputTable(
            spark, f"{self.folder}/first_feeding", slice_by="grass_date"
        )

    def select(self, streams: Tables) -> DataFrame:
        scans_df = get_feeding_scans(
            streams["tracking_log"].filter(all_not_null("shipment_id", "ctime"))
        )
        return scans_df.select(*self.key, "log_id", "ctime", "pre_driver_id")

    def absorb(self, batch_df: DataFrame) -> None:
        merge(
            self.records,
            batch_df,
            self.key,
            lambda df: min_row_per_key(df, self.key, SCAN_ORDER),
        )

    def result(self) -> DataFrame:
        return self.records.read()


class LatestStatus(StreamJob):
    """Maintain each parcel's latest scan and its latest scan with a non-null station."""

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self.parcels = OutputTable(
            spark, f"{self.folder}/parcels", slice_by="day", sort_by=PARCEL_KEY
        )

    def select(self, streams: Tables) -> DataFrame:
        scans_df = streams["tracking_log"].filter(
            rules.in_market() & all_not_null("shipment_id", "status", "ctime")
        )
        station_scan = when(
            all_not_null("content_station_id"),
            struct(*SCAN_ORDER, "content_station_id"),
        )
        return scans_df.select(
            *PARCEL_KEY,
            struct(*SCAN_ORDER, "status").alias("latest"),
            station_scan.alias("located"),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        merge(self.parcels, batch_df, PARCEL_KEY, self._latest)

    def result(self) -> DataFrame:
        return self.parcels.read().selectExpr(
            *PARCEL_KEY,
            "latest.status",
            "latest.ctime AS status_time",
            "located.content_station_id AS station_id",
        )

    @staticmethod
    def _latest(scans_df: DataFrame) -> DataFrame:
        latest_df = scans_df.groupBy(*PARCEL_KEY).agg(
            F.max("latest").alias("latest"), F.max("located").alias("located")
        )
        return latest_df.withColumn("day", to_partition_date("latest.ctime"))


class AssignmentMatch(StreamJob):
    """Match assignments to their deliveries. Deliveries are also stored, because either event may arrive first."""

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self.deliveries = OutputTable(
            spark, f"{self.folder}/deliveries", slice_by="day"
        )
        self.assignments = OutputTable(
            spark, f"{self.folder}/assignments", slice_by="day"
        )

    def select(self, streams: Tables) -> DataFrame:
        scans_df = streams["tracking_log"].filter(
            rules.in_market()
            & all_not_null("shipment_id", "ctime")
            & rules.has_status(rules.ASSIGNED + rules.DELIVERED)
        )
        return scans_df.select(
            "log_id",
            *PARCEL_KEY,
            "user_id",
            "ctime",
            "status",
            to_partition_date("ctime").alias("day"),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        new_deliveries_df = batch_df.filter(rules.has_status(rules.DELIVERED)).select(
            *PARCEL_KEY, "ctime", "day"
        )
        insert_new(self.deliveries, new_deliveries_df, [*PARCEL_KEY, "ctime"])

        # A delivery can match the previous day's assignments, and an assignment can match the next day's deliveries.
        assignment_partitions = self._days_around(batch_df, -1, 0)
        delivery_partitions = self._days_around(batch_df, -1, 0, 1)
        parcel_keys_df = batch_df.select(*PARCEL_KEY).distinct()
        assignments_df = batch_df.filter(rules.has_status(rules.ASSIGNED)).drop(
            "status"
        )
        if self.assignments.exists:
            existing_df = self.assignments.read(
                assignment_partitions
            ).withColumnRenamed("assigned_time", "ctime")
            assignments_df = assignments_df.union(
                salted_lookup(
                    existing_df, parcel_keys_df, PARCEL_KEY, "left_semi"
                ).select(*assignments_df.columns)
            )
        deliveries_df = lookup(
            self.deliveries.read(delivery_partitions),
            parcel_keys_df,
            PARCEL_KEY,
            "left_semi",
        )
        with ScratchSpace(self.spark) as scratch:
            affected_df = scratch.save(assignments_df.distinct())
            matched_df = (
                join_next_event(
                    affected_df,
                    deliveries_df,
                    PARCEL_KEY,
                    "ctime",
                    DELIVERY_DEADLINE,
                    "delivered_time",
                )
                .withColumnRenamed("ctime", "assigned_time")
                .withColumn("is_missed", flag(isnull("delivered_time")))
            )
            replace_groups(
                self.assignments, parcel_keys_df, matched_df, assignment_partitions
            )

    def result(self) -> DataFrame:
        return self.assignments.read().drop("day")

    def _days_around(self, batch_df: DataFrame, *offsets: int) -> PartitionValues:
        offset_days = explode(array(*[date_add("day", offset) for offset in offsets]))
        return self.assignments.slices_of(batch_df.select(offset_days.alias("day")))


def stream_scan_dedup_ingest(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Ingest the scan feed into a table partitioned by day, deduplicating scans across replays and restarts."""
    return ScanIngest(spark, source, target).run(landing)


def stream_first_feeding(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert each parcel's earliest feeding record, updating the attribution when an earlier record arrives late."""
    return FirstFeeding(spark, source, target).run(landing)


def stream_parcel_latest_status(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert each parcel's latest station and status; late-arriving scans never overwrite newer data."""
    return LatestStatus(spark, source, target).run(landing)


def stream_assignment_delivery_match(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Match assignments with deliveries as both arrive, and flag those not delivered within twelve hours.

    An assignment is flagged as missed until a matching delivery event is processed, however late that event arrives.
    """
    return AssignmentMatch(spark, source, target).run(landing)
