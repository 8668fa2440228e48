"""Incrementally maintained exact distinct counts."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from hubtally import rules
from hubtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    to_partition_date,
    local_time,
    month_start,
    week_start,
)
from hubtally.functions.flags import all_not_null
from hubtally.operators.merges import insert_new, replace_groups
from hubtally.operators.skew import filter_by_keys, salted_lookup
from hubtally.periods import AS_OF, DASHBOARD_START
from hubtally.plans.lastmile.counts import BULKY_TYPE_BY_SIZE
from hubtally.plans.lastmile.detail import get_standard_orders
from hubtally.plans.lastmile.report import DELIVERED_COUNT_COLUMNS, DELIVERY_STEPS
from hubtally.plans.marketplace.accounts import (
    filter_good_standing,
    get_previous_day_snapshot,
)
from hubtally.plans.marketplace.orders import get_purchases
from hubtally.sources.scratch import ScratchSpace
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import Source, Tables
from hubtally.streaming.job import StreamJob


class IncrementalCountJob(StreamJob):
    """Store deduplicated facts in a state table partitioned by `day`, and re-aggregate the groups each batch affects.

    Selected rows and facts must include the `group` columns and the `day` derived from them. Facts must also include
    the non-null `identity` columns, which form the deduplication key within a group.
    """

    group: tuple[str, ...]
    identity: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self.ledger = OutputTable(spark, f"{self.folder}/ledger", slice_by="day")
        self.counts = OutputTable(spark, f"{self.folder}/counts", slice_by="week")

    @abstractmethod
    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Extract the facts to count from a micro-batch. Duplicates are allowed."""

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return the aggregate expressions to apply to each group's deduplicated facts."""

    def absorb(self, batch_df: DataFrame) -> None:
        days = self.ledger.slices_of(batch_df)
        insert_new(
            self.ledger, self.facts(batch_df), [*self.group, *self.identity], days
        )
        week = week_start("day").alias("week")
        keys_df = batch_df.select(*self.group).distinct()
        grouped = filter_by_keys(self.ledger.read(days), keys_df, "left_semi").groupBy(
            *self.group, week
        )
        replace_groups(
            self.counts,
            keys_df,
            grouped.agg(*self.measures()),
            self.counts.slices_of(batch_df.select(week)),
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("week")


class DriverDayCounts(IncrementalCountJob):
    """Count assigned and delivered parcels per driver and day."""

    group = ("status_date", "driver_id")
    identity = ("shipment_id", "measure")

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self._scratch = ScratchSpace(spark)
        self._sizes: DataFrame | None = None
        self._order_files: set[str] = set()

    def parcel_sizes(self) -> DataFrame:
        """Return each parcel's distinct sizes. The lookup is cached and rebuilt only when the order files change."""
        orders_df = get_standard_orders(self.tables)
        if (
            input_files := set(orders_df.inputFiles())
        ) != self._order_files or self._sizes is None:
            size = coalesce(
                *[
                    when(col("bulky_type") == code, name)
                    for name, code in BULKY_TYPE_BY_SIZE.items()
                ]
            )
            self._sizes = self._scratch.save(
                orders_df.select("shipment_id", size.alias("size")).distinct()
            )
            self._order_files = input_files
            self._scratch.discard(keep=1)
        return self._sizes

    def select(self, streams: Tables) -> DataFrame:
        step = coalesce(
            *[
                when(rules.has_status(codes), name)
                for name, codes in DELIVERY_STEPS.items()
            ]
        )
        scans_df = streams["tracking_log"].filter(
            rules.in_market()
            & rules.is_signed_in()
            & rules.has_status(rules.ASSIGNED + rules.DELIVERED)
        )
        return scans_df.withColumn("step", step).selectExpr(
            "grass_date AS status_date",
            "user_id AS driver_id",
            "grass_date AS day",
            "shipment_id",
            "step",
        )

    def facts(self, batch_df: DataFrame) -> DataFrame:
        sizes_df = filter_by_keys(
            self.parcel_sizes(), batch_df.select("shipment_id").distinct(), "left_semi"
        )
        joined_df = salted_lookup(batch_df, sizes_df, ["shipment_id"], "inner")
        # A parcel with no weight matches no count column, but still produces a row for its driver and day.
        return joined_df.selectExpr(
            *self.group, "day", "shipment_id", "concat_ws('_', step, size) AS measure"
        )

    def measures(self) -> list[Column]:
        return [
            count_if(col("measure") == name).alias(name)
            for name in DELIVERED_COUNT_COLUMNS
        ]


class DailyBuyersSellers(IncrementalCountJob):
    """Count distinct buyers in good standing and their sellers per day, across both sales channels."""

    feeds = ("marketplace_facts", "digital_orders")
    group = ("grass_date",)
    identity = ("measure", "id")

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | None = None,
        as_of: date = AS_OF,
    ) -> None:
        super().__init__(spark, source, target)
        self.as_of = as_of

    def select(self, streams: Tables) -> DataFrame:
        purchases_df = get_purchases(streams).filter(
            col("grass_date") >= DASHBOARD_START
        )
        return purchases_df.selectExpr(
            "grass_date", "grass_date AS day", "userid", "shopid"
        )

    def facts(self, batch_df: DataFrame) -> DataFrame:
        eligible_df = filter_good_standing(
            batch_df.distinct(),
            get_previous_day_snapshot(self.tables["user_snapshots"], self.as_of),
        )
        unpivot_expr = (
            "stack(2, 'daily_buyer', userid, 'daily_seller', shopid) AS (measure, id)"
        )
        return eligible_df.selectExpr("grass_date", "day", unpivot_expr).filter(
            all_not_null("id")
        )

    def measures(self) -> list[Column]:
        return [
            count_if(col("measure") == name).alias(name)
            for name in ("daily_buyer", "daily_seller")
        ]


class StationHourlyThroughput(IncrementalCountJob):
    """Count scans and distinct parcels per station and event-time hour."""

    unused_columns = ()
    group = ("station_id", "hour_start")
    identity = ("log_id",)

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self.late_scans = OutputTable(
            spark, f"{self.folder}/late_scans", slice_by="month"
        )

    def select(self, streams: Tables) -> DataFrame:
        scans_df = streams["tracking_log"].filter(
            rules.in_market() & all_not_null("content_station_id", "ctime")
        )
        # Derive lateness from the row's own timestamps. A watermark would make it depend on micro-batch boundaries.
        is_late = epoch_micros(
            "ingest_time"
        ) / MICROS_PER_SECOND - SECONDS_PER_DAY > col("ctime")
        return scans_df.withColumn(
            "hour", col("ctime") - pmod("ctime", lit(SECONDS_PER_HOUR))
        ).select(
            col("content_station_id").alias("station_id"),
            local_time("hour").alias("hour_start"),
            to_partition_date("hour").alias("day"),
            "log_id",
            "shipment_id",
            when(is_late, struct(*scans_df.columns)).alias("late"),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        late_df = (
            batch_df.filter(all_not_null("late.ctime"))
            .select("late.*")
            .withColumn("month", month_start("grass_date"))
        )
        insert_new(self.late_scans, late_df, ["log_id"])
        super().absorb(batch_df.filter(isnull("late.ctime")))

    def facts(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.drop("late")

    def measures(self) -> list[Column]:
        return [
            count("*").alias("scans"),
            count_distinct("shipment_id").alias("parcels"),
        ]


def stream_driver_day_counts(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update each driver's daily counts of assigned and delivered parcels as scans arrive.

    Only parcels with a standard order are counted, split by weight class. A late-arriving scan updates the counts
    for its event date.
    """
    return DriverDayCounts(spark, source, target).run(landing)


def stream_daily_buyers_sellers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update the dashboard's daily buyer and seller counts from the marketplace and digital feeds.

    A buyer's account status is checked when the purchase arrives. Restating past days is left to the batch dashboard.
    """
    return DailyBuyersSellers(spark, source, target, as_of).run(landing)


def stream_station_hourly_throughput(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally count scans and distinct parcels per station and event-time hour.

    Scans ingested more than a day after their event time are written to `<target>/late_scans` instead.
    """
    return StationHourlyThroughput(spark, source, target).run(landing)
