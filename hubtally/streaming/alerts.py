"""Streaming alerts on the roster feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hubtally.functions.clock import month_start
from hubtally.functions.flags import all_not_null
from hubtally.operators.merges import merge
from hubtally.operators.sequences import SequenceWindow
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import Source, Tables
from hubtally.streaming.job import StreamJob

# Values the roster uses for a missing driver name.
PLACEHOLDER_NAMES = ("", "N/A")


class DriverIdAlerts(StreamJob):
    """Track each driver name's IDs in first-seen order. Every ID after the first produces an alert."""

    feeds = ("driver_days",)

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None = None
    ) -> None:
        super().__init__(spark, source, target)
        self.alerts = OutputTable(spark, f"{self.folder}/alerts", slice_by="month")

    def select(self, streams: Tables) -> DataFrame:
        roster_df = streams["driver_days"].filter(
            all_not_null("driver_id", "status_date")
            & ~col("driver_name").isin(*PLACEHOLDER_NAMES)
        )
        return roster_df.selectExpr(
            "driver_name", "driver_id", "status_date AS first_date"
        )

    def absorb(self, batch_df: DataFrame) -> None:
        merge(self.alerts, batch_df, ["driver_name"], self._succession)

    def result(self) -> DataFrame:
        return self.alerts.read().filter(all_not_null("prev_driver_id")).drop("month")

    @staticmethod
    def _succession(roster_df: DataFrame) -> DataFrame:
        first_seen_df = roster_df.groupBy("driver_name", "driver_id").agg(
            F.min("first_date").alias("first_date")
        )
        window = SequenceWindow(
            ["driver_name"], ["first_date", "driver_id"], previous=["driver_id"]
        )
        return window.over(first_seen_df).withColumn("month", month_start("first_date"))


def stream_driver_id_alerts(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Emit an alert when a known driver name appears in the roster with a new ID.

    Reverting to a previously seen ID does not trigger an alert. Late-arriving rows update or retract earlier alerts.
    """
    return DriverIdAlerts(spark, source, target).run(landing)
