"""SCD Type 2 history tables with validity intervals for point-in-time reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, trunc

from hubtally.functions.flags import all_not_null, flag
from hubtally.operators.merges import merge
from hubtally.operators.timeline import close_intervals, filter_run_starts
from hubtally.periods import FIRST_DAY
from hubtally.plans.roster.agencies import build_agency_intervals, get_agency_starts
from hubtally.sources.scratch import resolve_output_path
from hubtally.sources.tables import OutputTable
from hubtally.sources.warehouse import Source, read_table


class AgencyHistory:
    """Driver agency history in `<base_path>/history`, with invalid transfers in `<base_path>/quarantine`."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.table = OutputTable(spark, f"{base_path}/history", slice_by="quarter")
        self.quarantine = OutputTable(spark, f"{base_path}/quarantine")

    def merge(self, transfers: DataFrame) -> None:
        """Merge new or backdated transfers. Each closes or splits the interval it falls in."""
        rejected = transfers.filter(
            ~all_not_null("driver_id", "transfer_date")
        ).distinct()
        self.quarantine.append(
            rejected.subtract(self.quarantine.read())
            if self.quarantine.exists
            else rejected
        )
        merge(self.table, get_agency_starts(transfers), ["driver_id"], self._intervals)

    def read(self) -> DataFrame:
        """Return one row per driver and transfer date."""
        return self.table.read().drop("quarter")

    @staticmethod
    def _intervals(agency_starts: DataFrame) -> DataFrame:
        return build_agency_intervals(agency_starts).withColumns(
            {
                "is_current": flag(isnull("valid_to")),
                "quarter": trunc("valid_from", "quarter"),
            }
        )


class StatusHistory:
    """Account status history, with consecutive equal statuses collapsed into one validity interval."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = OutputTable(spark, path, slice_by="month")

    @property
    def latest_day(self) -> date | None:
        """The date of the latest merged snapshot (the high-water mark)."""
        day = self.table.notes.get("latest_day")
        return date.fromisoformat(day) if day else None

    def merge(self, snapshots: DataFrame) -> None:
        """Merge daily snapshots. None may predate `latest_day`, as intervals don't retain each snapshot date."""
        min_date, max_date = snapshots.select(
            F.min("grass_date"), F.max("grass_date")
        ).first()
        high_water_mark = self.latest_day
        if min_date and high_water_mark and min_date < high_water_mark:
            raise ValueError(
                f"the reload of {min_date} is older than the history, which reaches {high_water_mark}"
            )
        statuses = snapshots.filter(all_not_null("status")).selectExpr(
            "user_id", "grass_date AS valid_from", "status"
        )
        metadata = {"latest_day": max_date.isoformat()} if max_date else {}
        merge(self.table, statuses, ["user_id"], self._runs, **metadata)

    def read(self) -> DataFrame:
        """Return one row per account and status interval."""
        return self.table.read().drop("month")

    @staticmethod
    def _runs(statuses: DataFrame) -> DataFrame:
        daily_statuses = statuses.groupBy("user_id", "valid_from").agg(
            F.max("status").alias("status")
        )
        intervals = close_intervals(
            filter_run_starts(daily_statuses, ["status"], ["user_id"], "valid_from"),
            ["user_id"],
        )
        return intervals.selectExpr(
            "user_id",
            "valid_from",
            "valid_to",
            "status",
            "trunc(valid_from, 'month') AS month",
        )


def agency_history_merge(
    spark: SparkSession,
    source: Source,
    *,
    since: date = FIRST_DAY,
    target: str | None = None,
) -> DataFrame:
    """Merge new and backdated transfers into each driver's agency validity intervals.

    A new table gets an initial load of the transfers dated before `since`. An existing table merges all source
    transfers, since a backdated transfer can have any date.
    """
    transfers = read_table(spark, source, "agency_transfers")
    history = AgencyHistory(spark, resolve_output_path(spark, target, "agency_history"))
    if not history.table.exists:
        is_historical = flag(col("transfer_date") < since) == 1
        history.merge(transfers.filter(is_historical))
        transfers = transfers.filter(~is_historical)
    history.merge(transfers)
    return history.read()


def user_status_history_merge(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Merge daily account snapshots into a status history with validity intervals.

    An account missing from a snapshot keeps its previous status. A new table gets an initial load of all but the
    latest snapshot; an existing table reads only the snapshots dated on or after its `latest_day`.
    """
    snapshots = read_table(spark, source, "user_snapshots")
    history = StatusHistory(
        spark, resolve_output_path(spark, target, "user_status_history")
    )
    since = history.latest_day
    if since is None:
        since = snapshots.select(F.max("grass_date")).first()[0]
        history.merge(snapshots.filter(col("grass_date") < lit(since)))
    history.merge(snapshots.filter(col("grass_date") >= lit(since)))
    return history.read()
