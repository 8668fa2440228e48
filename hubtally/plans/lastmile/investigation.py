"""Diagnostics for duplicate driver-days and attribute changes in the productivity table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hubtally.operators.changes import flag_duplicates, tag_changes
from hubtally.periods import FIRST_DAY, LAST_DAY
from hubtally.plans.lastmile.detail import ATTRIBUTE_COLUMNS
from hubtally.plans.lastmile.report import lastmile_productivity_report
from hubtally.plans.roster.changes import CHANGE_FLAGS
from hubtally.sources.scratch import resolve_output_path
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source


def productivity_change_investigation(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    target: str | None = None,
) -> DataFrame:
    """Publish the productivity table, then flag duplicate driver-days and attribute changes per driver name.

    The two tables are written to `<target>/productivity` and `<target>/tagged`; the latter is returned.
    """
    base_path = resolve_output_path(spark, target, "productivity_investigation")
    report = lastmile_productivity_report(
        spark,
        source,
        first_day=first_day,
        last_day=last_day,
        target=f"{base_path}/productivity",
    )
    flagged = flag_duplicates(
        report.select(*ATTRIBUTE_COLUMNS), ["status_date", "driver_id"]
    )
    tagged = tag_changes(flagged, "driver_name", ATTRIBUTE_COLUMNS, CHANGE_FLAGS)
    return publish(
        tagged.drop(*[f"prev_{column}" for column in CHANGE_FLAGS.values()]),
        f"{base_path}/tagged",
    )
