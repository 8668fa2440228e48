"""Reporting periods and default dates for jobs."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col

from hubtally.functions.clock import UTC_OFFSET_SECONDS

FIRST_DAY = date(2024, 10, 1)
LAST_DAY = date(2024, 10, 15)
AS_OF = date(2022, 4, 1)
DASHBOARD_START = date(2022, 1, 1)


def today() -> date:
    """Return the current date in the market's time zone, regardless of the host's time zone."""
    return datetime.now(timezone(timedelta(seconds=UTC_OFFSET_SECONDS))).date()


def parse_day(text: str) -> date:
    """Parse an ISO date, `today`, `yesterday`, or a relative date such as `today-7`."""
    if relative_match := re.fullmatch(
        r"today(-\d+)?", "today-1" if text == "yesterday" else text
    ):
        return today() + timedelta(days=int(relative_match[1] or 0))
    return date.fromisoformat(text)


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def __str__(self) -> str:
        return f"{self.first_day}/{self.last_day}"

    @classmethod
    def half_month(cls, day: date) -> Period:
        """Return the half-month containing `day`: days 1 to 15, or day 16 to month end."""
        if day.day <= 15:
            return cls(day.replace(day=1), day.replace(day=15))
        return cls(
            day.replace(day=16),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    def holds(self, date_col: str) -> Column:
        """Return whether the date in `date_col` falls within the period."""
        return col(date_col).between(self.first_day, self.last_day)
