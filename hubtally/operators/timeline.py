"""Operators for tables with at most one row per key and day.

This grain makes window functions safe from skew: however hot a key was in the source, its window partition
has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from hubtally.operators.joins import lookup


def daily_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date. Without keys, the table must have one row per day."""
    return Window.partitionBy(*keys).orderBy(asc_nulls_last(date_col))


def running_total(value: Column | str, keys: Sequence[str], date_col: str) -> Column:
    """Return the cumulative sum of `value` per key, up to and including the current row."""
    return F.sum(value).over(
        daily_window(keys, date_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )


def is_run_start(
    value_cols: Sequence[str], keys: Sequence[str], date_col: str
) -> Column:
    """Return whether this is a key's first row or `value_cols` differ from its previous row (null-safe)."""
    state = struct(*value_cols)
    return ~state.eqNullSafe(lag(state).over(daily_window(keys, date_col)))


def filter_run_starts(
    df: DataFrame, value_cols: Sequence[str], keys: Sequence[str], date_col: str
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal `value_cols`."""
    return (
        df.withColumn("_starts", is_run_start(value_cols, keys, date_col))
        .filter("_starts")
        .drop("_starts")
    )


def close_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set `valid_to` to the key's next `valid_from`. It is exclusive, and null for the last interval."""
    return df.withColumn(
        "valid_to", lead("valid_from").over(daily_window(keys, "valid_from"))
    )


def join_as_of(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "left",
) -> DataFrame:
    """Join `df`, which may have any grain, on `keys` to the validity intervals that contain its `date_col`."""
    has_started = col("valid_from") <= col(date_col)
    not_expired = isnull("valid_to") | (col(date_col) < col("valid_to"))
    return lookup(df, intervals, keys, how, condition=has_started & not_expired)


def forward_fill_days(
    df: DataFrame, keys: Sequence[str], date_col: str, until: Column | None = None
) -> DataFrame:
    """Forward-fill each key's missing days, extending its last row through `until` if given.

    The boolean column `is_filled` distinguishes filled rows from the original ones.
    """
    end_date = coalesce(
        date_sub(lead(date_col).over(daily_window(keys, date_col)), 1),
        date_col if until is None else until,
    )
    spans = df.withColumn("_span", greatest(datediff(end_date, date_col), lit(0)))
    exploded = spans.withColumn("_offset", explode(sequence(lit(0), "_span")))
    filled = exploded.withColumns(
        {date_col: date_add(date_col, "_offset"), "is_filled": col("_offset") > 0}
    )
    return filled.drop("_span", "_offset")
