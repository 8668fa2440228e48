"""Aggregations that use map-side combining to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct

from hubtally.functions.flags import flag, null_count


def count_distinct_where(
    df: DataFrame, keys: Sequence[str], value_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the distinct non-null values of `value_col` per group among the rows matching each condition.

    Multiple `count_distinct` calls would each shuffle a copy of the input. This shuffles each value once,
    with one flag per condition. Groups that match no condition are retained with counts of 0.
    """
    flags = [
        F.max(flag(condition)).alias(name) for name, condition in conditions.items()
    ]
    counts = [
        expr(f"count_if(`{name}` = 1 AND `{value_col}` IS NOT NULL) AS `{name}`")
        for name in conditions
    ]
    return df.groupBy(*keys, value_col).agg(*flags).groupBy(*keys).agg(*counts)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`, breaking ties on the remaining columns. Nulls sort lowest."""
    return _select_row_per_key(df, keys, F.max(_ordering_struct(df, keys, order_by)))


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by `order_by`, breaking ties on the remaining columns. Nulls sort lowest."""
    return _select_row_per_key(df, keys, F.min(_ordering_struct(df, keys, order_by)))


def most_complete_row(columns: Sequence[str]) -> Column:
    """Build an aggregate that selects `columns` from the row with the fewest nulls, breaking ties by sort order."""
    return min_by(struct(*columns), struct(null_count(columns), nulls_last(columns)))


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a sort key that orders rows ascending by `columns`, with nulls last in each."""
    return expr(
        "struct({})".format(
            ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
        )
    )


def _ordering_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    return struct(
        *order_by, *[name for name in df.columns if name not in (*keys, *order_by)]
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(row_agg.alias("_winner")).select(*columns)
