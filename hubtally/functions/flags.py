"""Flags and categories derived from other columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def exceeds(column: str, threshold: float) -> Column:
    """Return 1 if the value exceeds `threshold`, 0 if it doesn't, and null if it is null."""
    return (col(column) > threshold).cast("int")


def recode(column: str, categories: Mapping[str, Sequence[str]]) -> Column:
    """Map each value to its category name, leaving unmapped values unchanged."""
    value = col(column)
    return coalesce(
        *[when(value.isin(*members), name) for name, members in categories.items()],
        value,
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all `columns` are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return reduce(operator.add, [isnull(column).cast("int") for column in columns])


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))
