"""Joins and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from hubtally.functions.flags import all_not_null


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup table with few rows per join key.

    Spark broadcasts `other` if its measured size is small, and otherwise splits skewed partitions of
    `rows`. That skew join optimization requires both sides to be shuffled for the join itself, which isn't
    the case when one side was just grouped by the same keys. Null-safe equality partitions by different
    expressions than any grouping does, so using it keeps the optimization available.
    """
    if not nulls_match:
        other = other.filter(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            rows = rows.filter(all_not_null(*keys))
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def flag_membership(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    output_col: str,
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add a boolean `output_col` indicating whether the row's keys exist in `members`. Null keys never match."""
    member_flags = members.select(*keys).distinct().withColumn(output_col, lit(True))
    return join_fn(rows, member_flags, keys).withColumn(
        output_col, isnotnull(output_col)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
