"""Duplicate key and attribute change detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnotnull, least, lit

from hubtally.functions.flags import flag, null_to_zero
from hubtally.operators.joins import lookup
from hubtally.operators.sequences import SequenceWindow
from hubtally.operators.skew import salted_lookup, split_hot_keys


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], output_col: str = "is_duplicate"
) -> DataFrame:
    """Add a flag that is 1 on every row whose keys occur more than once, using null-safe equality.

    Only the keys are aggregated and only duplicates are joined back, so full rows aren't shuffled as long as
    duplicates are rare, and no single task has to process all rows of a key.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("_size"))
    duplicate_keys = key_counts.filter(col("_size") > 1).select(
        *keys, lit(1).alias(output_col)
    )
    return salted_lookup(
        df.drop(output_col), duplicate_keys, keys, nulls_match=True
    ).withColumn(output_col, null_to_zero(output_col))


def tag_changes(
    df: DataFrame,
    entity_col: str,
    order_by: Sequence[str],
    tracked_cols: Mapping[str, str],
) -> DataFrame:
    """Flag values that differ from the previous row of the same entity.

    `tracked_cols` maps flag names to columns. Adds `prev_<column>`; the flag, 1 if both values are non-null
    and differ; and `<flag>_all`, 1 on all rows of a non-null entity that has at least one flagged row.
    """
    sequence_window = SequenceWindow(
        [entity_col], order_by, previous=list(tracked_cols.values())
    )
    change_flags = {
        name: expr(f"IF(`prev_{column}` <> `{column}`, 1, 0)")
        for name, column in tracked_cols.items()
    }
    has_entity = flag(isnotnull(entity_col))
    any_change_aggs = {
        f"{name}_all": F.max(least(name, has_entity)) for name in tracked_cols
    }

    regular_df, hot_df = split_hot_keys(df, [entity_col])
    entity_window = Window.partitionBy(entity_col)
    tagged_df = sequence_window.in_one_window(regular_df).withColumns(change_flags)
    tagged_df = tagged_df.withColumns(
        {name: agg.over(entity_window) for name, agg in any_change_aggs.items()}
    )
    if hot_df is None:
        return tagged_df

    tagged_hot_df = sequence_window.in_ranges(hot_df).withColumns(change_flags)
    hot_key_flags = tagged_hot_df.groupBy(entity_col).agg(
        *[agg.alias(name) for name, agg in any_change_aggs.items()]
    )
    return tagged_df.unionByName(
        lookup(tagged_hot_df, broadcast(hot_key_flags), [entity_col], nulls_match=True)
    )
