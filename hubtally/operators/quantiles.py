"""Exact quantiles of groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from hubtally.functions.flags import any_of, flag
from hubtally.operators.joins import lookup

_BIN_BITS = 16


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `size`, `smallest`, `greatest` and `percentiles` per group for a non-null integer column.

    Percentiles use the nearest-rank method: the smallest value with at least that share of the group at or below it.
    Each entry in `count_conditions` is a predicate on the value and adds a count of the matching rows.

    A coarse histogram locates the bin containing each percentile, and only those bins are ranked. Both windows are
    bounded: a bin has at most 65,536 distinct values, and 65,536 bins cover 136 years of seconds.
    """
    count_conditions = count_conditions or {}
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    value_counts = value_counts.withColumn("_bin", shiftright(value_col, _BIN_BITS))
    bins = value_counts.groupBy(*keys, "_bin").agg(
        F.sum("_rows").alias("_in_bin"),
        F.min(value_col).alias("smallest"),
        F.max(value_col).alias("greatest"),
        *[
            F.sum(flag(condition) * col("_rows")).alias(name)
            for name, condition in count_conditions.items()
        ],
    )

    cumulative_window = Window.partitionBy(*keys).orderBy("_bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_aggs = {
        "size": F.sum("_in_bin"),
        "smallest": F.min("smallest"),
        "greatest": F.max("greatest"),
    }
    group_aggs |= {name: F.sum(name) for name in count_conditions}
    histogram = bins.withColumns(
        {name: agg.over(group_window) for name, agg in group_aggs.items()}
        | {"_below": F.sum("_in_bin").over(cumulative_window) - col("_in_bin")}
    )

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= col("size") * percentile

    rank_offset = col("_below")
    target_bins = histogram.filter(
        any_of(
            ~reaches_percentile(rank_offset, p)
            & reaches_percentile(rank_offset + col("_in_bin"), p)
            for p in percentiles.values()
        )
    )
    ranked_df = lookup(
        value_counts, target_bins, [*keys, "_bin"], "inner", nulls_match=True
    ).withColumn(
        "_rank",
        rank_offset
        + F.sum("_rows").over(Window.partitionBy(*keys, "_bin").orderBy(value_col)),
    )
    return ranked_df.groupBy(*keys, *group_aggs).agg(
        *[
            F.min(when(reaches_percentile(col("_rank"), p), col(value_col))).alias(name)
            for name, p in percentiles.items()
        ]
    )
