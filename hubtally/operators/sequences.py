"""Skew-tolerant lag, lead, running sums and next-event joins.

A window function sends all rows of a key to one task. That is the cheapest plan, so it is used for regular keys.
Hot keys are instead range-partitioned and processed in parallel, and a summary table with one row per
range carries values across the partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from hubtally.functions.flags import null_to_zero
from hubtally.operators.joins import lookup
from hubtally.operators.skew import (
    salted_lookup,
    get_shuffle_partitions,
    split_hot_keys,
)
from hubtally.sources.scratch import materialise

# Ranges are hash-partitioned across tasks, so using several per task balances the load.
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class SequenceWindow:
    """A window partitioned by `keys` and sorted ascending by `order`, nulls last. Null keys form a partition too.

    Adds `prev_<c>` (lag) for each column in `previous`, `next_<c>` (lead) for each in `following`, and `running_<c>`
    (cumulative sum including the current row) for each in `running`. Columns in `running` must be non-null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    previous: Sequence[str] = ()
    following: Sequence[str] = ()
    running: Sequence[str] = ()

    def over(self, df: DataFrame, *, distinct: bool = False) -> DataFrame:
        """Add the window columns, handling hot keys separately. If `distinct` is set, deduplicate rows first."""
        regular_df, hot_df = split_hot_keys(df, self.keys)
        # Repartition by key first so that deduplication and the window share one shuffle.
        windowed_df = self.in_one_window(
            regular_df.repartition(*self.keys).distinct() if distinct else regular_df
        )
        if hot_df is None:
            return windowed_df
        return windowed_df.unionByName(
            self.in_ranges(hot_df.distinct() if distinct else hot_df)
        )

    def in_one_window(self, df: DataFrame) -> DataFrame:
        """Add the window columns for keys that each fit in a single task."""
        window = Window.partitionBy(*self.keys).orderBy(*self._ascending())
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {f"prev_{name}": lag(name).over(window) for name in self.previous}
            | {f"next_{name}": lead(name).over(window) for name in self.following}
            | {
                f"running_{name}": F.sum(name).over(cumulative_window)
                for name in self.running
            }
        )

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Add the window columns for the few hot keys found by `split_hot_keys`, regardless of their row count."""
        indexed_df = self._place(df)
        range_window = replace(self, keys=[*self.keys, "_range"], order=["_position"])
        # Small enough to broadcast: one row per range, plus one for each key that starts inside a range.
        boundaries = broadcast(self._handover(indexed_df))
        windowed_df = lookup(
            range_window.in_one_window(indexed_df),
            boundaries,
            range_window.keys,
            nulls_match=True,
        )

        def fill_boundary(
            boundary_col: str, adjacent_col: str, local_col: str
        ) -> Column:
            return when(
                col("_position") == col(boundary_col), col(adjacent_col)
            ).otherwise(col(local_col))

        corrected_df = windowed_df.withColumns(
            {
                f"prev_{c}": fill_boundary(
                    "_edge.first", f"_edge.prev_last_{c}", f"prev_{c}"
                )
                for c in self.previous
            }
            | {
                f"next_{c}": fill_boundary(
                    "_edge.last", f"_edge.next_first_{c}", f"next_{c}"
                )
                for c in self.following
            }
            | {
                f"running_{c}": col(f"running_{c}") + col(f"_edge.before_{c}")
                for c in self.running
            }
        )
        return corrected_df.drop("_range", "_position", "_edge")

    def _ascending(self) -> list[Column]:
        return [asc_nulls_last(f"`{name}`") for name in self.order]

    def _place(self, df: DataFrame) -> DataFrame:
        """Range-partition and index the rows in order, materialising them so task retries can't change the indices."""
        num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        sort_cols = [*self.keys, *self._ascending()]
        # Break ties on the input partition ID so that a large group of equal rows can span several ranges.
        partitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(num_ranges, *sort_cols, "_origin")
        index_cols = {
            "_range": spark_partition_id(),
            "_position": monotonically_increasing_id(),
        }
        return materialise(
            partitioned_df.drop("_origin")
            .sortWithinPartitions(*sort_cols)
            .withColumns(index_cols)
        )

    def _handover(self, indexed_df: DataFrame) -> DataFrame:
        """Build the `_edge` struct per key and range: boundary positions, adjacent values and running sum offsets."""
        range_stats = indexed_df.groupBy(*self.keys, "_range").agg(
            struct(
                F.min("_position").alias("first"),
                F.max("_position").alias("last"),
                *[max_by(c, "_position").alias(f"last_{c}") for c in self.previous],
                *[min_by(c, "_position").alias(f"first_{c}") for c in self.following],
                *[F.sum(c).alias(f"sum_{c}") for c in self.running],
            ).alias("_ends")
        )
        window = Window.partitionBy(*self.keys).orderBy("_range")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        boundary = struct(
            "_ends.first",
            "_ends.last",
            *[
                lag(f"_ends.last_{c}").over(window).alias(f"prev_last_{c}")
                for c in self.previous
            ],
            *[
                lead(f"_ends.first_{c}").over(window).alias(f"next_first_{c}")
                for c in self.following
            ],
            *[
                null_to_zero(F.sum(f"_ends.sum_{c}").over(preceding_window)).alias(
                    f"before_{c}"
                )
                for c in self.running
            ],
        )
        return range_stats.select(*self.keys, "_range", boundary.alias("_edge"))


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the time of the key's first event 0 to `tolerance` seconds after each row, or null if none.

    This is a forward as-of join. A range join would pair every row of a hot key with every nearby event, so both
    sides are instead merged into one timeline of distinct seconds, bucketed to at most `2 * tolerance` per window.
    """
    bucket = floor(col(time_col) / tolerance)
    query_times = df.select(
        *keys, time_col, bucket.alias("_slot"), lit(False).alias("_is_event")
    )
    event_times = events.select(
        *keys, time_col, explode(array(bucket - 1, bucket)), lit(True)
    )
    timeline = (
        query_times.union(event_times)
        .groupBy(*keys, "_slot", time_col)
        .agg(
            expr("bool_or(_is_event) AS _has_event"),
            expr("bool_or(NOT _is_event) AS _is_asked"),
        )
    )
    descending_window = Window.partitionBy(*keys, "_slot").orderBy(desc(time_col))
    next_events = timeline.withColumn(
        output_col,
        F.min(when(col("_has_event"), col(time_col))).over(descending_window),
    )
    matches = next_events.filter(
        col("_is_asked") & (col(output_col) - col(time_col) <= tolerance)
    )
    return salted_lookup(
        df, matches.select(*keys, time_col, output_col), [*keys, time_col]
    )
