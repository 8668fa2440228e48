"""Idempotent batch inserts and upserts into published tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    every,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from hubtally.functions.flags import all_not_null
from hubtally.operators.joins import lookup
from hubtally.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_ROWS_CONF,
    get_shuffle_partitions,
)
from hubtally.sources.scratch import ScratchSpace
from hubtally.sources.tables import PartitionValues, OutputTable

# Each task sorts a whole range partition. At a few hundred bytes per row, this is about 100 MB.
_ROWS_PER_RANGE = 250_000


def insert_new(
    table: OutputTable,
    batch: DataFrame,
    keys: Sequence[str],
    partitions: PartitionValues | None = None,
) -> PartitionValues:
    """Append one row for each key in `batch` that isn't in the table, and return the batch's partition values.

    Keys must be non-null, and rows with equal keys must share a partition. Only the key columns of the batch's
    `partitions` are read, so the cost doesn't grow with the table's history. Pass them to avoid computing them.
    """
    partitions = table.slices_of(batch) if partitions is None else partitions
    dedup_cols = list(dict.fromkeys([table.slice_by, *keys]))
    existing_keys = (table.read(partitions) if table.exists else batch.limit(0)).select(
        *dedup_cols
    )
    # Profiling the keys shuffles them, which is only worthwhile if they make up less than half of a row.
    is_wide = len(batch.columns) > 2 * len(dedup_cols)
    if is_wide and (
        num_ranges := _estimate_range_partitions(
            batch.select(*dedup_cols).union(existing_keys), keys, table.slice_by
        )
    ):
        table.append(
            _range_partitioned_new_rows(batch, existing_keys, num_ranges), arranged=True
        )
    else:
        new_rows = batch.dropDuplicates(list(keys)).join(
            existing_keys.select(*keys), list(keys), "left_anti"
        )
        table.append(new_rows.select(*batch.columns))
    return partitions


def _estimate_range_partitions(
    df: DataFrame, keys: Sequence[str], slice_by: str
) -> int | None:
    """Return the number of range partitions needed for `df`, or None if its keys don't suit range partitioning.

    Each key must belong to one non-null date partition, so its rows land in the same range, and must fit in a task.
    """
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    in_one_partition = every(all_not_null(slice_by, *keys)) & (
        F.min(slice_by) == F.max(slice_by)
    )
    key_stats = df.groupBy(*keys).agg(
        in_one_partition.alias("_in_one_slice"), count("*").alias("_rows")
    )
    is_eligible = col("_in_one_slice") & (col("_rows") < hot_key_threshold)
    num_ineligible, total_rows = key_stats.agg(
        count_if(~is_eligible), F.sum("_rows")
    ).first()
    return None if num_ineligible else math.ceil((total_rows or 1) / _ROWS_PER_RANGE)


def _range_partitioned_new_rows(
    batch: DataFrame, existing_keys: DataFrame, num_ranges: int
) -> DataFrame:
    """Return one `batch` row per partition value and key not in `existing_keys`, range-partitioned on those columns.

    A single shuffle deduplicates the batch, excludes existing keys and clusters the rows for writing: a small table
    partition goes to one or two tasks, and a large one is spread over many. Large batches use `num_ranges` tasks.
    """
    dedup_cols = existing_keys.columns
    combined_df = batch.unionByName(
        existing_keys.withColumn("_is_stored", lit(True)), allowMissingColumns=True
    )
    dedup_window = Window.partitionBy(*dedup_cols).orderBy(asc_nulls_last("_is_stored"))
    is_new = (row_number().over(dedup_window) == 1) & isnull("_is_stored")
    # An explicit partition count would prevent Spark from coalescing the partitions of a small batch.
    is_large = num_ranges > get_shuffle_partitions(batch.sparkSession)
    partitioned_df = (
        combined_df.repartitionByRange(num_ranges, *dedup_cols)
        if is_large
        else combined_df.repartitionByRange(*dedup_cols)
    )
    return (
        partitioned_df.withColumn("_is_new", is_new)
        .filter("_is_new")
        .select(*batch.columns)
    )


def replace_groups(
    table: OutputTable,
    group_keys: DataFrame,
    df: DataFrame,
    partitions: PartitionValues,
) -> None:
    """Within `partitions`, replace the existing rows that match the distinct `group_keys` with `df`."""
    if table.exists:
        df = lookup(
            table.read(partitions), group_keys, group_keys.columns, "left_anti"
        ).unionByName(df)
    table.replace_slices(df, partitions)


def merge(
    table: OutputTable,
    batch: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    **notes: Any,
) -> None:
    """Upsert `batch` by applying `merge_fn` to the union of the batch and the existing rows with matching keys.

    `merge_fn` takes rows with the batch's schema and returns distinct rows with the table's, which is a superset.
    Existing rows are located by scanning only the key columns, and only partitions with changes are rewritten.
    """
    if not table.exists:
        table.replace(merge_fn(batch), **notes)
        return
    with ScratchSpace(table.spark) as scratch:
        # Materialise the keys so Spark knows their size and can broadcast them instead of shuffling the table.
        batch_keys = scratch.save(batch.select(*keys).distinct())

        def read_existing(partitions: PartitionValues | None, how: str) -> DataFrame:
            return lookup(
                table.read(partitions), batch_keys, keys, how, nulls_match=True
            )

        matched_partitions = table.slices_of(
            batch_keys if table.slice_by in keys else read_existing(None, "left_semi")
        )
        before = read_existing(matched_partitions, "left_semi")
        after = scratch.save(merge_fn(before.select(*batch.columns).unionByName(batch)))
        changed_partitions = _find_changed_slices(table, before, after)
        table.replace_slices(
            read_existing(changed_partitions, "left_anti").unionByName(
                after.filter(_in_slices(table, changed_partitions))
            ),
            changed_partitions,
            **notes,
        )


def _find_changed_slices(
    table: OutputTable, before: DataFrame, after: DataFrame
) -> PartitionValues:
    """The slices in which two sets of distinct rows differ. The hashes of rows that both have cancel out."""
    row_hash = xxhash64(*before.columns, *map(isnull, before.columns))
    checksums = (
        before.unionByName(after)
        .groupBy(table.slice_by)
        .agg(bit_xor(row_hash).alias("balance"))
    )
    return [
        row[0]
        for row in checksums.filter("balance <> 0")
        .select(col(table.slice_by).cast("string"))
        .collect()
    ]


def _in_slices(table: OutputTable, partitions: PartitionValues) -> Column:
    return coalesce(col(table.slice_by).cast("string"), lit("")).isin(
        [value or "" for value in partitions]
    )
