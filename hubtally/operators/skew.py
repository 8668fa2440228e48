"""Hot key detection and salting for skewed joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DatetimeType, IntegralType, StringType, StructType

from hubtally.operators.joins import lookup

# Session config: the minimum row count for a key to be considered hot.
HOT_KEY_ROWS_CONF = "spark.hubtally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum number of keys that `filter_by_keys` will broadcast.
MAX_BROADCAST_KEYS = 100_000

_PROBED_ROWS_PER_HOT_KEY = 100
# Salts are hash-partitioned, so using many per task balances the load.
_SALTS_PER_TASK = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys of `rows` with a broadcast hint, or None if there are none.

    A key is hot if it reaches the row threshold and has more rows than the average shuffle partition, so there
    are fewer hot keys than partitions. Counts are estimated from a sample of the key columns. The estimate only
    affects the execution strategy, never which rows are processed.
    """
    hot_keys = _probe_hot_keys(rows, keys, fan_out=1)
    return (
        broadcast(rows.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def find_hot_values(rows: DataFrame, key: str, fan_out: int) -> list[Any]:
    """Return the hot values of column `key`, assuming a join expands each row into `fan_out` rows."""
    return _probe_hot_keys(rows, [key], fan_out)[key].to_pylist()


def _probe_hot_keys(rows: DataFrame, keys: Sequence[str], fan_out: int) -> pa.Table:
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _PROBED_ROWS_PER_HOT_KEY / min_rows)

    sample = rows.select(*keys).sample(fraction=fraction, seed=0)
    key_counts = sample.groupingSets([keys, []], *keys).agg(
        F.count("*").alias("_size"), grouping_id().alias("_is_total")
    )
    # The total sample count sorts first, followed by the counts of the most frequent keys.
    candidates = key_counts.filter(col("_size") >= min_rows * fraction / fan_out)
    top_keys = (
        candidates.orderBy(desc("_size"), desc("_is_total"))
        .limit(num_partitions)
        .toArrow()
    )
    counts = top_keys["_size"].to_pylist()
    num_hot_keys = sum(count * num_partitions > counts[0] for count in counts[1:])
    return top_keys.select(list(keys)).slice(1, num_hot_keys)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular-key rows and hot-key rows. The latter is None if there are no hot keys."""
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows, None
    return (
        lookup(rows, hot_keys, keys, "left_anti", nulls_match=True),
        lookup(rows, hot_keys, keys, "left_semi", nulls_match=True),
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, a chain of aggregations that must all group by at least `keys` and tolerate skew.

    Regular-key rows are repartitioned once up front, so their aggregations need no further shuffle.
    """
    regular_rows, hot_rows = split_hot_keys(rows, keys)
    result = aggregate(regular_rows.repartition(*keys))
    return result if hot_rows is None else result.unionByName(aggregate(hot_rows))


def salted_lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a salted `lookup` on unaggregated source rows, which may contain many exact duplicates.

    Spark detects skew by compressed partition size, and duplicates compress so well that it misses them. Hot-key
    rows are therefore salted by a hash of their values plus their source partition ID, which spreads duplicates,
    and the matching rows of `other` are replicated for each salt. This reads all columns of `rows`, so select the
    required columns first.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return lookup(rows, other, keys, how, nulls_match=nulls_match)
    salt_counts = hot_keys.withColumn(
        "_salts", lit(get_shuffle_partitions(rows.sparkSession))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, salt_counts, keys, nulls_match=True)
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salt_hash = (
        F.hash(lit(0), *_deterministic_columns(rows.schema)).cast("bigint")
        + spark_partition_id()
    )
    salted = add_salt(
        rows,
        when(isnotnull("_salts"), pmod(salt_hash, num_salts).cast("int")).otherwise(0),
    )
    replicated = add_salt(other, explode(sequence(lit(0), num_salts - 1)))
    return lookup(
        salted, replicated, [*keys, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def _deterministic_columns(
    schema: StructType, parent: Column | None = None
) -> Iterator[Column]:
    """Yield the string, datetime and integer fields. Float sums and collected lists can change on task retry."""
    for field in schema:
        column = (
            col("`" + field.name.replace("`", "``") + "`")
            if parent is None
            else parent.getField(field.name)
        )
        if isinstance(field.dataType, StructType):
            yield from _deterministic_columns(field.dataType, column)
        elif isinstance(field.dataType, (StringType, DatetimeType, IntegralType)):
            yield column


def join_distinct(
    rows: DataFrame, other: DataFrame, key: str, hot_values: Sequence[Any]
) -> DataFrame:
    """Deduplicate `rows` and join to `other`, already grouped by `key`, typically shuffling each side once.

    Rows whose key is in `hot_values` are salted across all partitions by a hash of their columns, and the matching
    rows of `other` are replicated for each salt.
    """
    rows = rows.filter(col(key).isNotNull())
    if not hot_values:
        return rows.repartition(key).distinct().join(other, key)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = when(
        col(key).isin(*hot_values), _SALTS_PER_TASK * num_partitions
    ).otherwise(1)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce partitions based on the join's small input size.
        return df.withColumn("_salt", salt).repartition(num_partitions, key, "_salt")

    # Deduplicate before salting, since exact duplicates would all get the same salt.
    salted = salt_and_repartition(
        rows.distinct(), pmod(F.hash(*rows.columns), num_salts)
    )
    return salted.join(
        salt_and_repartition(other, explode(sequence(lit(0), num_salts - 1))),
        [key, "_salt"],
    ).drop("_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `rows` with a `left_semi` or `left_anti` join to distinct `keys`, broadcasting small key sets.

    This avoids shuffling `rows`. Spark would only detect a small key set after shuffling both sides.
    """
    collected_keys = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected_keys.num_rows > MAX_BROADCAST_KEYS:
        return salted_lookup(rows, keys, keys.columns, how)
    return lookup(
        rows,
        broadcast(rows.sparkSession.createDataFrame(collected_keys, keys.schema)),
        keys.columns,
        how,
    )
