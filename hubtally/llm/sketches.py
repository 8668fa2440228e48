"""Mergeable quantile sketches with a relative error bound, stored as plain DataFrame rows.

A sketch counts values in buckets whose boundaries grow geometrically (Masson et al., "DDSketch", 2019). Sketches are
merged by summing their counts, so the result is independent of partitioning, and stored sketches of earlier data can
be merged with new ones. Fewer than 1,500 buckets cover the range from 10^-4 to 10^9.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, log, sign, when

RELATIVE_ERROR = 0.01

# Smaller values are treated as zero.
MIN_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative `value_col` per key, as `keys`, `bucket` and `count`. Nulls are ignored."""
    log_index = ceil(log(col(value_col) / MIN_VALUE) / math.log(_BUCKET_GROWTH_FACTOR))
    bucket = when(col(value_col) > MIN_VALUE, log_index).otherwise(0).alias("bucket")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return `count` and `quantiles` per key: the smallest value whose CDF reaches each of the `probabilities`."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = (
        2
        * MIN_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
        / (1 + _BUCKET_GROWTH_FACTOR)
    )
    with_cdf = merge(sketches, keys).withColumns(
        {"reached": cdf, "value": bucket_value * sign("bucket")}
    )
    quantiles = [
        F.min(when(col("reached") >= probability, col("value")))
        for probability in probabilities
    ]
    return with_cdf.groupBy(*keys).agg(
        F.sum("count").alias("count"), array(*quantiles).alias("quantiles")
    )
