"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubtally.llm.tasks import columns_except
from hubtally.operators.joins import lookup
from hubtally.operators.skew import salted_lookup

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Composite key that identifies a row even if ids are null or not unique. Rows matching on both columns are duplicates.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Maximum size, measured as JSON, of a table that `join_lookup_by_size` will broadcast.
MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> dict[str, Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: dict[str, Column],
    join_func: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Left join `rows`, which may have any column names, to `lookup_df`, which must have one row per key.

    `keys` maps the join key columns of `lookup_df` to expressions over `rows`. The join is null-safe, and unmatched
    rows get nulls. Existing columns with the same names as the added ones are replaced.
    """
    added_cols = [name for name in lookup_df.columns if name not in keys]
    passthrough_cols = columns_except(rows, *added_cols)
    keyed_df = rows.select(
        *[key.alias(name) for name, key in keys.items()],
        struct(*passthrough_cols).alias("_row"),
    )
    return join_func(keyed_df, lookup_df, list(keys), nulls_match=True).select(
        "_row.*", *added_cols
    )


def join_lookup_by_size(
    rows: DataFrame, lookup_df: DataFrame, keys: dict[str, Column]
) -> DataFrame:
    """Run `join_lookup` on possibly skewed keys, broadcasting a small materialised `lookup_df` and salting otherwise.

    Broadcasting avoids both skew detection and a shuffle of `rows`. The size is measured here because Spark
    overestimates a join side that has been replicated for salting.
    """
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return join_lookup(rows, broadcast(lookup_df), keys)
    return join_lookup(rows, lookup_df, keys, salted_lookup)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` (or copying it from its row) once, however often it is referenced."""
    return transform(array(value), func)[0]


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Spark knows its size, and it needs no Python workers on executors."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each step's shuffle files once its output is written, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
