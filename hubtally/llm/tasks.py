"""Helpers for applying NumPy functions to a text column in size-bounded chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubtally.llm.arrays import slices_of

# Bytes of text a task processes at a time. A single text longer than this is processed whole.
CHUNK_BYTES = 1 << 19

# Takes a list of UTF-8 encoded texts and returns columns as lists, NumPy arrays or Arrow arrays.
BatchFunction = Callable[[list[bytes]], Iterable[Any]]


def with_computed_columns(
    df: DataFrame,
    text_col: str,
    batch_fn: BatchFunction,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to `text_col`. Nulls are passed as empty bytes.

    Existing columns with the same names are replaced. All other columns stay in the JVM, unchanged.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_with_memory_release(batches):
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield record_batch(
                    batch_fn(texts[chunk].to_pylist()), arrow_schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    derived = arrow_udf(process_batches, spark_schema).asNondeterministic()(
        to_utf8_bytes(text_col)
    )
    passthrough_cols = columns_except(df, *spark_schema.names, "_derived")
    return df.select(*passthrough_cols, derived.alias("_derived")).select(
        *passthrough_cols, "_derived.*"
    )


def flat_map_column(
    df: DataFrame, text_col: str, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Expand each value of `text_col` into zero or more rows with the other input columns and those in `schema`.

    The first column returned by `batch_fn` holds the index of the input text for each output row.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_with_memory_release(batches):
            for chunk in iter_chunk_slices(batch[text_col]):
                parent_indices, *columns = batch_fn(batch[text_col][chunk].to_pylist())
                passthrough = (
                    batch[chunk]
                    .drop_columns(text_col)
                    .take(pa.array(parent_indices, pa.int64()))
                )
                derived = record_batch(columns, arrow_schema)
                yield pa.record_batch(
                    passthrough.columns + derived.columns,
                    names=passthrough.schema.names + derived.schema.names,
                )

    return df.withColumn(text_col, to_utf8_bytes(text_col)).mapInArrow(
        process_batches, StructType([*df.drop(text_col).schema, *spark_schema])
    )


def count_terms(
    df: DataFrame,
    text_col: str,
    extract_term_ids: Callable[[list[bytes], pa.RecordBatch], np.ndarray],
    num_terms: int,
) -> np.ndarray:
    """Count each term ID below `num_terms` across `df`. `extract_term_ids` receives a chunk's texts and rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_terms, np.int64)
        for batch in _iter_with_memory_release(batches):
            for chunk in iter_chunk_slices(batch[text_col]):
                np.add.at(
                    counts,
                    extract_term_ids(batch[text_col][chunk].to_pylist(), batch[chunk]),
                    1,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.withColumn(text_col, to_utf8_bytes(text_col)).mapInArrow(
        count_partition, "term bigint, count bigint"
    )
    term_counts = (
        partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        term_counts["term"].to_numpy(), term_counts["count"].to_numpy(), num_terms
    )


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into size-bounded slices. A 256-byte overhead per row also caps the rows per slice."""
    return slices_of(pc.binary_length(texts).to_numpy() + 256, chunk_bytes)


def record_batch(columns: Iterable[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def columns_except(df: DataFrame, *names: str) -> Sequence[str]:
    """Return the quoted names of all columns not in `names`. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleWithCode(model))


def _iter_with_memory_release(batches: Iterator[Any]) -> Iterator[Any]:
    """Release unused Arrow memory after each batch, since workers outlive their tasks and share the host."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


class _PickleWithCode:
    """Wrapper that unpickles as the wrapped object, even where its class can't be imported."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
