"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Only the histogram of piece lengths is collected to the driver. The resulting plan (see `configurations`) assigns a slot
to the n-th piece of each length, so pieces only need to be numbered within each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hubtally.llm.bpe import ID_TYPE, Tokenizer, encode
from hubtally.llm.configurations import SequenceBatch, plan_sequences
from hubtally.llm.frames import let, create_local_dataframe
from hubtally.llm.tasks import columns_except
from hubtally.sources.scratch import materialise
from hubtally.sources.warehouse import Source, read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

_SLOT_SCHEMA = "length bigint, first bigint, pieces bigint, first_sequence bigint, copies bigint, first_offset bigint"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`. A null or empty
    text yields one piece containing only `end_id`. Every row is processed, including duplicates and rows with null ids.
    """
    id_size = ID_TYPE.itemsize
    encoded = encode(documents.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        concat("ids", lit(np.array(end_id, ID_TYPE).tobytes())).alias("ids"),
        sequence(lit(0), "n_tokens", lit(capacity)).alias("starts"),
    )
    pieces = let(
        col("ids"),
        lambda ids: transform(
            "starts",
            lambda start: substring(ids, start * id_size + 1, capacity * id_size),
        ),
    )
    return encoded.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / id_size).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_bucket: int = 100_000
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, a `piece` number and a `length` of 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0, longest piece first. Every row gets its own
    slot; among pieces of equal length, the assignment depends only on `doc_id` and `piece`. Empty input gives empty
    output. Existing output columns are replaced and all others pass through. Raises `ValueError` for an invalid length.
    """
    spark = pieces.sparkSession
    payload = struct(*columns_except(pieces, "sequence_id", "offset")).alias("payload")
    materialised = materialise(pieces.select(col("length").cast("bigint"), payload))
    length_counts = materialised.groupBy(
        when(col("length").between(1, capacity), col("length"))
    ).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    # Safe to broadcast: there is at most one batch per length and per configuration, regardless of the piece count.
    slots = broadcast(
        create_local_dataframe(
            spark, _SLOT_SCHEMA, list(_slots(plan_sequences(histogram, capacity)))
        )
    )
    with_slots = _number_within_length(materialised, histogram, rows_per_bucket).join(
        slots, "length"
    )
    return with_slots.filter("number >= first AND number < first + pieces").selectExpr(
        "payload.*",
        "first_sequence + (number - first) DIV copies AS sequence_id",
        "first_offset + (number - first) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `ids`, per-piece `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def packing_manifest(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each piece's placement, replacing its token ids with a CRC-32 to avoid storing or shuffling them."""
    return pack_pieces(
        tokenize_and_split(documents, tokenizer)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_document_pieces(
    spark: SparkSession, source: Source, *, vocabulary: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents, using sequences of at most 4,096 tokens."""
    return packing_manifest(
        read_table(spark, source, "documents", as_stored=True), Tokenizer(vocabulary)
    )


def _slots(plan: list[SequenceBatch]) -> Iterator[tuple]:
    """Yield the range of piece numbers assigned to each length in each batch."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for lengths, num_sequences in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            yield length, assigned_counts[
                length
            ], copies * num_sequences, first_sequence, copies, offset
            assigned_counts[length] += copies * num_sequences
            offset += copies * length
        first_sequence += num_sequences


def _number_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], rows_per_bucket: int
) -> DataFrame:
    """Add `number`, a zero-based row number within each length.

    To avoid skew, frequent lengths are split into hash buckets (`cell`), which are numbered separately and then offset.
    """
    bucket_size = max(1, min(rows_per_bucket, sum(histogram.values()) // 1024))
    buckets_per_length = [
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    ]
    bucket_counts = create_local_dataframe(
        pieces.sparkSession, "length bigint, cells bigint", buckets_per_length
    )
    with_bucket_counts = pieces.join(broadcast(bucket_counts), "length")
    piece_key = ("payload.doc_id", "payload.piece")
    bucketed = with_bucket_counts.withColumn(
        "cell", pmod(xxhash64(*piece_key), "cells")
    )

    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "cell")
        .count()
        .select("length", "cell", preceding_rows.alias("earlier"))
    )
    row_in_bucket = row_number().over(
        Window.partitionBy("length", "cell").orderBy(*piece_key)
    )
    return bucketed.join(offsets, ["length", "cell"]).withColumn(
        "number", col("earlier") + row_in_bucket - 1
    )
