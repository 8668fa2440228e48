"""Near-duplicate document detection with SimHash.

Text is lowercased (A-Z only) and split into words on ASCII whitespace. Shingles are three consecutive words joined by
spaces; a shorter text forms a single shingle. A fingerprint bit is set if it is set in more than half of the shingles'
XXH64 hashes. Documents are linked if their fingerprints are within a small Hamming distance (see `bktree`).
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, lower, lpad, struct
from xxhash import xxh64_intdigest

from hubtally.llm.bktree import find_hamming_edges
from hubtally.llm.frames import DOCUMENT_KEY, document_key
from hubtally.llm.tasks import with_computed_columns
from hubtally.operators.components import connected_components
from hubtally.operators.joins import lookup
from hubtally.operators.skew import salted_lookup
from hubtally.sources.scratch import ScratchSpace, materialise
from hubtally.sources.warehouse import Source, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint as a signed 64-bit integer, or zero if the text has no words."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    # Building a histogram for each of the 8 bytes is cheaper than counting 64 bits individually.
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
        minlength=2048,
    )
    bits = 2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little", signed=True)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `group`, `group_size` and `component_id` for each input row.

    A group is a connected component of near duplicates. `group` is its smallest fingerprint and `component_id` its
    smallest id, null only if all its ids are null. Null and empty texts have fingerprint zero and are matched normally.
    Duplicate rows are kept and share a group; rows sharing only an id are treated separately. Other columns are ignored.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    keyed = documents.select("doc_id", "text").withColumns(document_key())
    fingerprinted = materialise(
        with_computed_columns(keyed, "text", fingerprint_fn, "fingerprint bigint").drop(
            "text"
        )
    )

    with ScratchSpace(documents.sparkSession) as scratch:
        nodes = scratch.save(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first"), count("*").alias("n")
            )
        )
        edges = scratch.save(find_hamming_edges(nodes, max_distance, scratch))
        components = connected_components(edges, "left", "right").withColumnRenamed(
            "node", "fingerprint"
        )
        members = scratch.save(
            nodes.join(components, "fingerprint", "left").withColumn(
                "group", coalesce("component", "fingerprint")
            )
        )
        groups = members.groupBy("group").agg(
            F.sum("n").alias("group_size"), F.min("first").alias("component_id")
        )
        labels = materialise(
            lookup(members.select("fingerprint", "group"), groups, ["group"], "inner")
        )
    return salted_lookup(fingerprinted, labels, ["fingerprint"], "inner")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the first by id (nulls last), then by text hash."""
    grouped = materialise(
        group_near_duplicates(documents, shingle_words, max_distance).filter(
            "group_size > 1"
        )
    )
    candidates = (
        grouped.filter("doc_id <=> component_id")
        .groupBy("group", *DOCUMENT_KEY)
        .count()
    )
    canonical = candidates.groupBy("group").agg(
        F.min(struct("text_hash", "doc_id", "count")).alias("winner")
    )
    # Each group's canonical key gets its number of identical rows; all other keys get 0 and are dropped.
    key_counts = grouped.select(*DOCUMENT_KEY, lit(0).alias("count")).unionByName(
        canonical.select("winner.*")
    )
    canonical_counts = materialise(
        key_counts.groupBy(*DOCUMENT_KEY).agg(F.max("count").alias("claims"))
    )

    wrapped = documents.select(
        struct("*").alias("row"),
        *[key.alias(name) for name, key in document_key().items()],
    )
    with_counts = lookup(wrapped, canonical_counts, DOCUMENT_KEY, nulls_match=True)
    deduplicated = with_counts.filter("coalesce(claims, 1) = 1")
    if not canonical_counts.filter("claims > 1").isEmpty():
        deduplicated = deduplicated.unionByName(
            with_counts.filter("claims > 1").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("row.*")


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex fingerprint, along with the smallest id and size of its near-duplicate group."""
    grouped = group_near_duplicates(
        read_table(spark, source, "documents", as_stored=True)
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "group_size"
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> list[list[int]]:
    return [[fingerprint(text, shingle_words) for text in texts]]
