"""Near-duplicate paragraph detection using MinHash LSH, exact Jaccard verification and connected components.

A paragraph is a line of text, represented as a set of word shingles. Paragraphs share a bucket if all hashes in one
band match. Buckets can be huge, so their pairs aren't enumerated. Each member is first compared with a pivot, the
bucket's most representative member. Paragraphs still in different clusters are then paired by prefix filtering on their
rarest shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Prefix filtering has no
false negatives, so similar paragraphs that share a bucket always end up in the same cluster.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    row_number,
    size,
    struct,
)

from hubtally.llm.arrays import lengths_to_offsets, mix_bits, to_list_array
from hubtally.llm.tasks import with_computed_columns
from hubtally.llm.words import DedupUnits, Words, extract_windows, extract_words
from hubtally.operators.components import connected_components
from hubtally.operators.joins import lookup
from hubtally.sources.scratch import ScratchSpace

_MEMBERS_PER_BLOCK = 1_000


class Banding(NamedTuple):
    """LSH parameters: a MinHash signature of `bands` bands with `rows` hashes each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two paragraphs with this similarity share at least one bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(similarity: float, recall: float, max_hashes: int = 64) -> Banding:
    """Return the most selective banding within `max_hashes` that reaches `recall` at or above `similarity`."""
    for rows in range(max_hashes, 0, -1):
        bands = (
            1
            if similarity == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
        )
        if bands * rows <= max_hashes:
            return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {similarity}"
    )


def paragraph_units(
    words: Words, min_words: int, shingle_words: int, banding: Banding
) -> DedupUnits:
    """Return the paragraphs with at least `min_words` words, keyed by their LSH band hashes."""
    has_min_words = words.per_line >= min_words
    line_starts = lengths_to_offsets(words.per_line)[:-1][has_min_words]
    lengths = words.per_line[has_min_words]
    shingles = extract_windows(words.hashes, line_starts, lengths, shingle_words)
    offsets = lengths_to_offsets(shingles.counts)[:-1]
    hashes = shingles.hashes.astype(np.uint32)

    # The shingle hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
    factors = (
        mix_bits(
            np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    keys = np.zeros((banding.bands, len(line_starts)), np.uint64)
    for row in factors.reshape(banding.rows, banding.bands):
        keys = mix_bits(
            keys
            + np.array(
                [np.minimum.reduceat(hashes * factor, offsets) for factor in row]
            )
        )
    return DedupUnits(
        line_starts,
        line_starts + lengths - 1,
        np.add.reduceat(shingles.hashes, offsets),
        keys.T,
    )


def cluster_paragraphs(
    buckets: DataFrame,
    paragraphs: DataFrame,
    threshold: float,
    shingle_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected `component` of each `digest` that has a near-duplicate.

    `buckets` has a row per `digest` and band `key`, and `paragraphs` holds each digest's text in `excerpt`.
    """
    shingle_fn = partial(_hash_shingles, width=shingle_words)
    shingled_df = with_computed_columns(
        paragraphs.dropDuplicates(["digest"]),
        "excerpt",
        shingle_fn,
        "shingles array<bigint>",
    )
    shingle_sets = scratch.save(
        shingled_df.select("digest", array_distinct("shingles").alias("shingles"))
    )
    prefixes = scratch.save(_select_prefix_shingles(shingle_sets, threshold))

    clusters = _components(
        scratch.save(
            _filter_by_jaccard(
                _pairs_with_pivots(buckets, prefixes), shingle_sets, threshold
            )
        )
    )
    extra_edges = scratch.save(
        _filter_by_jaccard(
            _cross_cluster_candidates(prefixes, clusters, threshold, scratch),
            shingle_sets,
            threshold,
        )
    )
    if extra_edges.isEmpty():
        return clusters
    return _components(extra_edges.unionByName(clusters.toDF("left", "right")))


def _hash_shingles(texts: list[bytes], width: int) -> list:
    words = extract_words(texts)
    shingles = extract_windows(
        words.hashes, lengths_to_offsets(words.per_text)[:-1], words.per_text, width
    )
    return [to_list_array(shingles.hashes.view(np.int64), shingles.counts)]


def _select_prefix_shingles(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Select each set's prefix: enough of its rarest shingles that any similar set must contain one of them.

    Shingles unique to one set are dropped. `count` is the number of sets containing the shingle, and `rest` is its
    rank within the set, from most to least frequent.
    """
    exploded_df = shingle_sets.select(
        "digest", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_shingles = lookup(
        exploded_df,
        exploded_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("digest").orderBy(desc("count"), "shingle")
    ranked_df = shared_shingles.withColumn("rest", row_number().over(frequency_window))
    return ranked_df.filter(_is_similar(col("rest"), col("size"), threshold))


def _pairs_with_pivots(buckets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's pivot.

    The pivot is the member whose rarest shingle is most frequent, which favours an original over its variants.
    """
    pivot_score = F.max(struct(col("rest") / col("size"), "count", "digest")).alias(
        "typicality"
    )
    members = buckets.join(prefixes.groupBy("digest").agg(pivot_score), "digest")
    pairs = lookup(
        members,
        members.groupBy("key").agg(F.max("typicality").alias("pivot")),
        ["key"],
        "inner",
    )
    return pairs.selectExpr("digest AS left", "pivot.digest AS right").filter(
        "left <> right"
    )


def _cross_cluster_candidates(
    prefixes: DataFrame, clusters: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Generate cross-cluster candidate pairs by positional filtering on their rarest shared shingle.

    A pair's overlap is at most the smaller `rest`. At least one side is outside the shingle's largest cluster. That
    side is first joined to the distinct (`size`, `rest`) values that could reach the threshold, which avoids join
    fan-out to sets that can't match.
    """
    labelled_df = prefixes.join(clusters, "digest", "left").withColumn(
        "component", coalesce("component", "digest")
    )
    shingle_stats = (
        labelled_df.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(F.sum("count") / _MEMBERS_PER_BLOCK).alias("blocks"),
            count("*").alias("clusters"),
        )
    )
    postings = scratch.save(
        lookup(
            labelled_df.drop("count"),
            shingle_stats.filter("clusters > 1"),
            ["shingle"],
            "inner",
        )
    )

    other_postings = postings.selectExpr(
        "shingle",
        "size AS other_size",
        "rest AS other_rest",
        "pmod(digest, blocks) AS block",
        "struct(digest, component) AS other",
    )
    join_keys = ["shingle", "other_size", "other_rest"]
    max_overlap = least("rest", "other_rest")
    can_match = _is_similar(
        max_overlap, col("size") + col("other_size") - max_overlap, threshold
    )
    outside_largest_df = postings.filter("component <> largest")
    probes = lookup(
        outside_largest_df,
        other_postings.select(*join_keys).distinct(),
        ["shingle"],
        "inner",
        condition=can_match,
    )
    pairs = probes.withColumn("block", expr("explode(sequence(0, blocks - 1))")).join(
        other_postings, [*join_keys, "block"]
    )
    return pairs.filter("component <> other.component").selectExpr(
        "greatest(digest, other.digest) AS left", "least(digest, other.digest) AS right"
    )


def _filter_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity is at least `threshold`."""
    pairs = pairs.distinct()
    for side in ("left", "right"):
        pairs = lookup(
            pairs,
            shingle_sets.select("digest", "shingles").toDF(side, f"{side}_set"),
            [side],
            "inner",
        )
    overlaps = pairs.withColumn(
        "common", size(array_intersect("left_set", "right_set"))
    )
    union_size = size("left_set") + size("right_set") - col("common")
    return overlaps.filter(_is_similar(col("common"), union_size, threshold)).select(
        "left", "right"
    )


def _is_similar(
    intersection_size: Column, union_size: Column, threshold: float
) -> Column:
    return intersection_size / union_size >= threshold


def _components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, "left", "right").withColumnRenamed(
        "node", "digest"
    )
