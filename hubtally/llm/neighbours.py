"""Exact k-nearest-neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hashed into blocks, and each pair of blocks forms a tile that is multiplied with int8
quantisation. The quantisation errors give lower and upper bounds on every true product. A pair is pruned if its upper
bound is below the query's k-th best lower bound; the few remaining pairs are rescored in double precision and pushed
onto the query's top-k heap. Because the bounds are rigorous, the result matches an exact brute-force search.

Each task keeps a panel (a group of query blocks) in memory and streams through a lane (a partition of the candidate
blocks). A candidate is therefore shuffled once per panel, and a query emits k rows per lane regardless of the number of
tiles. The per-lane results are also merged with heaps.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from hubtally.llm.tasks import record_batch
from hubtally.operators.skew import get_shuffle_partitions
from hubtally.sources.scratch import materialise
from hubtally.sources.warehouse import Source, read_table

DEFAULT_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20

# Approximate number of vector components (or neighbours) per block, e.g. 4,096 vectors of 64 dimensions.
BLOCK_VALUES = 1 << 18
# Number of query blocks each task keeps in memory. Each uses roughly 2 to 40 MB, including its heaps.
PANEL_BLOCKS = 8

# Filling the heaps costs more than multiplying a tile, so shorter lanes are not worth the overhead.
_MIN_BLOCKS_PER_LANE = 4
_PRODUCTS_PER_STRIP = 1 << 18
_ROWS_PER_BATCH = 10_000
_SEARCH_KEYS = ("panel", "lane", "dimensions")
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class QuantisedVectors(NamedTuple):
    """Vectors approximated as `scales` times int8 `codes`, with the L2 norms of the vectors and quantisation errors."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    block_values: int = BLOCK_VALUES,
    panel_blocks: int = PANEL_BLOCKS,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs require `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows are skipped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Ids are deduplicated, keeping the smallest vector.
    """
    matches = search_lanes(queries, candidates, k, block_values, panel_blocks)
    by_query = matches.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merge_top_k, k=k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


def search_lanes(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int,
    panel_blocks: int,
) -> DataFrame:
    """Return each query's top `k` matches per lane, using only as many lanes as needed to keep all tasks busy."""
    query_blocks, num_query_blocks = _build_vector_blocks(
        queries, block_values, least_values=k
    )
    candidate_blocks, num_candidate_blocks = _build_vector_blocks(
        candidates, block_values, least_values=1
    )
    num_tasks = get_shuffle_partitions(queries.sparkSession)
    num_panels = math.ceil(num_query_blocks / panel_blocks)
    num_lanes = math.ceil(
        min(num_candidate_blocks / _MIN_BLOCKS_PER_LANE, num_tasks / num_panels)
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    query_side = query_blocks.withColumn("lane", explode_range(num_lanes)).withColumn(
        "panel", col("block") % num_panels
    )
    candidate_side = candidate_blocks.withColumn(
        "panel", explode_range(num_panels)
    ).withColumn("lane", col("block") % num_lanes)
    all_blocks = query_side.withColumn("is_query", lit(True)).unionByName(
        candidate_side.withColumn("is_query", lit(False))
    )
    # Tiles are compute-heavy for their size in bytes, so give each (panel, lane) pair its own task regardless of size.
    partitioned = all_blocks.repartitionById(
        num_panels * num_lanes, col("panel") * num_lanes + col("lane")
    )
    queries_first = partitioned.sortWithinPartitions(*_SEARCH_KEYS, desc("is_query"))
    return queries_first.mapInArrow(
        partial(_search_panels, k=k), "query_id bigint, vec_id bigint, score double"
    )


def embedding_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source, "embeddings", as_stored=True)
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise non-zero vectors to int8 by scaling each to a maximum absolute value of 127 and rounding."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    scales = max_abs / 127
    codes = np.rint(scaled)
    norms = np.linalg.norm(scaled, axis=1)
    # The second term accounts for double-precision rounding error.
    errors = np.linalg.norm(scaled - codes, axis=1) + 1e-9 * norms
    return QuantisedVectors(
        codes.astype(np.int8), scales, norms * scales, errors * scales
    )


def inner_product_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on all pairwise inner products using the Cauchy-Schwarz inequality."""
    # NumPy has fast kernels only for floats, which multiply these integers exactly while the sums stay below 2^24.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    )
    products = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates = products * queries.scales[:, None] * candidates.scales
    margin = np.column_stack([queries.norms + queries.errors, queries.errors]) @ [
        candidates.errors,
        candidates.norms,
    ]
    return estimates - margin, estimates + margin


class _QueryBlock:
    """A block of queries, each with a min-heap of its top `k` candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self._ids = ids
        self._vectors = vectors
        self._quantised = quantise(vectors)
        self._k = k
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self._to_beat = np.full(len(ids), -np.inf)

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, quantised: QuantisedVectors
    ) -> None:
        """Score a candidate block and update the heaps, processing one strip of the tile's rows at a time."""
        strip_size = max(1, _PRODUCTS_PER_STRIP // len(ids))
        for start in range(0, len(self._ids), strip_size):
            rows, columns = self._survivors(
                slice(start, start + strip_size), ids, quantised
            )
            # Sum in component order so that identical vectors get identical scores in every tile.
            scores = np.zeros(len(rows))
            for query_values, candidate_values in zip(self._vectors.T, vectors.T):
                scores += query_values[rows] * candidate_values[columns]
            sort_order = np.lexsort((ids[columns], -scores, rows))
            top_k = sort_order[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < self._k
            ]
            for row, vec_id, score in zip(
                rows[top_k].tolist(),
                ids[columns[top_k]].tolist(),
                scores[top_k].tolist(),
            ):
                self._offer(row, vec_id, score)

    def found(self) -> Iterator[tuple[int, int, float]]:
        """Yield `(query_id, vec_id, score)` for every heap entry."""
        for query_id, heap in zip(self._ids.tolist(), self._heaps):
            yield from ((query_id, -negated_id, score) for score, negated_id in heap)

    def _survivors(
        self, strip: slice, ids: np.ndarray, quantised: QuantisedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = inner_product_bounds(
            QuantisedVectors(*(field[strip] for field in self._quantised)), quantised
        )
        is_self_match = self._ids[strip, None] == ids
        thresholds = self._to_beat[strip]
        # Until the heaps are full, prune using the lower bounds from this tile.
        if np.isneginf(thresholds).any() and len(ids) >= self._k:
            lower[is_self_match] = -np.inf
            thresholds = np.maximum(
                thresholds, np.partition(lower, -self._k, axis=1)[:, -self._k]
            )
        rows, columns = np.nonzero(~(upper < thresholds[:, None]) & ~is_self_match)
        return rows + strip.start, columns

    def _offer(self, row: int, vec_id: int, score: float) -> None:
        heap = self._heaps[row]
        (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
            heap, (score, -vec_id)
        )
        if len(heap) == self._k:
            self._to_beat[row] = heap[0][0]


def _build_vector_blocks(
    df: DataFrame, block_values: int, least_values: int
) -> tuple[DataFrame, int]:
    """Return the valid `vectors` grouped by `block` and `dimensions`, and the number of blocks.

    When sizing the blocks, each vector counts as at least `least_values` values.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min("embedding").alias("vector")
    )
    vectors = materialise(deduplicated.withColumn("dimensions", size("vector")))
    total_values = (
        vectors.agg(F.sum(greatest("dimensions", lit(least_values)))).first()[0] or 1
    )
    num_blocks = math.ceil(total_values / block_values)
    block = pmod(xxhash64("id"), lit(num_blocks)).cast("int").alias("block")
    return (
        vectors.groupBy("dimensions", block).agg(
            collect_list(struct("id", "vector")).alias("vectors")
        ),
        num_blocks,
    )


def _search_panels(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each search group's query blocks, which must come first, then stream its candidate blocks against them."""
    column_names = [*_SEARCH_KEYS, "is_query", "vectors"]
    blocks = (
        row for batch in batches for row in zip(*batch.select(column_names).columns)
    )
    for _, group in groupby(blocks, lambda row: row[: len(_SEARCH_KEYS)]):
        panel: list[_QueryBlock] = []
        for *_, is_query, block in group:
            ids, vectors = _unpack_block(block)
            if is_query.as_py():
                panel.append(_QueryBlock(ids, vectors, k))
                continue
            quantised = quantise(vectors)
            for query_block in panel:
                query_block.search(ids, vectors, quantised)
        for query_block in panel:
            yield from _to_record_batches(query_block.found(), _MATCH_SCHEMA)


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Copy a block's ids and vectors into NumPy arrays so that the Arrow batch can be freed."""
    ids, vectors = block.values.flatten()
    return ids.to_numpy().copy(), vectors.flatten().to_numpy().reshape(
        len(ids), -1
    ).astype(float, order="F")


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rank each query's top `k` matches from rows sorted by query, using a bounded heap to avoid buffering them all."""

    def rank_matches() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
        )
        for query_id, matches in groupby(rows, itemgetter(0)):
            top_k = heapq.nsmallest(k, matches, key=lambda row: (-row[2], row[1]))
            yield from (
                (query_id, rank, vec_id, score)
                for rank, (_, vec_id, score) in enumerate(top_k, 1)
            )

    return _to_record_batches(rank_matches(), _RESULT_SCHEMA)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield record_batch(zip(*batch_rows), schema)
