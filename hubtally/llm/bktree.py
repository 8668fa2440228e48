"""BK-tree search for 64-bit fingerprints within a Hamming radius of each other.

In a BK-tree the children of a node are keyed by their distance to it. A probe at distance d from a node can only
find matches below the children keyed d - radius to d + radius, so all other subtrees are pruned.

A single global tree would neither fit in a task nor prune well, so the index is partitioned. When split into radius + 2
bit blocks, two fingerprints within the radius match on at least two blocks. Fingerprints are bucketed by each pair of
blocks, large buckets are sharded, and each shard's tree is joined to the shards of the same bucket. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from hubtally.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices_of,
)
from hubtally.llm.links import spanning_forest_edges
from hubtally.operators.joins import lookup
from hubtally.sources.scratch import ScratchSpace

SHARD_SIZE = 512

# Trees are broadcast if they have at most this many nodes in total (about 30 MB), and are shuffled otherwise.
MAX_BROADCAST_NODES = 500_000

# A node's edge is encoded as parent index * _EDGES_PER_NODE + distance to the parent.
_EDGES_PER_NODE = 65
_COMPARISONS_PER_STEP = 1 << 21


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    scratch: ScratchSpace,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (`left`, `right`) between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `radius`.
    """
    shards = _build_shards(fingerprints, radius, shard_size)
    trees = scratch.save(
        shards.mapInArrow(_build_trees, f"{shards.schema.toDDL()}, edges array<int>")
    )
    targets = trees.select("bucket", col("shard").alias("target"), "nodes", "edges")
    if (trees.agg(F.sum(size("nodes"))).first()[0] or 0) <= max_broadcast_nodes:
        targets = broadcast(targets)

    # Distance is symmetric, so a shard probes only its own tree and the following half of its bucket's trees.
    target_shards = expr(
        "transform(sequence(0, shards DIV 2), step -> (shard + step) % shards)"
    )
    probes = trees.select(
        "bucket", col("nodes").alias("probes"), explode(target_shards).alias("target")
    )
    searches = probes.repartition("bucket", "target").join(
        targets, ["bucket", "target"]
    )
    return searches.mapInArrow(
        partial(_search_trees, radius=radius), "left bigint, right bigint"
    )


def build_forest(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one BK-tree per list in `nodes`, as if inserted in order, and return the encoded edges (-1 for roots)."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    edges = np.full(len(nodes), -1)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * _EDGES_PER_NODE + _hamming_distances(
            nodes[pending], nodes[parents]
        )
        _, first_idx, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = (
            candidate_edges[first_idx] - roots[pending[first_idx]] * _EDGES_PER_NODE
        )
        children = pending[first_idx][inverse]
        pending, parents = pending[children != pending], children[children != pending]
    return edges


def search_forest(
    nodes: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    probe_counts: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return probe and node indices of all matches within `radius`, searching the n-th tree for the n-th probe list."""
    roots = lengths_to_offsets(sizes)[:-1]
    edges = np.where(edges < 0, -1, edges + np.repeat(roots, sizes) * _EDGES_PER_NODE)
    children = np.argsort(edges)
    edges = edges[children]

    matched_probes, matched_nodes = [], []
    probe_idx = np.arange(len(probes))
    node_idx = np.repeat(roots, probe_counts)
    while len(probe_idx):
        distance = _hamming_distances(probes[probe_idx], nodes[node_idx])
        matched_probes.append(probe_idx[distance <= radius])
        matched_nodes.append(node_idx[distance <= radius])
        start = np.searchsorted(
            edges, node_idx * _EDGES_PER_NODE + np.maximum(distance - radius, 0)
        )
        stop = np.searchsorted(
            edges,
            node_idx * _EDGES_PER_NODE + np.minimum(distance + radius, 64),
            "right",
        )
        probe_idx = np.repeat(probe_idx, stop - start)
        node_idx = children[concat_ranges(start, stop - start)]
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)


def _build_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Collect fingerprints into `nodes` by `bucket` and `shard`. Singleton buckets need no tree and are skipped."""
    blocks = [
        np.bitwise_or.reduce(np.int64(1) << bits)
        for bits in np.array_split(np.arange(64), radius + 2)
    ]
    masks = [
        lit(int(first | second)).cast("bigint")
        for first, second in combinations(blocks, 2)
    ]
    buckets = [xxhash64(mask, col("fingerprint").bitwiseAND(mask)) for mask in masks]
    members = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    sizes = members.groupBy("bucket").count().filter("count > 1")
    joined = lookup(
        members,
        sizes.selectExpr("bucket", f"ceil(count / {shard_size}) AS shards"),
        ["bucket"],
        "inner",
    )
    shard = pmod(xxhash64("fingerprint"), "shards").alias("shard")
    return joined.groupBy("bucket", "shards", shard).agg(
        sort_array(collect_list("fingerprint")).alias("nodes")
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        nodes, sizes = from_list_array(shards["nodes"])
        edges = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), build_forest(nodes, sizes).astype(np.int32)
        )
        yield shards.append_column("edges", edges)


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, counts = (
            pc.list_value_length(batch[name]).to_numpy().astype(np.int64)
            for name in ("nodes", "probes")
        )
        for chunk in slices_of(sizes * counts, _COMPARISONS_PER_STEP):
            nodes, edges, probes = (
                from_list_array(batch[name][chunk])[0]
                for name in ("nodes", "edges", "probes")
            )
            probe_idx, node_idx = search_forest(
                nodes, edges, sizes[chunk], probes, counts[chunk], radius
            )
            values, vertex_ids = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            left, right = spanning_forest_edges(
                vertex_ids[probe_idx], vertex_ids[len(probes) + node_idx], len(values)
            )
            yield pa.record_batch({"left": values[left], "right": values[right]})


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
