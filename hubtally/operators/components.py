"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hubtally.operators.joins import lookup
from hubtally.sources.scratch import ScratchSpace


def connected_components(
    edges: DataFrame, source_col: str, target_col: str, batches_per_chunk: int = 100
) -> DataFrame:
    """Return one row per `node` connected to another node, with the smallest reachable node as `component`.

    Each task holds `batches_per_chunk` Arrow batches of edges in memory at a time.
    """
    scratch = ScratchSpace(edges.sparkSession)
    oriented_edges = edges.select(
        greatest(source_col, target_col).cast("bigint").alias("node"),
        least(source_col, target_col).cast("bigint").alias("parent"),
    ).filter("node <> parent")
    stars = scratch.save(
        _contract_chunks(scratch.save(oriented_edges), batches_per_chunk)
    )
    scratch.discard(keep=1)
    while not _has_converged(stars):
        stars = scratch.save(
            _contract_chunks(
                scratch.save(_small_star(_large_star(stars))), batches_per_chunk
            )
        )
        scratch.discard(keep=1)
    roots = stars.select(col("parent").alias("node"), "parent").distinct()
    return stars.unionByName(roots).withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    with_grandparent = lookup(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return with_grandparent.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    with_min_parent = lookup(edges, _min_parents(edges), ["node"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return with_min_parent.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats.filter("is_child = 1 AND links > 1").isEmpty()


def _contract_chunks(edges: DataFrame, batches_per_chunk: int) -> DataFrame:
    """Contract each chunk of edges into stars with a local union-find, saving iterations without a shuffle.

    This works best when a chunk holds much of a component, so small partitions are coalesced to fill a chunk.
    """
    rows_per_batch = max(
        1,
        int(
            edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        ),
    )
    num_chunks = 1 + edges.count() // (batches_per_chunk * rows_per_batch)

    # Nested so that it is serialized with the task and executors don't need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            left, right = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while not np.array_equal(root[left], root[right]):
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while not np.array_equal(root[root], root):
                    root = root[root]
            parents = nodes[root]
            yield pa.record_batch(
                {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
            )

    return edges.coalesce(num_chunks).mapInArrow(
        contract_partition, "node bigint, parent bigint"
    )
