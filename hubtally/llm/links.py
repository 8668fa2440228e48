"""Edge reduction that keeps a task's output from growing quadratically with component size."""

from __future__ import annotations

import numpy as np


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per node, preserving the connected components of nodes `0 .. num_nodes - 1`."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    non_roots = np.flatnonzero(root != np.arange(num_nodes))
    return non_roots, root[non_roots]
