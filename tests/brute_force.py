"""Naive reference implementations of the graph and text algorithms."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from itertools import combinations


def compute_edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def find_similar_pairs(texts) -> list[tuple[str, str, int]]:
    pairs = [
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    ]
    return [
        (a, b, distance)
        for a, b in pairs
        if (distance := compute_edit_distance(a, b)) <= 2
    ]


def find_connected_components(edges) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def find_shortest_paths(edges, origin: int) -> list[tuple[int, int, int]]:
    shortest_paths, heap = {}, [(0, 0, origin)]
    while heap:
        cost, hops, node = heapq.heappop(heap)
        if node not in shortest_paths:
            shortest_paths[node] = (node, cost, hops)
            for source, target, weight in edges:
                if source == node:
                    heapq.heappush(heap, (cost + weight, hops + 1, target))
    return sorted(shortest_paths.values())


def compute_page_rank(edges, iterations: int, damping: float) -> dict[int, float]:
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for source, target, weight in edges:
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return scores
