"""Byte-pair encoding (BPE) merges using segment trees over the ranks of adjacent pairs.

Each word has its own tree. Leaf i stores the rank of the pair starting at symbol i, with i in the low bits, and each
internal node stores the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves and propagates each change to the root, so a word of n symbols costs O(n log n).

Trees of equal height are batched into arrays, one per level, and updated with vectorized operations. Small batches,
typically of very long words, would be dominated by NumPy call overhead and are processed one tree at a time instead.
"""

from __future__ import annotations

import numpy as np

from hubtally.llm.arrays import lengths_to_offsets, concat_ranges

_NO_SYMBOL = -1
_MIN_FOREST_SIZE = 8


class MergeTable:
    """A vocabulary's merges in rank order, with a linear-probing hash table for vectorized pair lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.merged = merged.astype(np.int32)
        self.no_rank = len(merged)
        self._pairs = np.append(_encode_pairs(left, right), 0)
        self._by_pair: dict[int, int] = {}
        self._bits = max(4, (8 * len(merged)).bit_length())
        self._slots = np.full((1 << self._bits) + len(merged), self.no_rank, np.int32)
        for rank, slot in enumerate(self._home_slots(self._pairs[:-1]).tolist()):
            while self._slots[slot] != self.no_rank:
                slot += 1
            self._slots[slot] = rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `no_rank` if it can't be merged."""
        pairs = _encode_pairs(left, right)
        slots = self._home_slots(pairs)
        ranks = self._slots.take(slots).astype(np.int64)
        probing = np.flatnonzero(
            (ranks != self.no_rank) & (self._pairs.take(ranks) != pairs)
        )
        while len(probing):
            slots[probing] += 1
            ranks[probing] = probed_ranks = self._slots[slots[probing]]
            probing = probing[
                (probed_ranks != self.no_rank)
                & (self._pairs[probed_ranks] != pairs[probing])
            ]
        return ranks

    def as_dict(self) -> dict[int, int]:
        """Return a mapping from `left << 32 | right` to rank, for single-pair lookups."""
        if not self._by_pair:
            self._by_pair = {
                pair: rank for rank, pair in enumerate(self._pairs[:-1].tolist())
            }
        return self._by_pair

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


def merge_words(
    symbols: np.ndarray,
    lengths: np.ndarray,
    table: MergeTable,
    leaves_per_batch: int = 1 << 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to each non-empty word until none remain. Takes and returns flattened symbols and word lengths."""
    symbols = symbols.astype(np.int32)
    starts = lengths_to_offsets(lengths)[:-1]
    # A padding leaf after each word prevents pairs from crossing word boundaries.
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights).tolist():
        word_indices = np.flatnonzero(heights == height)
        batch_size = max(1, leaves_per_batch >> height)
        for batch_start in range(0, len(word_indices), batch_size):
            batch = word_indices[batch_start : batch_start + batch_size]
            if len(batch) < _MIN_FOREST_SIZE:
                for word_slice in map(
                    slice, starts[batch], starts[batch] + lengths[batch]
                ):
                    symbols[word_slice] = _merge_tree(
                        symbols[word_slice].tolist(), height, table
                    )
                continue
            positions = concat_ranges(starts[batch], lengths[batch])
            leaves = concat_ranges(np.arange(len(batch)) << height, lengths[batch])
            padded = np.full(len(batch) << height, _NO_SYMBOL, np.int32)
            padded[leaves] = symbols[positions]
            _merge_forest(padded, leaves, height, table)
            symbols[positions] = padded[leaves]
    has_symbol = symbols != _NO_SYMBOL
    return symbols[has_symbol], np.diff(
        lengths_to_offsets(has_symbol)[lengths_to_offsets(lengths)]
    )


def _merge_forest(
    symbols: np.ndarray, leaves: np.ndarray, height: int, table: MergeTable
) -> None:
    """Apply merges in place. Each merged symbol replaces the pair's left symbol; the right becomes `_NO_SYMBOL`."""
    prev_pos = np.arange(-1, len(symbols) - 1)
    next_pos = np.arange(1, len(symbols) + 1)
    prev_pos[0], next_pos[-1] = len(symbols) - 1, 0
    unmergeable = table.no_rank << 32

    def compute_leaf_values(positions: np.ndarray) -> np.ndarray:
        return (
            table.ranks(symbols.take(positions), symbols.take(next_pos.take(positions)))
            << 32
            | positions
        )

    levels = [np.full(len(symbols), unmergeable)]
    levels[0][leaves] = compute_leaf_values(leaves)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))

    while len(roots := levels[-1][levels[-1] < unmergeable]):
        left = roots & 0xFFFFFFFF
        right = next_pos[left]
        symbols[left], symbols[right] = table.merged[roots >> 32], _NO_SYMBOL
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left

        changed = np.concatenate([prev_pos[left], left])
        levels[0][changed], levels[0][right] = compute_leaf_values(changed), unmergeable
        nodes = np.concatenate([changed, right])
        for children, parents in zip(levels, levels[1:]):
            min_values = np.minimum(children.take(nodes), children.take(nodes ^ 1))
            nodes >>= 1
            parents[nodes] = min_values


def _merge_tree(word: list[int], height: int, table: MergeTable) -> list[int]:
    """Single-word version of `_merge_forest`. The tree is a flat list in which node n has children 2n and 2n + 1."""
    ranks = table.as_dict()
    size = 1 << height
    unmergeable = table.no_rank << 32
    symbols = [*word, _NO_SYMBOL]
    prev_pos = [len(word), *range(len(word))]
    next_pos = [*range(1, len(symbols)), 0]
    tree = [unmergeable] * (2 * size)

    def update_leaf(pos: int) -> None:
        node = size + pos
        value = (
            ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], table.no_rank) << 32
            | pos
        )
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    for pos in range(len(word)):
        update_leaf(pos)
    while tree[1] < unmergeable:
        rank, left = divmod(tree[1], 1 << 32)
        right = next_pos[left]
        symbols[left], symbols[right] = int(table.merged[rank]), _NO_SYMBOL
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (prev_pos[left], right, left):
            update_leaf(pos)
    return symbols[:-1]


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
