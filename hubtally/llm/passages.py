"""Detect exact duplicate passages at arbitrary offsets, which paragraph-level comparison would miss.

A passage of at least n words is a duplicate if and only if its n-word windows are. Enumerating every window in the
corpus would take one row per word, so each window is assigned an anchor instead: a single-hash MinHash of its long
shingles. Identical windows have the same anchor, and adjacent windows usually do, so they are merged into one span.
Individual windows are compared only when different spans share an anchor.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hubtally.llm.arrays import lengths_to_offsets
from hubtally.llm.frames import DOCUMENT_KEY
from hubtally.llm.tasks import flat_map_column
from hubtally.llm.words import (
    DedupUnits,
    Windows,
    Words,
    rolling_hash,
    extract_windows,
    extract_words,
    rolling_reduce,
)
from hubtally.operators.joins import lookup
from hubtally.sources.scratch import ScratchSpace


def anchored_span_units(words: Words, width: int) -> DedupUnits:
    """Group consecutive `width`-word windows that share an anchor into spans keyed by that anchor."""
    windows = _hash_text_windows(words, width)
    # Shorter shingles would give longer spans, but would let common phrases become anchors.
    shingle_words = max(1, width // 3)
    shingles = rolling_hash(words.hashes, shingle_words)
    anchors = rolling_reduce(
        shingles,
        width - shingle_words + 1,
        lambda head, tail, _: np.minimum(head, tail),
    )[windows.firsts]

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[lengths_to_offsets(windows.counts)] = True
    bounds = np.flatnonzero(is_boundary)
    first_words = windows.firsts[bounds[:-1]]
    last_words = windows.firsts[bounds[1:] - 1] + width - 1
    return DedupUnits(
        first_words,
        last_words,
        np.add.reduceat(windows.hashes, bounds[:-1]),
        anchors[bounds[:-1], None],
    )


def find_duplicate_windows(
    spans: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the byte ranges of windows in each span's `excerpt` that also occur in a document with a smaller id."""
    exploded = flat_map_column(
        spans.select(*DOCUMENT_KEY, col("start").alias("origin"), "excerpt"),
        "excerpt",
        partial(_list_windows, width=width),
        "window bigint, start int, stop int",
    )
    windows = scratch.save(exploded)
    doc_id_ranges = windows.groupBy("window").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")
    )
    shared = lookup(
        windows,
        doc_id_ranges.filter("owner < latest").drop("latest"),
        ["window"],
        "inner",
    )
    return shared.filter("doc_id > owner").selectExpr(
        *DOCUMENT_KEY, "origin + start AS start", "origin + stop AS stop"
    )


def _hash_text_windows(words: Words, width: int) -> Windows:
    return extract_windows(
        words.hashes, lengths_to_offsets(words.per_text)[:-1], words.per_text, width
    )


def _list_windows(texts: list[bytes], width: int) -> tuple:
    words = extract_words(texts)
    hashes, first_words, _ = _hash_text_windows(words, width)
    return (
        words.texts[first_words],
        hashes.view(np.int64),
        words.starts[first_words],
        words.stops[first_words + width - 1],
    )
