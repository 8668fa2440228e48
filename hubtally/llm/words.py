"""Vectorized extraction of words, word n-grams and byte trigrams, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from hubtally.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    mix_bits,
)

# Polynomial hash base. It is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Tokens split on ASCII whitespace, each with an ASCII-lowercased hash, text index and byte range in that text."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    per_text: np.ndarray
    per_line: np.ndarray


class Windows(NamedTuple):
    """Word n-grams: the hash and first word index of each window, and the window count per word list."""

    hashes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


class DedupUnits(NamedTuple):
    """Word spans, each with its first and last word index, a content digest and a row of lookup keys."""

    firsts: np.ndarray
    lasts: np.ndarray
    digests: np.ndarray
    keys: np.ndarray


def extract_words(texts: list[bytes]) -> Words:
    """Tokenize `texts` and return all their words as flat arrays."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T

    prefix_sums = np.cumsum(
        data * np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    )
    start_deltas = np.diff(starts, prepend=0).astype(np.uint64)
    inverse_powers = np.cumprod(np.uint64(pow(_HASH_BASE, -1, 1 << 64)) ** start_deltas)
    hashes = mix_bits(
        (prefix_sums[stops - 1] - prefix_sums[starts - 1]) * inverse_powers
        + (stops - starts).astype(np.uint64)
    )

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    words_per_text = np.diff(np.searchsorted(starts, text_starts))
    words_per_line = np.diff(np.searchsorted(starts, np.flatnonzero(data == ord("\n"))))
    text_indices = list_parent_indices(words_per_text)
    return Words(
        hashes,
        text_indices,
        starts - text_starts[text_indices],
        stops - text_starts[text_indices],
        words_per_text,
        words_per_line,
    )


def extract_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, width: int
) -> Windows:
    """Return all sliding windows of `width` words within the word lists given by `offsets` and `lengths`."""
    counts = np.maximum(lengths - width + 1, 0)
    window_starts = concat_ranges(offsets, counts)
    return Windows(
        rolling_hash(word_hashes, width)[window_starts], window_starts, counts
    )


def rolling_hash(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words."""
    return mix_bits(
        rolling_reduce(
            word_hashes,
            width,
            lambda head, tail, n: head * np.uint64(pow(_HASH_BASE, n, 1 << 64)) + tail,
        )
    )


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log width) passes of `combine(heads, tails, tail_width)`."""
    if width == 1:
        return values
    tail_width = 1 if width % 2 else width // 2
    heads = rolling_reduce(values, width - tail_width, combine)
    tails = (values if width % 2 else heads)[width - tail_width :]
    return combine(heads[: len(tails)], tails, tail_width)


def extract_trigrams(
    texts: list[bytes], translation_table: bytes, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each translated byte, and the trigram count per text.

    Each text is padded with a trailing space. Trigrams whose middle byte is a space hash to 0.
    """
    data = np.frombuffer(
        b" ".join([b"", *texts, b" "]).translate(translation_table), np.uint8
    ).astype(np.uint32)
    hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> (
        32 - hash_bits
    )
    return (hashes * (data[1:-1] != ord(" "))).astype(np.intp), np.array(
        [len(text) + 1 for text in texts]
    )
