"""Quality filters with thresholds that adapt to each language and source.

Two base rules apply to every text: it must have at least ten words, and at most 20% of them may fall in repeated
five-word windows. All other thresholds are fitted to the data. Each signal gets a quantile sketch per language and
source, and a document fails if it lies far outside its group's interquartile range (IQR). Unlike a percentile cutoff,
IQR fences drop nothing from a clean group. This assumes that no single defect affects more than a quarter of a group.
"""

from __future__ import annotations

from collections import Counter
from string import ascii_letters, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from hubtally.llm import sketches
from hubtally.llm.arrays import lengths_to_offsets
from hubtally.llm.frames import join_lookup_by_size
from hubtally.llm.tasks import with_computed_columns
from hubtally.llm.words import extract_windows, extract_words
from hubtally.operators.joins import lookup
from hubtally.sources.scratch import materialise
from hubtally.sources.warehouse import Source, read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

GROUP_KEYS = ("lang", "source")
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
COUNT_COLUMNS = (
    *BASE_COUNT_COLUMNS,
    "n_lines",
    "n_capitals",
    "n_letters",
    "n_stutters",
)

_SPACES_AND_CONTINUATIONS = bytes([*b" \t\n\v\f\r", *range(0x80, 0xC0)])
_CAPITALS = ascii_uppercase.encode()
_LETTERS = bytes([*ascii_letters.encode(), *range(0xC0, 0x100)])


class QualitySignal(NamedTuple):
    """A ratio of two counts, with the directions to check for outliers and a floor on each group's IQR."""

    count: str
    per: str
    least_spread: float
    too_low: bool = False
    too_high: bool = True


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.06),
    "stutters": QualitySignal("n_stutters", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "n_words", 0.05),
    "letters": QualitySignal(
        "n_letters", "word_chars", 0.05, too_low=True, too_high=False
    ),
}


def add_quality_metrics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace `COUNT_COLUMNS` and `base_failed`. Counts cover the whole text and are 0 if it is null or empty.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are not counted.
    `n_repeat_words` counts the words in five-word windows that occur more than once, including first occurrences.
    `n_capitals` counts A-Z, and `n_stutters` counts words that repeat the previous word. `n_letters` treats every
    non-ASCII character as a letter.
    """
    with_counts = with_computed_columns(
        df,
        text,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and `signal` from the rows that pass the base rules."""
    values = {"words": col("n_words").cast("double")} | {
        name: _signal_ratio(signal) for name, signal in SIGNALS.items()
    }
    signal_map = create_map(
        *[part for name, value in values.items() for part in (lit(name), value)]
    )
    unpivoted = metrics.filter("NOT base_failed").select(
        *GROUP_KEYS, explode(signal_map).alias("signal", "value")
    )
    return sketches.build_sketches(unpivoted, [*GROUP_KEYS, "signal"], "value")


def compute_group_quartiles(
    signal_sketches: DataFrame, min_rows: int = 100
) -> DataFrame:
    """Compute `norms`, a map from each signal to its quartiles, per language and source.

    Groups with fewer than `min_rows` rows fall back to the merged sketches of their language, then of the whole corpus.
    """
    quartiles = (
        signal_sketches.select(*GROUP_KEYS, "signal")
        .distinct()
        .withColumn("quartiles", lit(None))
    )
    for depth in range(len(GROUP_KEYS) + 1):
        keys = [*GROUP_KEYS[:depth], "signal"]
        estimates = sketches.estimate_quantiles(
            signal_sketches, keys, (0.25, 0.5, 0.75)
        ).filter(col("count") >= (depth and min_rows))
        joined = lookup(quartiles, estimates.drop("count"), keys, nulls_match=True)
        quartiles = joined.withColumn(
            "quartiles", coalesce("quantiles", "quartiles")
        ).drop("quantiles")
    return quartiles.groupBy(*GROUP_KEYS).agg(
        map_from_entries(collect_list(struct("signal", "quartiles"))).alias("norms")
    )


def flag_outliers(
    metrics: DataFrame, quartiles: DataFrame | None = None, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Add `outliers` (the signals outside the group's IQR fences) and `kept` to the output of `add_quality_metrics`.

    Each fence lies `iqr_multiplier` IQRs beyond its quartile, and values exactly on it pass. Ratios are noisier for
    short texts, so for a text below its group's median word count the margin is scaled by sqrt(median / word count).

    `quartiles` are fitted to the input unless provided; rows from a group they don't cover are checked only against the
    base rules. A null language or source forms its own group, and duplicate rows each count. Existing output columns
    are replaced, any `norms` column is dropped, and all others pass through.
    """
    if quartiles is None:
        quartiles = materialise(
            compute_group_quartiles(materialise(sketch_signals(metrics))).hint(
                "rebalance"
            )
        )
    joined = join_lookup_by_size(
        metrics, quartiles, {name: col(name) for name in GROUP_KEYS}
    )
    length_factor = sqrt(
        greatest(try_divide(col("norms")["words"][1], "n_words"), lit(1.0))
    )
    outliers = [
        when(_is_outlier(name, signal, iqr_multiplier * length_factor), name)
        for name, signal in SIGNALS.items()
    ]
    flagged = joined.withColumn("outliers", array_compact(array(*outliers))).drop(
        "norms"
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def document_quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's counts, its `base_failed` and `kept` flags, and its outlier signals."""
    documents = read_table(spark, source, "documents", as_stored=True).select(
        "doc_id", "text", *GROUP_KEYS
    )
    flagged = flag_outliers(materialise(add_quality_metrics(documents).drop("text")))
    return flagged.select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def _signal_ratio(signal: QualitySignal) -> Column:
    return try_divide(signal.count, signal.per)


def _is_outlier(name: str, signal: QualitySignal, iqr_multiplier: Column) -> Column:
    q1 = col("norms")[name][0]
    q3 = col("norms")[name][2]
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    is_low = _signal_ratio(signal) < q1 - margin
    is_high = _signal_ratio(signal) > q3 + margin
    return (is_low & signal.too_low) | (is_high & signal.too_high)


def _compute_text_counts(texts: list[bytes]) -> list[np.ndarray]:
    words = extract_words(texts)
    windows = extract_windows(
        words.hashes,
        lengths_to_offsets(words.per_text)[:-1],
        words.per_text,
        REPEAT_WINDOW,
    )
    # Hashes only prefilter texts that may contain a repeated window; those are then verified word by word.
    index_bits = len(texts).bit_length()
    keys = np.sort(
        windows.hashes.view(np.int64) << index_bits | words.texts[windows.firsts]
    )
    repeat_words = np.zeros(len(texts), np.int64)
    for text_index in np.unique(keys[1:][keys[1:] == keys[:-1]] % (1 << index_bits)):
        repeat_words[text_index] = _count_repeated_words(texts[text_index].split())

    repeat_text_indices = words.texts[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (words.texts[1:] == words.texts[:-1])
    ]
    characters, symbols, capitals, letters, lines, dup_lines = np.array(
        list(map(_count_chars_and_lines, texts))
    ).T.copy()
    adjacent_repeats = np.bincount(repeat_text_indices, minlength=len(texts))
    return [
        words.per_text,
        characters,
        symbols,
        dup_lines,
        repeat_words,
        lines,
        capitals,
        letters,
        adjacent_repeats,
    ]


def _count_chars_and_lines(text: bytes) -> tuple[int, ...]:
    """Count non-whitespace code points, symbols, capitals, letters, non-blank lines and duplicate lines."""
    characters = text.translate(None, _SPACES_AND_CONTINUATIONS)
    class_counts = [
        len(characters) - len(characters.translate(None, char_class))
        for char_class in (SYMBOLS, _CAPITALS, _LETTERS)
    ]
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(characters), *class_counts, len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(
        map(b" ".join, zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    )
    is_repeated = np.fromiter(map(Counter(windows).get, windows), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, np.int64)))
