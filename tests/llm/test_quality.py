"""Tests for quality metrics against a reference, and for per-group outlier thresholds. Low-quality text is synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from hubtally.llm import sketches
from hubtally.llm.quality import (
    BASE_COUNT_COLUMNS,
    document_quality_verdicts,
    flag_outliers,
    add_quality_metrics,
)
from tests.llm.corpus import (
    generate_text,
    read_parquet_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words))


def test_counts_and_base_rules_on_edge_cases(spark):
    repeated_phrase = f"{generate_text(1, 5)} x {generate_text(1, 5)}"
    texts = [
        None,
        "",
        " \n\n ",
        "a\r\na\na\n \n \na",
        "é\xa0𝒳\x1c<#>\v&",
        "a " * 5,
        "a " * 6,
        generate_text(2, 9),
        generate_text(2, 10),
    ]
    texts += [
        f"{repeated_phrase} {generate_text(3, 39)}",
        f"{repeated_phrase} {generate_text(3, 38)}",
        generate_text(4, 100_000),
    ]
    result = collect_sorted_rows(
        add_quality_metrics(
            add_conflicting_columns(make_texts_df(spark, texts), "n_words")
        ),
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
    )
    assert result == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in result[7:]] == [True, False, False, True, False]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 4000), np.zeros(1000))
    values_df = make_df(
        spark,
        "part int, value double",
        [(n % 7, value) for n, value in enumerate([*values.tolist(), None])],
    )
    sketches_df = sketches.build_sketches(values_df, ["part"], "value")
    probabilities = [0.1, 0.25, 0.5, 0.99, 1.0]
    assert collect_sorted_rows(sketches.merge(sketches_df, [])) == collect_sorted_rows(
        sketches.build_sketches(values_df, [], "value")
    )
    [(count, quantiles)] = collect_sorted_rows(
        sketches.estimate_quantiles(sketches_df, [], probabilities)
    )
    assert count == 5000
    assert quantiles == pytest.approx(
        np.quantile(values, probabilities, method="inverted_cdf"),
        rel=sketches.RELATIVE_ERROR,
    )


def test_outlier_thresholds_depend_on_group(spark):
    def generate_price_text(seed):
        return generate_text(seed, 120).replace(" ", "$ ")

    rows = [(None, generate_text(seed, 120), "en", "news") for seed in range(500)]
    rows += [(None, generate_price_text(seed), "en", None) for seed in range(110)]
    cases = {
        "priced news": (generate_price_text(1), "en", "news"),
        "priced shop": (generate_price_text(1), "en", None),
        "priced, small source": (generate_price_text(1), "en", "new"),
        "priced, small language": (generate_price_text(1), None, None),
        "plain shop": (generate_text(1, 120), "en", None),
        "shouting": (generate_text(1, 120).upper(), "en", "news"),
        "short with a price": (f"{generate_text(1, 10)} $5 & $6", "en", "news"),
        "null": (None, "xx", "yy"),
    }
    rows += [(name, *case) for name, case in cases.items()]
    documents_df = make_df(
        spark, "name string, text string, lang string, source string", rows
    )
    flagged_df = flag_outliers(
        add_quality_metrics(
            add_conflicting_columns(
                documents_df, "norms", "kept", "signal", "value", "count"
            )
        )
    )
    assert Counter(
        (name, kept, *outliers)
        for name, kept, outliers in collect_sorted_rows(
            flagged_df, "name", "kept", "outliers"
        )
    ) == {
        (None, True): 610,
        ("priced news", False, "symbols"): 1,
        ("priced shop", True): 1,
        ("priced, small source", False, "symbols"): 1,
        ("priced, small language", False, "symbols"): 1,
        ("plain shop", True): 1,
        ("shouting", False, "capitals"): 1,
        ("short with a price", True): 1,
        ("null", False): 1,
    }


def test_quality_verdicts_match_labels(spark, large_tables):
    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(document_quality_verdicts(spark, large_tables))
    }
    assert all(
        result[row["doc_id"]][:6] == reference_quality_counts(row["text"])
        for row in read_parquet_rows(large_tables, "documents")
    )
    outcomes = Counter(
        (row["quality"], *result[row["doc_id"]][5:7])
        for row in read_parquet_rows(large_tables, "labels")
    )
    assert outcomes[0, True, True] == outcomes[1, True, True] == 0
    assert outcomes[1, False, False] < 0.002 * outcomes[1, False, True]
    assert outcomes[0, False, True] < 0.02 * outcomes[0, False, False]
