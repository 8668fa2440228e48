"""Tests for substring deduplication against a brute-force comparison of all paragraphs and word windows."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from hubtally.llm.minhash import cluster_paragraphs, paragraph_units, tune_bands
from hubtally.llm.substrings import (
    DedupConfig,
    documents_without_repeats,
    remove_duplicate_spans,
)
from hubtally.llm.words import extract_words
from hubtally.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    find_reference_clusters,
    replace_words,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def make_shingles(words, width=5):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def are_similar(left, right):
    return not left.isdisjoint(right) and len(left & right) / len(left | right) >= 0.8


def reference_substring_dedup(texts, min_words=50):
    """Return the words remaining in each document after brute-force deduplication."""
    removed_positions = {doc_id: set() for doc_id in texts}
    first_doc_by_window = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        words, start = text.encode().lower().split(), 0
        for pos in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    hash(tuple(words[pos : pos + min_words])), doc_id
                )
                < doc_id
            ):
                removed_positions[doc_id].update(range(pos, pos + min_words))
        for line in map(bytes.split, text.encode().lower().split(b"\n")):
            if len(line) >= min_words:
                paragraphs[doc_id, start, start + len(line)] = make_shingles(line)
            start += len(line)
    similar_pairs = [
        (a, b)
        for a, b in combinations(paragraphs, 2)
        if are_similar(paragraphs[a], paragraphs[b])
    ]
    for (doc_id, start, stop), (canonical_doc_id, *_) in find_reference_clusters(
        paragraphs, similar_pairs
    ).items():
        removed_positions[doc_id].update(
            range(start, stop) if canonical_doc_id < doc_id else ()
        )
    return {
        n: [
            word
            for pos, word in enumerate(text.encode().split())
            if pos not in removed_positions[n]
        ]
        for n, text in texts.items()
    }


def assert_matches_reference_dedup(result, texts, min_words=50):
    expected = reference_substring_dedup(texts, min_words)
    rows = collect_sorted_rows(result, "doc_id", "text", "removed_words")
    assert {doc_id: text.encode().split() for doc_id, text, _ in rows} == expected
    assert all(
        removed == len(texts[doc_id].encode().split()) - len(expected[doc_id])
        for doc_id, _, removed in rows
    )
    assert all(text == texts[doc_id] for doc_id, text, removed in rows if not removed)
    assert any(removed for *_, removed in rows)


def test_word_hashes_are_position_independent():
    texts = [b"", b"Ab\tb\x00 b", b" \n", "é\xa0b\r\n\nab b\n".encode()]
    words = extract_words(texts)
    raw_words = [
        texts[n][start:stop]
        for n, start, stop in zip(words.texts, words.starts, words.stops)
    ]
    assert raw_words == b" ".join(texts).split()
    assert (
        len(set(zip(words.hashes, map(bytes.lower, raw_words))))
        == len(set(words.hashes))
        == 4
    )
    assert (words.per_text.tolist(), words.per_line.tolist()) == (
        [0, 3, 0, 3],
        [0, 3, 0, 0, 1, 0, 2, 0],
    )


def test_lsh_bands_reach_target_recall_at_threshold():
    banding = tune_bands(0.8, 0.999)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.1) < 0.01
    # Replacing one word in fifty leaves 41 of 51 shingles in common.
    texts = [
        text.encode()
        for seed in range(2000)
        for text in (
            generate_text(seed, 50),
            replace_words(generate_text(seed, 50), 25),
        )
    ]
    keys = paragraph_units(extract_words(texts), 50, 5, banding).keys
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() >= 0.997
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(
        (41 / 51) ** banding.rows, abs=0.02
    )
    assert not np.any(keys[:-2] == keys[2:])
    with pytest.raises(ValueError, match="can't reach"):
        tune_bands(0.01, 0.999)


def test_pivot_clustering_matches_brute_force_within_bucket(spark):
    rng, base_text = Random(0), generate_text(0, 60)
    texts = [
        replace_words(base_text, *rng.sample(range(60), rng.randint(0, 2)))
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(seed, rng.randint(1, 20))} {base_text}"
        for seed in range(1, 60)
    ]
    texts += [
        " ".join(generate_text(99, 200).split()[start : start + 80])
        for start in range(0, 100, 7)
    ]
    texts = sorted(set(texts))
    shingle_sets = [make_shingles(text.split()) for text in texts]
    paragraph_ids = range(len(texts))
    expected = find_reference_clusters(
        paragraph_ids,
        [
            (a, b)
            for a, b in combinations(paragraph_ids, 2)
            if are_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    paragraphs_df = make_df(spark, "digest bigint, excerpt string", enumerate(texts))
    with ScratchSpace(spark) as scratch:
        actual = dict(
            collect_sorted_rows(
                cluster_paragraphs(
                    paragraphs_df.selectExpr("0L AS key", "digest"),
                    paragraphs_df,
                    0.8,
                    5,
                    scratch,
                )
            )
        )
    assert {
        paragraph_id: actual.get(paragraph_id, paragraph_id)
        for paragraph_id in paragraph_ids
    } == expected


def test_removes_duplicate_spans_and_preserves_other_content(spark):
    passage = generate_text(1, 50, "de")
    paragraph = generate_text(2, 90)
    short_passage = generate_text(3, 49)
    intra_doc_repeat = generate_text(4, 60)
    wrapped = re.sub(r"((?:\S+ ){6}\S+) ", "\\1\n", passage)
    cases = [
        (1, f"{passage} {generate_text(6, 30)}\n{paragraph}\n{short_passage}", ...),
        (2, f"Ünï {passage} after", "Ünï after"),
        (3, f"above\n{replace_words(paragraph, 45).upper()}\nbelow", "above\nbelow"),
        (4, f"lead {wrapped}\nnext  line", "lead \nnext  line"),
        (5, f"a {short_passage} b", ...),
        (6, f" {intra_doc_repeat}\n{intra_doc_repeat} ", ...),
        (6, f" {intra_doc_repeat}\n{intra_doc_repeat} ", ...),
        (7, replace_words(paragraph, 30, 60), ...),
        (8, f"{generate_text(5, 60_000)} {passage}", generate_text(5, 60_000)),
        (8, "another text with that id", ...),
        (9, None, ...),
        (10, "", ...),
        (None, passage, ...),
        *[(doc_id, paragraph, "") for doc_id in [100, *range(100, 300)]],
    ]
    documents_df = make_df(
        spark,
        "doc_id bigint, text string, place int",
        [(*case[:2], n) for n, case in enumerate(cases)],
    )
    result = remove_duplicate_spans(
        add_conflicting_columns(
            documents_df, "spans", "removed_words", "start", "digest"
        )
    )
    rows = collect_sorted_rows(result, "place", "text", "spans", "digest")
    assert [row[1] for row in rows] == [
        text if expected is ... else expected for _, text, expected in cases
    ]
    assert rows[1][2:] == ([{"start": 6, "stop": 6 + len(passage.encode())}], "theirs")


def test_removes_overlapping_spans_with_custom_config(spark):
    rng, texts = Random(3), {}
    sources = [generate_text(seed, 80).split() for seed in range(4)] + [
        ["again"] * 40,
        ["to", "and", "fro"] * 20,
    ]
    for doc_id in rng.sample(range(-50, 100), 90):
        starts = [
            (rng.choice(sources), rng.randrange(60)) for _ in range(rng.randint(1, 3))
        ]
        words = [
            word
            for source, start in starts
            for word in source[start : start + rng.randint(5, 40)]
        ]
        texts[doc_id] = "".join(
            word + rng.choices(" \n\t", [30, 1, 1])[0] for word in words
        )
    result = remove_duplicate_spans(
        make_df(spark, "doc_id bigint, text string", texts.items()),
        DedupConfig(min_words=13),
    )
    assert_matches_reference_dedup(result, texts, min_words=13)


def test_substring_dedup_matches_brute_force(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_tables, "documents")
    }
    assert_matches_reference_dedup(
        documents_without_repeats(spark, medium_tables), texts
    )
