"""Tests for SimHash near-duplicate grouping against a brute-force comparison of all fingerprint pairs."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hubtally.llm.bktree import build_forest, find_hamming_edges, search_forest
from hubtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    near_duplicate_groups,
)
from hubtally.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    find_reference_clusters,
    replace_words,
    generate_text,
    read_parquet_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def generate_similar_fingerprints(seed, count):
    """Generate signed fingerprints, each derived from an earlier one by flipping up to five bits."""
    rng = Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "one\vTWO",
        "a b a b a b",
        "É\xa0é x y z w",
        generate_text(1, 5000),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_forest_search_finds_all_matches_within_probed_tree(radius):
    nodes = np.random.default_rng(0).permutation(generate_similar_fingerprints(1, 400))
    sizes = np.array([1, 150, len(nodes) - 151])
    matches = search_forest(
        nodes, build_forest(nodes, sizes), sizes, nodes ^ 1, sizes, radius
    )
    tree_ids = np.repeat(range(3), sizes)
    values = nodes.tolist()
    same_tree_pairs = [
        (i, j)
        for i in range(len(nodes))
        for j in range(len(nodes))
        if tree_ids[i] == tree_ids[j]
    ]
    assert sorted(zip(*matches)) == [
        (i, j)
        for i, j in same_tree_pairs
        if reference_hamming_distance(values[i] ^ 1, values[j]) <= radius
    ]


@pytest.mark.parametrize(
    ("shard_size", "max_broadcast_nodes"), [(512, 10**6), (7, 10**6), (4, 0)]
)
def test_sharding_preserves_clusters_with_broadcast_or_shuffle_join(
    spark, settings, shard_size, max_broadcast_nodes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    values = generate_similar_fingerprints(2, 700)
    with ScratchSpace(spark) as scratch:
        edges_df = find_hamming_edges(
            make_df(spark, "fingerprint bigint", zip(values)),
            3,
            scratch,
            shard_size,
            max_broadcast_nodes,
        )
        reference_edges = [
            pair
            for pair in combinations(values, 2)
            if reference_hamming_distance(*pair) <= 3
        ]
        assert find_reference_clusters(
            values, collect_sorted_rows(edges_df)
        ) == find_reference_clusters(values, reference_edges)
        assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(
            max_broadcast_nodes
        )


def test_near_duplicate_groups_match_brute_force(spark, large_tables):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_parquet_rows(large_tables, "documents")
    }
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    component_ids = find_reference_clusters(
        fingerprints,
        [
            (a, b)
            for a, value in zip(ids, values)
            for b in ids[np.bitwise_count(values ^ value) <= 3]
        ],
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in component_ids.items()
    )
    result = collect_sorted_rows(
        near_duplicate_groups(spark, large_tables),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert result == [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 30_000)
    short_texts = [generate_text(seed, 50) for seed in range(2, 7)]
    rows = [
        (9, long_text),
        (3, replace_words(long_text, 5)),
        (None, long_text),
        (8, None),
        (7, ""),
        (20, " "),
    ]
    rows += (
        [(1, short_texts[0])] * 3
        + [(None, short_texts[1])] * 2
        + [(5, short_texts[2]), (5, short_texts[3])]
    )
    rows += [(doc_id, short_texts[4]) for doc_id in range(100, 400)]
    documents_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "fingerprint",
        "group",
        "row",
        "claims",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        (3, replace_words(long_text, 5)),
        (7, ""),
        *zip((1, None, 5, 5, 100), short_texts),
    ]
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_texts_df(spark, [])).count() == 0
