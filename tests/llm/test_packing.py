"""Tests for the validity, completeness and efficiency of sequence packing."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest

from hubtally.llm.bpe import ID_TYPE, Tokenizer
from hubtally.llm.configurations import (
    find_best_configurations,
    plan_sequences,
    solve_relaxation,
)
from hubtally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packed_document_pieces,
)
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_knapsack_finds_best_configuration_per_size_class():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.26, 0.33, 0.5])
    feasible_configs = [
        config for config in np.ndindex(8, 5, 4, 3) if sizes @ config <= 23
    ]
    best_configs = find_best_configurations(sizes, prices, 23)
    assert (best_configs @ sizes <= 23).all()
    assert best_configs @ prices == pytest.approx(
        [
            max(prices @ config for config in feasible_configs if config[n])
            for n in range(4)
        ]
    )


def test_linear_program_finds_optimum_missed_by_best_fit():
    histogram = {1004: 120, 1034: 60, 1044: 60, 2058: 60}
    sizes, demands = np.array(list(histogram.items())).T
    configs, sequence_counts = solve_relaxation(sizes, demands, 4096)
    assert sequence_counts @ configs == pytest.approx(demands, rel=1e-3)
    assert best_fit_decreasing(Counter(histogram).elements(), 4096) == 110
    assert sum(batch.sequences for batch in plan_sequences(histogram, 4096)) == 90


@pytest.mark.parametrize(
    ("least", "most"), [(1, 512), (129, 256), (40, 300), (512, 512)]
)
def test_plan_packs_each_piece_once_and_is_no_worse_than_best_fit(least, most):
    rng = Random(least)
    lengths = [rng.randint(least, most) for _ in range(1500)]
    plan = plan_sequences(Counter(lengths), 512)
    assert sorted(
        length for batch in plan for length in batch.lengths * batch.sequences
    ) == sorted(lengths)
    assert max(sum(batch.lengths) for batch in plan) <= 512
    assert sum(batch.sequences for batch in plan) <= best_fit_decreasing(lengths, 512)


def test_plan_stays_small_for_billions_of_pieces():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 513)}
    plan = plan_sequences(histogram, 512)
    assert len(plan) < 5000
    assert sum(batch.sequences for batch in plan) * 512 < 1.001 * sum(
        n * count for n, count in histogram.items()
    )


def test_packing_round_trips_all_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 31),
        (4, "a " * 32),
        (5, generate_text(1, 2000)),
        (None, "no id"),
        *[(6, "twice")] * 2,
    ]
    rows += [(doc_id, "one common length") for doc_id in range(100, 300)]
    documents_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "ids",
        "piece",
        "length",
        "starts",
    )
    pieces_df = add_conflicting_columns(
        tokenize_and_split(documents_df, Tokenizer(), capacity=32),
        "offset",
        "number",
        "payload",
        "cell",
    )
    packed_df = pack_pieces(pieces_df, capacity=32)
    count_valid_sequences(packed_df, 32)
    assert collect_sorted_rows(
        packed_df.filter("doc_id < 5"), "doc_id", "piece", "start", "length"
    ) == [
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 32),
        (4, 0, 0, 32),
        (4, 1, 32, 1),
    ]
    unpacked = [
        (doc_id, tuple(piece.tolist()))
        for _, ids, doc_ids, lengths in collect_sorted_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, ID_TYPE), np.cumsum(lengths))
        )
    ]
    encoded = [
        (doc_id, (*ids, 1))
        for (doc_id, _), ids in zip(
            rows, encode_with_reference_tokenizer(text for _, text in rows)
        )
    ]
    assert Counter(unpacked) == Counter(
        (doc_id, ids[start : start + 32])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 32)
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length int"
    assert pack_pieces(make_df(spark, schema, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(spark, schema, [(1, 0, length) for length in (0, 1, 4097, None)])
        )


def test_document_packing_is_no_worse_than_best_fit(spark, medium_tables):
    documents = read_parquet_rows(medium_tables, "documents")
    encoded = [
        np.array([*ids, 1], ID_TYPE)
        for ids in encode_with_reference_tokenizer(row["text"] for row in documents)
    ]
    expected = [
        (
            row["doc_id"],
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            crc32(ids[start : start + 4096]),
        )
        for row, ids in zip(documents, encoded)
        for start in range(0, len(ids), 4096)
    ]
    result = packed_document_pieces(spark, medium_tables)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int", *["bigint"] * 5]
    assert collect_sorted_rows(result, *result.columns[:5]) == sorted(expected)
    assert count_valid_sequences(result, 4096) <= best_fit_decreasing(
        [piece[3] for piece in expected], 4096
    )
