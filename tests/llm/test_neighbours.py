"""Tests for the block matrix join against a brute-force nearest neighbour search."""

import numpy as np
import pytest

from hubtally.definitions import load_sql_definition
from hubtally.llm.neighbours import (
    embedding_neighbours,
    nearest_neighbours,
    inner_product_bounds,
    quantise,
    search_lanes,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import (
    connect_duckdb,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_knn_search(query_ids, vectors, k):
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            (id_, vector)
            for id_, vector in vectors.items()
            if id_ != query_id and len(vector) == len(query)
        ]
        scored = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], id_)
            for id_, vector in candidates
        )
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_bounds_contain_exact_inner_products(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_t(2, (200, dimensions)) * 10.0 ** rng.integers(
        -30, 30, (200, 1)
    )
    lower, upper = inner_product_bounds(quantise(vectors[:50]), quantise(vectors))
    products = vectors[:50] @ vectors.T
    assert (lower <= products).all() and (products <= upper).all()


def test_bounds_prune_most_pairs():
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    lower, upper = inner_product_bounds(quantise(vectors[:50]), quantise(vectors))
    assert (upper >= np.sort(lower)[:, [-20]]).mean() < 0.02


def test_handles_ties_duplicates_and_invalid_vectors_across_tiles(spark):
    rng = np.random.default_rng(1)
    values = (
        rng.normal(size=(300, 8)) * rng.choice([0.01, 1, 1.001], (300, 1))
    ).astype(np.float32)
    values[::3] = values[0] * 3
    vectors = dict(enumerate(values.tolist(), -20)) | {
        400: [1.0, 2.0],
        401: [-1.0, 0.5],
        405: [1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("-inf")] * 8,
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [9.0] * 8),
        *zip(range(500, 600, 5), invalid_vectors),
    ]
    vectors_df = add_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows),
        "score",
        "rank",
        "query_id",
        "id",
        "vector",
        "dimensions",
    )
    result = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=7, block_values=200
    )
    assert collect_sorted_rows(result) == list(
        reference_knn_search([id_ for id_ in vectors if id_ % 5 == 0], vectors, 7)
    )
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize(
    ("tasks", "panel_blocks", "lanes"), [(1, 1, 1), (1, 100, 1), (3, 100, 3)]
)
def test_query_returns_k_rows_per_lane_regardless_of_tile_count(
    spark, settings, tasks, panel_blocks, lanes
):
    settings({"spark.sql.shuffle.partitions": str(tasks)})
    # Small integers produce many ties, both within and across tiles.
    vectors = dict(
        enumerate(
            np.random.default_rng(2).integers(1, 4, (2000, 4)).astype(float).tolist()
        )
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    search_args = (
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        5,
        100,
        panel_blocks,
    )
    assert search_lanes(*search_args).count() == 40 * 5 * lanes
    assert collect_sorted_rows(nearest_neighbours(*search_args)) == list(
        reference_knn_search(range(0, 2000, 50), vectors, 5)
    )


def test_blocks_with_fewer_than_k_candidates_prune_nothing(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    vectors = dict(
        enumerate(
            np.random.default_rng(3).normal(size=(40, 16)).astype(np.float32).tolist()
        )
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    result = nearest_neighbours(
        vectors_df.filter("vec_id < 3"), vectors_df, k=10, block_values=48
    )
    assert collect_sorted_rows(result) == list(
        reference_knn_search(range(3), vectors, 10)
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_df(spark, VECTORS_SCHEMA, []), make_df(spark, VECTORS_SCHEMA, [])
        ).count()
        == 0
    )


def test_embedding_neighbours_matches_sql_definition(spark, large_tables):
    connection = connect_duckdb(large_tables)
    connection.read_parquet(f"{large_tables}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(
        load_sql_definition("embedding_neighbours")
    ).to_arrow_table()
    result = embedding_neighbours(spark, large_tables).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert [row[:3] for row in collect_sorted_rows(result)] == [
        row[:3] for row in collect_sorted_rows(expected)
    ]
    assert [row[3] for row in collect_sorted_rows(result)] == pytest.approx(
        [row[3] for row in collect_sorted_rows(expected)], rel=1e-14
    )
