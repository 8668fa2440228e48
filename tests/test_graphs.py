"""Compare graph algorithms and the jobs that use them with brute-force implementations."""

import random
from itertools import pairwise

import pytest

from hubtally.definitions import load_sql_definition
from hubtally.operators.components import connected_components
from hubtally.operators.graphs import page_rank, shortest_paths
from hubtally.plans.parcels.network import station_fastest_routes, station_flow_rank
from tests import brute_force
from tests.support import (
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    make_scan,
    source,
)


def fetch_legs(data_dir, weight_column, min_moves=1):
    legs = (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("station_transit_times"))
        .filter(f"moves >= {min_moves}")
    )
    return legs.select(f"from_station_id, to_station_id, {weight_column}").fetchall()


def test_connected_components_when_graph_spans_multiple_chunks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(4)
    chain_edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    star_edges = [(2**40, 1000 + n) for n in range(150)]
    random_edges = [(rng.randint(300, 420), rng.randint(300, 420)) for _ in range(70)]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, (9999, 9999)]
    edges_df = make_df(spark, "a bigint, b bigint", [*edges, (5000, None)])
    components_df = connected_components(edges_df, "a", "b", batches_per_chunk=1)
    assert collect_sorted_rows(components_df) == sorted(
        brute_force.find_connected_components(edges).items()
    )


def test_shortest_paths_with_long_chains_zero_cost_cycles_and_ties(spark):
    rng = random.Random(5)
    edges = [(n, n + 1, 1) for n in range(17)] + [
        (0, 17, 18),
        (0, 4, 4),
        (3, 2, 0),
        (2, 3, 0),
        (5, 0, 0),
        (99, 0, 1),
    ]
    edges += [(17, 20, 0)] + [
        (rng.randint(20, 40), rng.randint(20, 40), rng.randint(0, 3)) for _ in range(80)
    ]
    paths_df = shortest_paths(
        make_df(spark, "source bigint, target bigint, cost bigint", edges), 0
    )
    assert collect_sorted_rows(paths_df) == brute_force.find_shortest_paths(edges, 0)


def test_graphs_without_edges(spark):
    edges_df = make_df(
        spark, "source bigint, target bigint, cost bigint, weight bigint", []
    )
    assert collect_sorted_rows(shortest_paths(edges_df, 100)) == [(100, 0, 0)]
    assert collect_sorted_rows(page_rank(edges_df, 2, 0.85)) == []
    assert collect_sorted_rows(connected_components(edges_df, "source", "target")) == []


def test_fastest_routes_match_brute_force(spark, rough_tables):
    edges = fetch_legs(rough_tables, "median_seconds", min_moves=3)
    assert collect_sorted_rows(
        station_fastest_routes(spark, rough_tables)
    ) == brute_force.find_shortest_paths(edges, 100)


def test_flow_rank_matches_brute_force(spark, medium_tables):
    edges = fetch_legs(medium_tables, "moves")
    assert {edge[1] for edge in edges} - {
        edge[0] for edge in edges
    }, "some stations should send nothing on"
    scores = dict(collect_sorted_rows(station_flow_rank(spark, medium_tables)))
    assert scores == pytest.approx(
        brute_force.compute_page_rank(edges, 20, 0.85), rel=1e-10
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_station_moves_ignore_duplicate_and_incomplete_scans(spark):
    events = [(100, 0), (None, 1), (3, None), (1, 5), (1, 6), (2, 6)]
    scans = [
        make_scan(parcel_id, None, content_station_id=station, ctime=ctime)
        for parcel_id in "abc"
        for station, ctime in events
    ]
    scans += [
        make_scan("a", 8, content_station_id=100, ctime=9),
        make_scan(None, 8, content_station_id=4),
    ]
    tables = source(spark, tracking_log=scans * 3)
    assert collect_sorted_rows(station_fastest_routes(spark, tables)) == [
        (1, 5, 1),
        (2, 5, 2),
        (100, 0, 0),
    ]
    expected = brute_force.compute_page_rank(
        [(100, 1, 3), (1, 2, 3), (2, 100, 1)], 3, 0.85
    )
    assert dict(
        collect_sorted_rows(station_flow_rank(spark, tables, iterations=3))
    ) == pytest.approx(expected)
