"""Tests comparing the relational operators with brute-force results, covering hot keys, nulls and ties."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from hubtally.operators.aggregates import (
    count_distinct_where,
    most_complete_row,
    max_row_per_key,
    min_row_per_key,
)
from hubtally.operators.changes import flag_duplicates, tag_changes
from hubtally.operators.joins import lookup, flag_membership
from hubtally.operators.quantiles import summarize_distribution
from hubtally.operators.sequences import SequenceWindow, join_next_event
from hubtally.operators.skew import (
    HOT_KEY_ROWS_CONF,
    filter_by_keys,
    salted_lookup,
    split_hot_keys,
)
from hubtally.operators.timeline import (
    close_intervals,
    forward_fill_days,
    join_as_of,
    filter_run_starts,
)
from tests.support import day, make_df, collect_sorted_rows


def test_null_safe_join_is_opt_in(spark):
    df = make_df(spark, "key int", [(0,), (1,), (None,)])
    lookup_df = make_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        (0, None),
        (1, "one"),
        (None, None),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"], nulls_match=True)) == [
        (0, None),
        (1, "one"),
        (None, "none"),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"], "left_anti")) == [
        (0,),
        (None,),
    ]
    assert collect_sorted_rows(
        flag_membership(df, lookup_df.union(lookup_df), ["key"], "is_in")
    ) == [(0, False), (1, True), (None, False)]


def test_conditional_distinct_counts(spark):
    rows = [(1, "a", 1), (1, "a", 1), (1, "a", 2), (1, None, 1), (2, "b", None)]
    df = make_df(spark, "g int, item string, kind int", rows)
    counts_df = count_distinct_where(
        df, ["g"], "item", {"ones": col("kind") == 1, "twos": col("kind") == 2}
    )
    assert collect_sorted_rows(counts_df) == [(1, 1, 1), (2, 0, 0)]


def test_row_aggregates_return_whole_rows(spark):
    df = make_df(
        spark,
        "a int, key int, b string",
        [(2, 1, None), (1, 1, "z"), (1, 1, "é"), (None, 1, "a")],
    )
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["a"])) == [(2, 1, None)]
    assert collect_sorted_rows(min_row_per_key(df, ["key"], ["a"])) == [(None, 1, "a")]
    assert collect_sorted_rows(
        df.agg(most_complete_row(["a", "b"]).alias("row")).select("row.*")
    ) == [(1, "z")]


def test_hot_key_split_assigns_each_row_to_exactly_one_side(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    df = spark.range(900, numPartitions=3).selectExpr(key_expr)
    non_hot_df, hot_df = split_hot_keys(df, ["key"])
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [
        (-1, 300),
        (None, 300),
    ]
    assert collect_sorted_rows(non_hot_df.union(hot_df)) == collect_sorted_rows(df)
    assert split_hot_keys(non_hot_df, ["key"])[1] is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_unsalted_lookup(spark, how, nulls_match):
    df = spark.range(800, numPartitions=5).selectExpr(
        "nullif(IF(id % 4 = 3, id, id % 4), 0) AS key"
    )
    lookup_df = make_df(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (7, "c"), (None, "d")]
    )
    salted_df, unsalted_df = (
        join_fn(df, lookup_df, ["key"], how, nulls_match=nulls_match)
        for join_fn in (salted_lookup, lookup)
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


@pytest.mark.parametrize("count", [0, 3, 4])
def test_filter_by_keys_around_broadcast_threshold(spark, monkeypatch, count):
    monkeypatch.setattr("hubtally.operators.skew.MAX_BROADCAST_KEYS", 3)
    df, keys_df = spark.range(6), spark.range(count)
    assert collect_sorted_rows(filter_by_keys(df, keys_df, "left_semi")) == [
        (n,) for n in range(count)
    ]
    assert collect_sorted_rows(filter_by_keys(df, keys_df, "left_anti")) == [
        (n,) for n in range(count, 6)
    ]


def test_sequence_window_handles_hot_and_non_hot_keys(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", None, f"k{n % 40}"]), n, rng.choice([None, 1, 2]), n % 3)
        for n in range(600)
    ]
    rows += [("hot", None, 9, 1)]
    expected = set()
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        values, running_totals = [row[2] for row in group_rows], accumulate(
            row[3] for row in group_rows
        )
        expected |= {
            (*row, *window_values)
            for row, *window_values in zip(
                group_rows, [None, *values], [*values[1:], None], running_totals
            )
        }

    shuffled_df = make_df(
        spark,
        "key string, time int, value int, size int",
        rng.sample(rows * 2, 2 * len(rows)),
    )
    window = SequenceWindow(
        ["key"], ["time"], previous=["value"], following=["value"], running=["size"]
    )
    actual = collect_sorted_rows(window.over(shuffled_df, distinct=True))
    assert set(actual) == expected
    assert len(actual) == len(expected)


def test_change_flags_require_non_null_values_and_entity_flags_require_non_null_key(
    spark,
):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", 3, "y"),
        ("b", 1, "x"),
        ("b", None, "X"),
    ]
    rows += [(None, 1, "x"), (None, 2, "y")]
    tagged_df = tag_changes(
        make_df(spark, "name string, n int, v string", rows),
        "name",
        ["n"],
        {"changed": "v"},
    )
    assert tagged_df.columns == ["name", "n", "v", "prev_v", "changed", "changed_all"]
    assert [row[3:] for row in collect_sorted_rows(tagged_df)] == [
        (None, 0, 0),
        ("x", 0, 0),
        (None, 0, 0),
        (None, 0, 1),
        ("x", 1, 1),
        (None, 0, 0),
        ("x", 1, 0),
    ]


def test_hot_key_split_preserves_change_tags_with_many_duplicates(spark, settings):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "IF(id % 2 = 0, 'N/A', NULL) AS name",
        "IF(id % 100 < 4, id % 7, 3) AS n",
        "string(nullif(n, 5)) AS v",
    )
    split_result = collect_sorted_rows(tag_changes(df, "name", ["n"], {"changed": "v"}))
    settings({HOT_KEY_ROWS_CONF: "1000000"})
    assert split_result == collect_sorted_rows(
        tag_changes(df, "name", ["n"], {"changed": "v"})
    )


def test_duplicate_flags_include_null_keys_and_first_occurrence(spark):
    df = make_df(
        spark,
        "a int, b int, note string",
        [(1, 1, "x"), (1, 2, "x"), (None, 1, "x"), (None, 1, "y")],
    )
    assert [
        row[-1] for row in collect_sorted_rows(flag_duplicates(df, ["a", "b"]))
    ] == [0, 0, 1, 1]


def test_intervals_are_start_inclusive_and_end_exclusive(spark):
    history_rows = [
        (1, day(2), "a"),
        (1, day(3), "a"),
        (1, day(4), None),
        (1, day(5), None),
    ]
    history_df = make_df(spark, "id int, valid_from date, v string", history_rows)
    intervals_df = close_intervals(
        filter_run_starts(history_df, ["v"], ["id"], "valid_from"), ["id"]
    )
    days_df = make_df(spark, "id int, d date", [(1, day(n)) for n in (1, 2, 3, 4, 99)])
    actual = collect_sorted_rows(
        join_as_of(days_df, intervals_df, ["id"], "d"), "d", "valid_from"
    )
    assert [start for _, start in actual] == [None, day(2), day(2), day(4), day(4)]


def test_forward_fills_missing_days(spark):
    df = make_df(spark, "d date, v int", [(day(1), 5), (day(3), 6)])
    filled_df = forward_fill_days(df, [], "d", until=lit(day(4)))
    assert collect_sorted_rows(filled_df) == [
        (day(1), 5, False),
        (day(2), 5, True),
        (day(3), 6, False),
        (day(4), 6, True),
    ]


def test_exact_percentiles_across_bins(spark):
    rng = random.Random(2)
    values = [
        rng.choice([65_535, 65_536, rng.randint(-(10**6), 10**7)]) for _ in range(900)
    ]
    rows = [(rng.choice([None, 1, rng.randrange(50)]), value) for value in values]
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    result_df = summarize_distribution(
        make_df(spark, "key int, v bigint", rows),
        ["key"],
        "v",
        percentiles,
        {"low": col("v") < 0},
    )
    summary_rows = collect_sorted_rows(
        result_df, "key", "size", "smallest", "low", *percentiles
    )
    assert len(summary_rows) == len(groups)
    for key, size, min_value, negative_count, *percentile_values in summary_rows:
        group_values = groups[key]
        assert (size, min_value, negative_count) == (
            len(group_values),
            group_values[0],
            sum(value < 0 for value in group_values),
        )
        assert percentile_values == [
            group_values[math.ceil(percentile * size / 100) - 1]
            for percentile in percentiles.values()
        ]


def test_next_event_join_uses_inclusive_range_bounds(spark):
    rng = random.Random(3)
    rows = [(key, time) for key in "ab" for time in range(-40, 200)] * 2
    events = [(rng.choice("ac"), rng.randint(-30, 190)) for _ in range(25)]
    expected = [
        (
            k,
            t,
            min(
                (e for key, e in events if key == k and t <= e <= t + 10), default=None
            ),
        )
        for k, t in rows
    ]
    schema = "key string, time bigint"
    joined_df = join_next_event(
        make_df(spark, schema, rows),
        make_df(spark, schema, events),
        ["key"],
        "time",
        10,
        "next",
    )
    assert collect_sorted_rows(joined_df) == sorted(expected, key=lambda row: row[:2])
