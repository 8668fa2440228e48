"""Check the edit-distance join against a brute-force comparison of all pairs."""

import random
from itertools import product

from hubtally.definitions import load_sql_definition
from hubtally.operators.similarity import find_edit_distance_pairs
from hubtally.plans.roster.drivers import similar_driver_names
from tests import brute_force
from tests.support import (
    connect_duckdb,
    make_driver,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    source,
)

LETTERS = "abñ𝒳 \x00"


def add_typos(text, rng):
    for _ in range(rng.randint(1, 2)):
        position = rng.choice([0, len(text), rng.randint(0, len(text))])
        text = (
            text[:position]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_edit_distance_pairs_match_brute_force(spark):
    rng = random.Random(6)
    texts = {
        "".join(letters)
        for length in range(6)
        for letters in product("xy", repeat=length)
    }
    for length in [3, 4, 5, 8, 8, 13, 21, 150] * 3:
        base = "".join(rng.choices(LETTERS[: rng.randint(1, len(LETTERS))], k=length))
        texts |= {base, *[add_typos(base, rng) for _ in range(rng.choice([1, 6]))]}
    pairs_df = find_edit_distance_pairs(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert collect_sorted_rows(
        pairs_df, "text_a", "text_b", "distance"
    ) == brute_force.find_similar_pairs(texts)


def test_long_strings_are_matched_without_builtin_levenshtein(spark):
    base = "".join(random.Random(1).choices("abcñ", k=100_000))
    texts = [f"x{base}x", f"y{base}y", f"x{base[:50_000]}{base[50_001:]}x"]
    pairs_df = find_edit_distance_pairs(
        make_df(spark, "number int, text string", enumerate(texts)), "text"
    )
    assert "levenshtein" not in get_physical_plan(pairs_df)
    assert sorted(
        (min(a, b), max(a, b), distance)
        for a, b, distance in collect_sorted_rows(
            pairs_df, "number_a", "number_b", "distance"
        )
    ) == [
        (0, 1, 2),
        (0, 2, 1),
    ]


def test_similar_driver_names(spark, rough_tables):
    names = (
        connect_duckdb(rough_tables)
        .sql(load_sql_definition("folded_drivers"))
        .filter("length(name) >= 8")
    )
    driver_counts = dict(names.aggregate("name, count(DISTINCT driver_id)").fetchall())
    expected = [
        (a, b, distance, driver_counts[a], driver_counts[b])
        for a, b, distance in brute_force.find_similar_pairs(driver_counts)
    ]
    assert expected
    assert collect_sorted_rows(similar_driver_names(spark, rough_tables)) == expected


def test_names_are_normalised_before_comparison(spark):
    drivers = [
        (1, "Ana Cruz"),
        (1, "Ana Cruz"),
        (2, " ANA\xa0\tcruz"),
        (3, "Ana Curz"),
        (4, "Ana Cru"),
    ]
    drivers += [
        (None, "Ana Crux"),
        (5, None),
        (6, "Ana Cruz" * 40),
        (7, "Ana Cruz" * 39 + "Ana Cru"),
    ]
    pairs = collect_sorted_rows(
        similar_driver_names(
            spark,
            source(spark, driver_list=[make_driver(*driver) for driver in drivers]),
        )
    )
    assert pairs == [
        ("ana cruz", "ana curz", 2, 2, 1),
        ("ana cruz" * 39 + "ana cru", "ana cruz" * 40, 1, 1, 1),
    ]
