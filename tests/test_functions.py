"""Tests for column expressions, using synthetic edge-case values."""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from hubtally import rules
from hubtally.functions import clock, text
from hubtally.operators.payloads import with_json_integers, with_json_object
from tests.support import make_df, collect_sorted_rows


def assert_expression_results(spark, data_type, expression, expected, column="value"):
    df = make_df(spark, f"{column} {data_type}", [(value,) for value in expected])
    assert dict(collect_sorted_rows(df.select(column, expression))) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_accepts_only_in_range_integers(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {"7": 7, " +007\t": 7, "-2147483648": -(2**31), "12\n": 12}
    invalid = [
        "2147483648",
        "1.0",
        "1.",
        "1e2",
        "",
        "-",
        "1 2",
        "\x011",
        "\u00a01",
        "\u0661",
        "1\u2028",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        text.parse_integer(col("value")),
        valid | dict.fromkeys(invalid),
    )
    bigint_cases = {"9007199254740993": 2**53 + 1, "9223372036854775808": None}
    assert_expression_results(
        spark, "string", text.parse_integer(col("value"), bits=64), bigint_cases
    )


def test_operator_tag_parsing(spark):
    valid = {"[12]bo": 12, "[ 12 ]": 12, "12]bo": 12, "[[1[2]]bo [x]": 12}
    invalid = ["12", "[12", "[]bo", "[x]y", "bo[12]", "", None]
    assert_expression_results(
        spark, "string", text.parse_tag_id("value"), valid | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark,
        "string",
        text.parse_tag_name("value"),
        {"[1] bo ": " bo ", "[[1]]b]": "]b]", "bo": "bo", "[1]": ""},
    )


def test_path_parsing_and_validation(spark):
    last_elements = {
        "[1,2,3]": 3,
        "4": 4,
        "[x, 5 ]": 5,
        "[]": None,
        "[1,]": None,
        "[1,2.5]": None,
        None: None,
    }
    assert_expression_results(
        spark, "string", text.last_path_element("value"), last_elements
    )
    long_path = "[" + ",".join(["12"] * 50_000) + "]"
    valid = dict.fromkeys(["[1,2]", "1, -2 ", "[[1],[2147483647]]", long_path], True)
    invalid = dict.fromkeys(
        ["", "[]", "[1,,2]", "[1,?]", "[2147483648]", "[1,\x012]", "[1 2]"], False
    )
    assert_expression_results(
        spark, "string", text.is_valid_path("value"), valid | invalid
    )


def test_tag_and_path_parsing_matches_reference_on_all_short_strings(spark):
    def parse_int(token):
        return int(token) if re.fullmatch(r"\s*[+-]?\d+\s*", token) else None

    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("[]1,- x", repeat=length)
    ]
    tag_ids = {
        s: parse_int(s.replace("[", "").split("]")[0]) if "]" in s else None
        for s in inputs
    }
    paths = {
        s: [
            parse_int(token) for token in s.replace("[", "").replace("]", "").split(",")
        ]
        for s in inputs
    }
    assert_expression_results(spark, "string", text.parse_tag_id("value"), tag_ids)
    assert_expression_results(spark, "string", text.path_elements("value"), paths)
    assert_expression_results(
        spark,
        "string",
        text.path_length("value"),
        {s: len(elements) for s, elements in paths.items()},
    )
    assert_expression_results(
        spark,
        "string",
        text.last_path_element("value"),
        {s: elements[-1] for s, elements in paths.items()},
    )
    assert_expression_results(
        spark,
        "string",
        text.is_valid_path("value"),
        {s: None not in elements for s, elements in paths.items()},
    )


def test_collapse_whitespace_does_not_trim_and_is_idempotent(spark):
    cases = {
        "  a   b c ": " a b c ",
        "\ta\tb\n": " a\tb ",
        "a\u00a0\u00a0b": "a\u00a0\u00a0b",
        " \t ": " ",
        "": "",
    }
    cases |= {"a\t\u2028": "a\t\u2028", None: None}
    assert_expression_results(
        spark,
        "string",
        text.collapse_whitespace("value"),
        cases | {collapsed: collapsed for collapsed in cases.values()},
    )


def test_normalize_text_preserves_composed_and_decomposed_accents(spark):
    assert_expression_results(
        spark,
        "string",
        text.normalize_text("value"),
        {"\u00a0PEÑA \t Jr ": "peña jr", "PEN\u0303A": "pen\u0303a"},
    )


def test_local_time_conversions_ignore_session_time_zone(spark):
    # This time falls in the session time zone's daylight saving time (DST) gap.
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert_expression_results(
        spark,
        "bigint",
        clock.local_time("value"),
        {1_710_009_000: dst_gap_time, None: None},
    )
    subsecond_cases = {dst_gap_time.replace(microsecond=500_001): 1_710_009_000_500_001}
    assert_expression_results(
        spark, "timestamp_ntz", clock.epoch_micros("value"), subsecond_cases
    )
    date_cases = {
        57_599: date(1970, 1, 1),
        57_600: date(1970, 1, 2),
        -28_801: date(1969, 12, 31),
        None: None,
    }
    assert_expression_results(spark, "bigint", clock.local_date("value"), date_cases)


def test_out_of_range_timestamps_do_not_raise(spark):
    for convert in (clock.local_time, clock.local_date, clock.seconds_to_micros):
        assert_expression_results(
            spark, "bigint", convert("value"), {-(2**63): None, 2**63 - 1: None}
        )
    partition_dates = {
        None: date(2000, 1, 1),
        -(2**63): date(2000, 1, 1),
        2**63 - 1: date(2100, 1, 1),
    }
    assert_expression_results(
        spark, "bigint", clock.to_partition_date("value"), partition_dates
    )


def test_business_classification_rules(spark):
    weights = {
        Decimal("3999.0"): 0,
        Decimal("3999.1"): 1,
        Decimal("-1.0"): 0,
        None: None,
    }
    assert_expression_results(
        spark,
        "decimal(12,1)",
        rules.classify_bulky_by_weight(),
        weights,
        "chargeable_weight",
    )
    vehicles = {
        "Tricycle": "3WC",
        "3WC": "3WC",
        "3WA": "3WL",
        "4WCV": "4WH",
        "2wl": "2wl",
        None: None,
    }
    assert_expression_results(
        spark, "string", rules.classify_vehicle(), vehicles, "fms_vehicle_type"
    )
    contracts = {
        rules.INDEPENDENT_CONTRACT: rules.INDEPENDENT_CONTRACT,
        None: rules.AGENCY_CONTRACT,
    }
    assert_expression_results(
        spark, "string", rules.classify_contract(), contracts, "contract_type"
    )


def test_with_json_integers_extracts_only_top_level_integers(spark):
    valid = dict.fromkeys(['{"a":5}', '{"a":"5"}', ' { "b": {"a": 1}, "a" : 5 }\n'], 5)
    invalid = [
        '{"A":5}',
        '{"b":{"a":5}}',
        '{"a":null}',
        '{"a":5.0}',
        '{"a":true}',
        '{"a":[5]}',
        '{"a":2147483648}',
    ]
    expected = valid | dict.fromkeys([*invalid, '{"a":5,"b', None])
    df = make_df(spark, "value string", [(value,) for value in expected])
    assert dict(collect_sorted_rows(with_json_integers(df, "value", "a"))) == expected


def test_with_json_object_requires_exactly_one_object(spark):
    malformed = [
        '{"a":5} x',
        '{"a":5}}',
        '{"a":5},{"a":6}',
        '{"a":5}]',
        "{'a':5}",
        '{"a":5,}',
        '{"a":NaN}',
        '{"a":5',
    ]
    other_invalid = ['[{"a":5}]', "null", "5", '""', "", " ", '{"a":5}],"length":7}']
    other_invalid += [
        '{"a":7}],"x":[1',
        '{"a":1}],"body":[{},{"a":7}',
        '{"a":7},{}],"x":[1',
    ]
    df = make_df(
        spark,
        "value string",
        [(value,) for value in ["{}", '{"b":"𝒳"}', *malformed, *other_invalid]],
    )
    valid_df = with_json_object(df, "value", "a string", "parsed").filter(
        "parsed IS NOT NULL"
    )
    assert collect_sorted_rows(valid_df, "value") == [('{"b":"𝒳"}',), ("{}",)]
