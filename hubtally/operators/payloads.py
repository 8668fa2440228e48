"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    when,
)

from hubtally.functions.text import parse_integer

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    df: DataFrame, json_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse the top-level `fields_ddl` into the struct `output_col`; null unless the text is exactly one JSON object.

    Spark's parser stops after the first value and returns partial results for malformed input. To detect both, the
    text is parsed as the middle of a three-element array, between two sentinels containing its hash. Truncated or
    trailing content causes a syntax error or shifts a sentinel, and the input can't forge the sentinels.
    """
    hash_sql = f"string(xxhash64(`{json_col}`))"
    sentinel = concat(lit('{"_seal":"'), expr(hash_sql), lit('"}'))
    envelope = concat(
        lit('{"body":['), sentinel, lit(","), json_col, lit(","), sentinel, lit("]}")
    )
    schema = f"body array<struct<{fields_ddl}, _seal string>>, damage string"
    parsed = from_json(
        envelope, schema, {**_STANDARD_JSON, "columnNameOfCorruptRecord": "damage"}
    )
    sentinels_sql = "array(get(_json.body._seal, 0), get(_json.body._seal, 2))"
    is_valid = expr(
        f"_json.damage IS NULL AND size(_json.body) = 3 AND {sentinels_sql} = array({hash_sql}, {hash_sql})"
    )
    # Use explode to stop Spark from inlining the expression into every downstream filter and re-parsing the JSON.
    parsed_df = df.withColumn("_json", explode(array(parsed)))
    return parsed_df.withColumn(
        output_col, when(is_valid, get("_json.body", 1).dropFields("_seal"))
    ).drop("_json")


def with_json_integers(df: DataFrame, json_col: str, *fields: str) -> DataFrame:
    """Extract top-level `fields` as columns, each null unless it is a quoted or unquoted 32-bit integer."""
    parsed_df = with_json_object(
        df, json_col, ", ".join(f"{field} string" for field in fields), "_payload"
    )
    return parsed_df.withColumns(
        {field: parse_integer(col(f"_payload.{field}")) for field in fields}
    ).drop("_payload")
