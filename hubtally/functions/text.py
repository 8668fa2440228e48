"""Column expressions for parsing numbers from manually entered text and normalizing names.

Java's `\\s` matches only ASCII whitespace, which is intended here. Patterns end in `\\z`
because `$` also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    get,
    instr,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    substr,
    substring_index,
    trim,
    when,
)


def parse_integer(text: Column, bits: int = 32) -> Column:
    """Parse a signed integer of 32 or 64 `bits` as a bigint, ignoring outer whitespace. Return null if invalid."""
    digits = when(text.rlike(r"\A\s*+[+-]?[0-9]++\s*+\z"), text)
    return digits.try_cast({32: "int", 64: "bigint"}[bits]).cast("bigint")


def parse_tag_id(column: str) -> Column:
    """Extract the id from a tag such as `[17]Ana`, or null if the closing bracket or preceding number is missing."""
    prefix = replace(substring_index(column, "]", 1), lit("["))
    return when(col(column).contains("]"), parse_integer(prefix))


def parse_tag_name(column: str) -> Column:
    """Extract the text after a tag's first closing bracket, or the whole tag if it has none."""
    return substr(column, instr(column, "]") + 1)


def last_path_element(column: str) -> Column:
    """Return the last station id in a path such as `[872,100,958]`, or null if it isn't an integer."""
    return parse_integer(_remove_brackets(substring_index(column, ",", -1)))


def is_valid_path(column: str) -> Column:
    """Return whether every element of a path is a 32-bit integer."""
    path = col(column)
    # Nearly all paths are in canonical form, and a regex match is much cheaper than parsing them.
    is_canonical = path.rlike(r"\A\[[0-9]{1,9}+(?:,[0-9]{1,9}+)*+\]\z")
    # Nulls sort first, so the smallest element shows whether any failed to convert.
    all_converted = get(sort_array(path_elements(column)), 0).isNotNull()
    return when(is_canonical, True).otherwise(
        ~path.rlike(r"[^\[\]0-9,+\-\s]") & all_converted
    )


def path_length(column: str) -> Column:
    """Return the number of elements in a path."""
    return octet_length(column) - octet_length(replace(column, lit(","))) + 1


def path_elements(column: str) -> Column:
    """Parse a path into an ordered array of station ids, with null for non-integer elements."""
    return (
        split(_remove_brackets(col(column)), ",")
        .try_cast("array<int>")
        .cast("array<bigint>")
    )


def collapse_whitespace(column: str) -> Column:
    """Replace repeated, leading and trailing whitespace with a single space, without trimming."""
    return regexp_replace(column, r"\A\s+|\s\s+|\s\z", " ")


def normalize_text(column: str) -> Column:
    """Normalize text for comparison: collapse whitespace, trim and lowercase."""
    return lower(trim(regexp_replace(column, r"[\s\x{00A0}]+", " ")))


def blank_to_null(column: str) -> Column:
    """Trim spaces and convert empty strings to null."""
    return nullif(trim(column), lit(""))


def _remove_brackets(text: Column) -> Column:
    return replace(replace(text, lit("[")), lit("]"))
