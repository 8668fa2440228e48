"""Licence detection by canonical digest lookup, using only built-in Spark functions.

Texts that differ only in case, punctuation, line wrapping, comment markers, list numbers, copyright lines or spelling
have the same canonical form, and so the same SHA-256 digest. Each full text is hash-joined to the digests of known
licences, as is each paragraph and line, to detect notices embedded in other text. Matching is exact: a sentence that
only mentions a licence, or a licence with a word changed, has a different digest and doesn't match.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from hubtally.llm.frames import DOCUMENT_KEY, document_key
from hubtally.llm.known_licences import LICENCE_DIGESTS, PROPRIETARY, iter_licence_texts
from hubtally.sources.scratch import materialise
from hubtally.sources.warehouse import Source, read_table

# Equivalent spellings in licence texts, mapped to their canonical form.
SPELLING_REPLACEMENTS = {
    "centre": "center",
    "dgement": "dgment",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "ised": "ized",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}

# Broadcast catalogues of up to this many digests (about 15 MB); larger ones use a shuffle join on the digest.
MAX_BROADCAST_DIGESTS = 100_000

_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_LINE_PREFIX_PATTERN = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT}|{_LIST_NUMBER})"


def canonical_lines(text: Column) -> Column:
    """Normalize text to lower-case letters, digits and line breaks, with canonical spellings."""
    lines = regexp_replace(concat(lit("\n"), lower(text)), _LINE_PREFIX_PATTERN, "\n")
    normalized = regexp_replace(
        replace(lines, lit("&"), lit("and")), r"[^a-z\n\p{L}\p{N}]+", ""
    )
    for variant, replacement in SPELLING_REPLACEMENTS.items():
        normalized = replace(normalized, lit(variant), lit(replacement))
    return normalized


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the full text's canonical form."""
    return sha2(_remove_newlines(canonical_lines(text)), 256)


def licence_catalogue(
    spark: SparkSession, extra_texts: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table with one row per known `digest` and its `licence`.

    `extra_texts` adds rows of `licence` and `text` to the built-in ones. If several licences share a digest, the first
    in name order is used.
    """
    texts = _literal_rows(spark, "text", iter_licence_texts())
    if extra_texts is not None:
        texts = texts.unionByName(extra_texts.select("licence", "text"))
    precomputed_digests = _literal_rows(spark, "digest", LICENCE_DIGESTS.items())
    digests = texts.select(
        "licence", canonical_digest(col("text")).alias("digest")
    ).union(precomputed_digests)
    non_empty_df = digests.filter(col("digest") != sha2(lit(""), 256))
    return non_empty_df.groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return each document's `doc_id`, `text_licence` (the full-text match, or null) and all `licences` found in it.

    "All rights reserved" is reported only if no other licence is found. Null or empty texts have no licences. Rows are
    deduplicated by id and text, treating nulls as equal, and other columns are ignored. Only one row per document and
    match is shuffled, never the text itself.
    """
    known_digests = materialise(
        licence_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    if known_digests.count() <= MAX_BROADCAST_DIGESTS:
        known_digests = broadcast(known_digests)

    keyed_df = documents.select("doc_id", "text").withColumns(document_key())
    canonical_df = keyed_df.select(
        *DOCUMENT_KEY, canonical_lines(coalesce("text", lit(""))).alias("lines")
    )
    text_and_paragraphs = array_distinct(
        array_prepend(split("lines", "\n\n"), col("lines"))
    )
    # The full text is at position 0 and stays there after deduplication.
    parts = array_distinct(
        concat(transform(text_and_paragraphs, _remove_newlines), split("lines", "\n"))
    )
    exploded_df = canonical_df.select(
        *DOCUMENT_KEY, posexplode(parts).alias("place", "part")
    )
    digests = exploded_df.select(
        *DOCUMENT_KEY,
        (col("place") == 0).alias("is_entire"),
        sha2("part", 256).alias("digest"),
    )

    matches = digests.join(known_digests, "digest", "left").filter(
        "is_entire OR licence IS NOT NULL"
    )
    per_document_df = matches.groupBy(*DOCUMENT_KEY).agg(
        F.min(when(col("is_entire"), col("licence"))).alias("text_licence"),
        sort_array(collect_set("licence")).alias("licences"),
    )
    licences = when(
        size("licences") > 1, array_remove("licences", PROPRIETARY)
    ).otherwise(col("licences"))
    return per_document_df.select("doc_id", "text_licence", licences.alias("licences"))


def document_licences(spark: SparkSession, source: Source) -> DataFrame:
    """Scan the `documents` table for licence texts and notices."""
    return scan_licences(read_table(spark, source, "documents", as_stored=True))


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _literal_rows(
    spark: SparkSession, value_col: str, values: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of `licence` and the column named by `value_col` from a single JSON literal."""
    rows_json = json.dumps(
        [{"licence": licence, value_col: value} for licence, value in values]
    )
    parsed = from_json(
        lit(rows_json), f"array<struct<licence: string, {value_col}: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
