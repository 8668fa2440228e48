"""Deduplicate long passages across documents. The document with the smallest id keeps its copy.

Paragraphs are removed if they are similar to an earlier one (`minhash`). Passages within or across paragraphs are
removed if an earlier document contains them verbatim (`passages`). Both searches follow the same steps:

1. A single pass splits the texts into units, each with a byte range, a digest and search keys. No text is shuffled.
2. A unit is a duplicate if its digest occurs in an earlier document, regardless of the number of copies.
3. Different units that share a key collide. Only the first copy of each is fetched from its document and verified.

Words are compared by 64-bit hash, ignoring ASCII case and the whitespace between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    regexp_count,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
    zip_with,
)

from hubtally.llm.arrays import matrix_to_list_array
from hubtally.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    document_key,
    let,
    releasing_shuffles,
)
from hubtally.llm.minhash import cluster_paragraphs, paragraph_units, tune_bands
from hubtally.llm.passages import find_duplicate_windows, anchored_span_units
from hubtally.llm.tasks import flat_map_column
from hubtally.llm.words import extract_words
from hubtally.operators.joins import lookup, union_all
from hubtally.operators.skew import salted_lookup
from hubtally.sources.scratch import ScratchSpace, materialise
from hubtally.sources.warehouse import Source, read_table

_UNIT_SCHEMA = (
    "is_paragraph boolean, start int, stop int, digest bigint, keys array<bigint>"
)
_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication settings. `recall` is the minimum probability of comparing paragraphs at exactly `similarity`."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a shingle needs from one word up to min_words")


def find_duplicate_spans(
    documents: DataFrame, rules: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return `spans`, the sorted, disjoint UTF-8 byte ranges of duplicates, per affected `doc_id` and `text_hash`."""
    spark = documents.sparkSession
    texts = (
        documents.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .withColumns(document_key())
    )
    with releasing_shuffles(spark), ScratchSpace(spark) as scratch:
        buckets, candidates = _find_candidate_units(texts, rules, scratch)
        excerpts = scratch.save(
            _join_excerpts(texts, candidates.filter("doc_id = owner AND collides"))
        )
        duplicates = [
            candidates.filter("doc_id > owner"),
            _similar_paragraphs(
                buckets, excerpts.filter("is_paragraph"), rules, scratch
            ),
            scratch.save(
                find_duplicate_windows(
                    excerpts.filter("NOT is_paragraph"), rules.min_words, scratch
                )
            ),
        ]
        return materialise(
            _merge_overlapping_ranges(
                union_all(
                    df.select(*DOCUMENT_KEY, "start", "stop") for df in duplicates
                )
            )
        )


def remove_duplicate_spans(
    documents: DataFrame, rules: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove duplicate passages from `text`, adding their `spans` in the original text and a `removed_words` count.

    All rows are kept; fully duplicated texts become empty. Texts without duplicates, including nulls, are unchanged.
    Passages repeated only within one document are kept, and rows with the same id count as one document. Rows with a
    null id are excluded from matching. Existing output columns are replaced and all others pass through.
    """
    joined = join_lookup(
        documents, find_duplicate_spans(documents, rules), document_key()
    )
    has_spans = isnotnull("spans")
    return (
        joined.withColumn(
            "removed_words",
            when(has_spans, _with_text_bytes(_count_removed_words)).otherwise(0),
        )
        .withColumn(
            "text",
            when(has_spans, _with_text_bytes(_text_outside_spans)).otherwise(
                col("text")
            ),
        )
        .withColumn("spans", coalesce("spans", array()))
    )


def documents_without_repeats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's text without passages found in earlier ones, plus the removed spans and word count."""
    documents = read_table(spark, source, "documents", as_stored=True).select(
        "doc_id", "text"
    )
    return remove_duplicate_spans(documents).select(
        "doc_id", "removed_words", "spans", "text"
    )


def _list_units(texts: list[bytes], rules: DedupConfig) -> tuple:
    words = extract_words(texts)
    banding = tune_bands(rules.similarity, rules.recall)
    paragraphs = paragraph_units(words, rules.min_words, rules.shingle_words, banding)
    spans = anchored_span_units(words, rules.min_words)
    first_words, last_words, digests = map(
        np.concatenate, zip(paragraphs[:3], spans[:3])
    )
    keys = pa.concat_arrays(
        [
            matrix_to_list_array(units.keys.view(np.int64))
            for units in (paragraphs, spans)
        ]
    )
    is_paragraph = np.arange(len(first_words)) < len(paragraphs.firsts)
    return (
        words.texts[first_words],
        is_paragraph,
        words.starts[first_words],
        words.stops[last_words],
        digests.view(np.int64),
        keys,
    )


def _find_candidate_units(
    texts: DataFrame, rules: DedupConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets of colliding paragraphs, and all colliding or duplicated units with their digest's `owner`."""
    with ScratchSpace(texts.sparkSession) as temp_scratch:
        units = temp_scratch.save(
            flat_map_column(
                texts, "text", partial(_list_units, rules=rules), _UNIT_SCHEMA
            )
        )
        keyed = units.select(explode("keys").alias("key"), "digest")
        hash_ranges = keyed.groupBy("key").agg(
            F.min(F.hash("digest")).alias("low"), F.max(F.hash("digest")).alias("high")
        )
        colliding_keys = temp_scratch.save(
            hash_ranges.filter("low < high").select("key")
        )
        buckets = scratch.save(
            salted_lookup(keyed, colliding_keys, ["key"], "left_semi").distinct()
        )

        occurrences = units.select("digest", "doc_id").unionByName(
            buckets.select("digest"), allowMissingColumns=True
        )
        digest_stats = occurrences.groupBy("digest").agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("latest"),
            F.max(isnull("doc_id")).alias("collides"),
        )
        candidates = temp_scratch.save(
            digest_stats.filter("collides OR owner < latest").drop("latest")
        )
        return buckets, scratch.save(
            salted_lookup(
                units.drop("keys"), candidates, ["digest"], "inner"
            ).distinct()
        )


def _join_excerpts(texts: DataFrame, units: DataFrame) -> DataFrame:
    """Add each unit's `excerpt`. Units are grouped by document first so that each text is joined only once."""
    unit_struct = struct("is_paragraph", "start", "stop", "digest")
    units_by_document = units.groupBy(*DOCUMENT_KEY).agg(
        collect_list(unit_struct).alias("units")
    )
    joined = texts.join(units_by_document, list(DOCUMENT_KEY)).dropDuplicates(
        list(DOCUMENT_KEY)
    )

    def add_excerpts(raw: Column) -> Column:
        return transform(
            "units",
            lambda unit: unit.withField(
                "excerpt", _byte_substring(raw, unit.start, unit.stop)
            ),
        )

    return joined.select(*DOCUMENT_KEY, inline(_with_text_bytes(add_excerpts)))


def _similar_paragraphs(
    buckets: DataFrame, paragraphs: DataFrame, rules: DedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the paragraphs whose near-duplicate cluster includes a paragraph from an earlier document."""
    texts = paragraphs.select("digest", "excerpt")
    clusters = cluster_paragraphs(
        buckets, texts, rules.similarity, rules.shingle_words, scratch
    )
    members = scratch.save(paragraphs.drop("excerpt").join(clusters, "digest"))
    owners = members.groupBy("component").agg(F.min("doc_id").alias("owner"))
    return lookup(members, owners, ["component"], "inner").filter("doc_id > owner")


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping ranges within each document. A document has at most a few ranges per word."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = ranges.withColumn(
        "begins", when(coalesce(prev_max_stop, lit(-1)) < col("start"), col("start"))
    )
    spans = with_starts.withColumn("start", F.max("begins").over(doc_window)).groupBy(
        *DOCUMENT_KEY, "start"
    )
    per_document = spans.agg(F.max("stop").alias("stop")).groupBy(*DOCUMENT_KEY)
    return per_document.agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _with_text_bytes(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `text` cast to binary, which can be sliced at any offset without scanning from the start."""
    return let(col("text").cast("binary"), func)


def _byte_substring(raw: Column, start: Column, stop: Column) -> Column:
    return substring(raw, start + 1, stop - start).cast("string")


def _count_removed_words(raw: Column) -> Column:
    word_counts = transform(
        "spans",
        lambda span: regexp_count(
            _byte_substring(raw, span.start, span.stop), lit(r"\S+")
        ),
    )
    return aggregate(word_counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def _text_outside_spans(raw: Column) -> Column:
    """Return the text outside the spans, dropping whitespace after a span unless it ends a line begun before it."""
    starts = array_append("spans.start", length(raw))

    def get_text_after(span: Column, next_start: Column) -> Column:
        at_line_start = _byte_substring(raw, span.start - 1, span.start) == "\n"
        return ltrim(
            _byte_substring(raw, span.stop, next_start),
            when(at_line_start, _WHITE_SPACE).otherwise(" \t"),
        )

    segments = zip_with("spans", F.slice(starts, 2, size("spans")), get_text_after)
    return trim(
        concat(_byte_substring(raw, lit(0), starts[0]), array_join(segments, "")),
        lit(_WHITE_SPACE),
    )
