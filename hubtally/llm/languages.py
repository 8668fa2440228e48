"""Bayesian language identification from text and source metadata.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

* The text likelihood comes from a character trigram model fitted to labelled rows. An extra class, `und`, has a
  uniform trigram distribution and scores highest for text in none of the model's languages.
* The reliability of a declared language is estimated from its agreement with the text-based predictions.
* The prior is smoothed hierarchically: corpus, top-level domain (TLD), registered domain, host. Each level combines
  its rows' votes (text-only language probabilities) with pseudo-counts from the parent level. A row's own vote is
  excluded (leave-one-out) to avoid counting its text twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hubtally.llm.arrays import lengths_to_offsets, matrix_to_list_array
from hubtally.llm.frames import (
    join_lookup,
    join_lookup_by_size,
    let,
    create_local_dataframe,
)
from hubtally.llm.tasks import count_terms, with_computed_columns, broadcast_model
from hubtally.llm.words import extract_trigrams
from hubtally.operators.joins import lookup
from hubtally.sources.scratch import ScratchSpace, materialise
from hubtally.sources.warehouse import Source, read_table

UNKNOWN = "und"

# Country-code TLDs whose sites are mostly in one language.
TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Prior accuracies of the TLD and the declared language, and the prior's weight as a pseudo-count of rows.
SUFFIX_ACCURACY = 0.8
DECLARED_ACCURACY = 0.9
PSEUDO_VOTES = 5.0

_TRIGRAM_BITS = 16
_LETTERS = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()
# Smoothing: the fraction of a text that may be in another language, and of a host's pages that may be in any language.
_FOREIGN_TRIGRAMS, _FOREIGN_PAGES = 0.1, 0.001
# Each letter appears in three overlapping trigrams, so they aren't independent evidence.
_TEMPERATURE = 3

_HOST_LEVELS = ("suffix", "domain", "host")
_DOMAIN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_NON_PROSE_PATTERN = r"(?is)<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"


class LanguageModel(NamedTuple):
    """Log-likelihood ratios against `UNKNOWN` for each known language and hashed trigram."""

    known: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def languages(self) -> tuple[str, ...]:
        """All language labels, including `UNKNOWN`, in the order used by every score array."""
        return (*self.known, UNKNOWN)


def fit_language_model(
    labelled_df: DataFrame, max_examples: int = 5_000, max_languages: int = 200
) -> LanguageModel:
    """Fit a trigram model on `text` for the `max_languages` most frequent non-null values of `lang`.

    Languages with more than `max_examples` rows are downsampled to about that many by row hash.
    """
    label_counts = (
        labelled_df.filter(~col("lang").isin("", UNKNOWN)).groupBy("lang").count()
    )
    sizes = dict(
        sorted(
            label_counts.orderBy(desc("count"), "lang").limit(max_languages).collect()
        )
    )
    fractions = [
        (lang, index, max_examples / size)
        for index, (lang, size) in enumerate(sizes.items())
    ]
    fractions_df = broadcast(
        create_local_dataframe(
            labelled_df.sparkSession,
            "lang string, number bigint, share double",
            fractions,
        )
    )
    hashed_df = labelled_df.select(
        "text", "lang", (pmod(xxhash64("*"), lit(1 << 40)) / (1 << 40)).alias("draw")
    )
    examples = (
        hashed_df.join(fractions_df, "lang")
        .filter("draw < share")
        .select("text", "number")
    )

    num_terms = 1 << _TRIGRAM_BITS
    counts = count_terms(
        examples, "text", _labelled_trigrams, len(sizes) * num_terms
    ).reshape(-1, num_terms)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log(
        (1 - _FOREIGN_TRIGRAMS) * frequencies * num_terms + _FOREIGN_TRIGRAMS
    )
    log_ratios[:, 0] = 0
    return LanguageModel(tuple(sizes), log_ratios.astype(np.float32))


def score_languages(
    rows: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `has_letters` and `text_evidence`, the whole text's log-likelihood for each language."""
    model_broadcast = broadcast_model(rows.sparkSession, model)

    def score_batch(texts: list[bytes]) -> tuple:
        trigrams, counts = extract_trigrams(texts, _LETTERS, _TRIGRAM_BITS)
        starts = lengths_to_offsets(counts)[:-1]
        sums = [
            np.add.reduceat(ratios.take(trigrams), starts)
            for ratios in model_broadcast.value.log_ratios
        ]
        log_likelihoods = np.column_stack([*sums, np.zeros(len(texts))]) / _TEMPERATURE
        return np.maximum.reduceat(trigrams, starts) > 0, matrix_to_list_array(
            log_likelihoods
        )

    return with_computed_columns(
        rows, text_col, score_batch, "has_letters boolean, text_evidence array<double>"
    )


def identify_languages(
    scored_df: DataFrame,
    languages: Sequence[str],
    *,
    host: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Add `language`, its posterior probability `confidence`, and `kept` to the output of `score_languages`.

    `kept` is true if a known language is predicted with at least `min_confidence`; ties go to the first language. Null,
    empty and other texts without letters are `und` with confidence 0. Null or unknown declarations are ignored, and all
    rows without a host share one prior. Duplicate rows each contribute a vote and get the same result. Existing output
    columns are overwritten, `site` and `declaration` are dropped, and all other columns pass through.
    """
    host = lit("") if host is None else lower(host)
    declared = lit("") if declared is None else declared
    with ScratchSpace(scored_df.sparkSession) as scratch:
        row_votes = scored_df.filter("has_letters").select(
            host.alias("host"),
            declared.alias("declared"),
            _softmax(col("text_evidence")).alias("votes"),
        )
        votes = scratch.save(_sum_votes(row_votes, ["host", "declared"], languages))
        known_declared = when(col("declared").isin(*languages[:-1]), col("declared"))
        votes_by_declared = dict(
            _sum_votes(votes, [known_declared], languages).collect()
        )
        sites = materialise(_site_votes(votes, languages))

    corpus_votes = np.sum(
        [np.ones(len(languages)), *votes_by_declared.values()], axis=0
    )
    declarations = broadcast(
        _declaration_log_likelihoods(
            scored_df.sparkSession, votes_by_declared, languages
        )
    )
    enriched_df = join_lookup(
        join_lookup_by_size(scored_df, sites, {"host": host}),
        declarations,
        {"declared": declared},
    )
    prior = _site_prior((corpus_votes / corpus_votes.sum()).tolist(), languages)
    log_joint = transform(
        prior,
        lambda p, index: log(p)
        + get("text_evidence", index)
        + zeroifnull(get("declaration", index)),
    )

    posterior = when(col("has_letters"), _softmax(log_joint))
    posterior_df = enriched_df.withColumn("confidence", posterior).drop(
        "site", "declaration"
    )
    prediction = element_at(
        lit(list(languages)),
        array_position("confidence", array_max("confidence")).cast("int"),
    )
    return posterior_df.withColumns(
        {
            "language": coalesce(prediction, lit(UNKNOWN)),
            "confidence": coalesce(array_max("confidence"), lit(0.0)),
        }
    ).withColumn(
        "kept", (col("language") != UNKNOWN) & (col("confidence") >= min_confidence)
    )


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `host`, `declared` language and `text` stripped of markup, menus and footers."""
    declarations = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    ]
    return pages.select(
        "page_id",
        try_parse_url("url", lit("HOST")).alias("host"),
        lower(coalesce(*declarations)).alias("declared"),
        regexp_replace("html", _NON_PROSE_PATTERN, " ").alias("text"),
    )


def corpus_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the language of every document and page. Each row has either a `doc_id` or a `page_id`.

    Document labels are used only to train the text model. A document's `source` column is used as its host.
    """
    documents, pages = (
        read_table(spark, source, name, as_stored=True)
        for name in ("documents", "pages")
    )
    model = fit_language_model(documents.select("doc_id", "text", "lang"))
    texts = documents.select("doc_id", col("source").alias("host"), "text").unionByName(
        extract_language_signals(pages), allowMissingColumns=True
    )
    scored_df = materialise(score_languages(texts, model).drop("text"))
    predictions = identify_languages(
        scored_df, model.languages, host=col("host"), declared=col("declared")
    )
    return predictions.select(
        "doc_id", "page_id", "host", "declared", "language", "confidence", "kept"
    )


def _labelled_trigrams(texts: list[bytes], rows: pa.RecordBatch) -> np.ndarray:
    trigrams, counts = extract_trigrams(texts, _LETTERS, _TRIGRAM_BITS)
    return (trigrams + np.repeat(rows["number"].to_numpy() << _TRIGRAM_BITS, counts))[
        trigrams > 0
    ]


def _softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""
    weights = let(
        logits,
        lambda xs: let(
            array_max(xs), lambda x_max: transform(xs, lambda x: exp(x - x_max))
        ),
    )
    return _normalize_weights(weights)


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _sum_votes(
    votes: DataFrame, keys: Sequence[str | Column], languages: Sequence[str]
) -> DataFrame:
    sums = [F.sum(col("votes")[index]) for index in range(len(languages))]
    return votes.groupBy(*keys).agg(array(*sums).alias("votes"))


def _site_votes(votes: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return a `site` struct per `host` with its TLD's dominant language and the vote totals at each level."""
    hosts = _sum_votes(votes, ["host"], languages).withColumns(
        {
            "domain": regexp_extract("host", _DOMAIN, 0),
            "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
        }
    )
    sites = hosts.withColumnRenamed("votes", "host_votes")
    for level in _HOST_LEVELS[:-1]:
        level_votes = _sum_votes(hosts, [level], languages).withColumnRenamed(
            "votes", f"{level}_votes"
        )
        sites = lookup(sites, level_votes, [level], "inner", nulls_match=True)
    tld_languages = [
        when(col("suffix").isin(*tlds.split()), lang)
        for lang, tlds in TLDS_BY_LANGUAGE.items()
    ]
    site = struct(
        coalesce(*tld_languages).alias("usual"),
        *[f"{level}_votes" for level in _HOST_LEVELS],
    )
    return sites.select("host", site.alias("site"))


def _site_prior(corpus_prior: list[float], languages: Sequence[str]) -> Column:
    odds = SUFFIX_ACCURACY / (1 - SUFFIX_ACCURACY)
    prior = zip_with(
        lit(corpus_prior),
        lit(list(languages)),
        lambda p, lang: when(lang == col("site.usual"), p + odds).otherwise(p),
    )
    row_vote = _softmax(col("text_evidence"))
    for level in _HOST_LEVELS:
        other_votes = zip_with(
            f"site.{level}_votes",
            row_vote,
            lambda total, vote: greatest(total - vote, lit(0.0)),
        )
        prior = zip_with(
            other_votes,
            _normalize_weights(prior),
            lambda votes, p: votes + PSEUDO_VOTES * p,
        )
    return transform(
        _normalize_weights(prior), lambda p: p + _FOREIGN_PAGES / len(languages)
    )


def _declaration_log_likelihoods(
    spark: SparkSession, votes: dict[str, list[float]], languages: Sequence[str]
) -> DataFrame:
    """Return one row per `declared` language, with its log-likelihood under each true language in `declaration`."""
    known = languages[:-1]
    is_match = np.eye(len(known), len(languages), dtype=bool)
    counts = PSEUDO_VOTES * np.where(
        is_match, DECLARED_ACCURACY, (1 - DECLARED_ACCURACY) / max(len(known) - 1, 1)
    )
    counts += np.reshape(
        [votes.get(lang, np.zeros(len(languages))) for lang in known], counts.shape
    )
    log_likelihoods = np.log(counts / counts.sum(axis=0)).tolist()
    return create_local_dataframe(
        spark,
        "declared string, declaration array<double>",
        list(zip(known, log_likelihoods)),
    )
