"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages but the last
return exactly the columns of `documents`; extra columns are dropped. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hubtally.llm.bpe import Tokenizer
from hubtally.llm.frames import DOCUMENT_COLUMNS, releasing_shuffles
from hubtally.llm.languages import (
    fit_language_model,
    identify_languages,
    score_languages,
)
from hubtally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packing_manifest,
)
from hubtally.llm.quality import flag_outliers, add_quality_metrics
from hubtally.llm.simhash import drop_near_duplicates
from hubtally.llm.substrings import remove_duplicate_spans
from hubtally.session import build_session
from hubtally.sources.scratch import resolve_output_path, self_contained
from hubtally.sources.warehouse import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the detected language, and drop documents with no letters or an ambiguous or unknown language.

    The model is trained on the documents' own labels, and `source` is used as the host. If no document is labelled,
    languages cannot be identified and only documents without letters are dropped.
    """
    documents = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(documents)
    scored = score_languages(documents, model)
    if not model.known:
        return scored.filter("has_letters").select(*DOCUMENT_COLUMNS)
    identified = identify_languages(scored, model.languages, host=col("source"))
    return (
        identified.filter("kept")
        .withColumn("lang", col("language"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive, or an outlier for its language and source."""
    return (
        flag_outliers(add_quality_metrics(docs.select(*DOCUMENT_COLUMNS)))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long spans that occur in an earlier document, recompute `n_chars`, and drop documents this empties."""
    deduplicated = remove_duplicate_spans(docs.select(*DOCUMENT_COLUMNS)).filter(
        "removed_words = 0 OR text <> ''"
    )
    length = when(col("removed_words") > 0, F.length("text")).otherwise(col("n_chars"))
    return deduplicated.withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 4,096 tokens."""
    return packing_manifest(docs, Tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet and read back as the next stage's input. Output goes under `target`,
    which must be a new directory, or under the shared directory by default.
    """
    output_dir = resolve_output_path(spark, target, "corpus")
    docs = read_table(spark, sf_dir, "documents", as_stored=True)
    for name, stage in STAGES:
        with releasing_shuffles(spark), self_contained(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def load_training_sequences(spark: SparkSession, target: str) -> DataFrame:
    """Return the token ids and source documents of each sequence that `run` planned under `target`."""
    docs = spark.read.parquet(f"{target}/substring_dedup")
    return assemble_sequences(pack_pieces(tokenize_and_split(docs, Tokenizer())))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the result of each stage")
    parser.add_argument(
        "--sequences", help="a new folder for the token ids of the packed sequences"
    )
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.source, arguments.target)
    if arguments.sequences:
        load_training_sequences(session, arguments.target).write.parquet(
            arguments.sequences
        )
