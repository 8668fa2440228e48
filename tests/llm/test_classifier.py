"""Tests for nearest-neighbour quality scoring. The low-quality texts are synthetic."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hubtally.llm.classifier import (
    document_quality_scores,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from tests.llm.corpus import (
    generate_text,
    read_parquet_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed):
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_low_quality_text(seed) if seed % 3 == 0 else generate_text(seed, 60)
        for seed in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 0),
    ]
    documents_df = make_texts_df(spark, [*texts, None])
    return fit_quality_model(
        documents_df.union(documents_df),
        make_df(spark, LABELS_SCHEMA, labels),
        max_labelled=80,
        dimensions=16,
    )


def test_training_sample_size_is_capped(model):
    assert model.vectors.shape == (80, 16)
    assert set(model.labels) == {0, 1}


def test_blockwise_knn_scores_match_brute_force(model):
    texts = [
        f"{generate_text(seed, seed % 90)} {generate_low_quality_text(seed)[:300]}".encode()
        for seed in range(2000)
    ]
    similarities = model.embed(texts) @ model.vectors.T
    neighbour_indices = np.argsort(-similarities)[:, :9]
    weights = np.take_along_axis(similarities, neighbour_indices, axis=1).clip(0)
    assert model.score(texts, 9) == pytest.approx(
        (weights * model.labels[neighbour_indices]).sum(axis=1) / weights.sum(axis=1)
    )


def test_scores_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " \n",
        generate_low_quality_text(500),
        generate_low_quality_text(500),
        generate_text(500, 60),
        "x",
        generate_text(501, 100_000),
    ]
    scored_df = score_quality(
        add_conflicting_columns(make_texts_df(spark, texts), "score", "predicted"),
        model,
    )
    predictions = [
        row[1:]
        for row in collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    ]
    assert predictions[:6] == [*[(0, 0)] * 5, (1, 1)]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in predictions
    )


def test_score_is_neutral_without_labels(spark):
    model = fit_quality_model(
        make_texts_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        score_quality(make_texts_df(spark, ["text"]), model), "score"
    ) == [(0.5,)]
    assert score_quality(make_texts_df(spark, []), model).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_tables):
    rows = collect_sorted_rows(document_quality_scores(spark, medium_tables))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(medium_tables, "labels")
    }
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)

    documents, labels = (
        spark.read.parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    modified_tables = {
        "documents": documents.select("doc_id", "text").repartition(5),
        "labels": flipped_labels_df,
    }
    assert collect_sorted_rows(document_quality_scores(spark, modified_tables)) == rows
