"""Score document quality with a k-nearest-neighbours classifier in a latent semantic (LSA) space.

Each text is a bag of hashed terms of three types: words, case and punctuation shapes, and word-bigram repeat
distances. Terms are weighted by corpus-wide inverse document frequency (IDF) and projected onto the top singular
vectors of a bounded sample of labelled documents. The sample's vectors are broadcast, and every document is compared
with all of them, one block at a time. Scores depend only on the text, and scoring doesn't shuffle it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from hubtally.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    list_parent_indices,
    mix_bits,
    to_list_array,
)
from hubtally.llm.tasks import count_terms, with_computed_columns, broadcast_model
from hubtally.llm.words import extract_trigrams, extract_windows, extract_words
from hubtally.sources.warehouse import Source, read_table

# Maximum number of labelled documents to fit and broadcast. Each takes 13 KB during fitting and 0.5 KB in the model.
MAX_LABELLED = 5_000
DIMENSIONS = 64
DEFAULT_NEIGHBOURS = 15

_WORD_BITS, _SHAPE_BITS, _GAP_CLASSES = 11, 10, 12
_TERM_TYPE_SIZES = (1 << _WORD_BITS, 1 << _SHAPE_BITS, _GAP_CLASSES)
_NUM_TERMS = sum(_TERM_TYPE_SIZES)
_COSINES_PER_BLOCK = 1 << 17

# Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0". Punctuation is unchanged.
_CHAR_SHAPE_TABLE = bytes(
    ord(
        "a"
        if byte > 127 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )
    for byte, char in enumerate(map(chr, range(256)))
)


class QualityModel(NamedTuple):
    """IDF weights, LSA components, and the unit vectors and labels of the training documents."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it has no words."""
        return _project(_compute_tf_idf(texts, self.rarity), self.axes)

    def score(self, texts: list[bytes], neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's nearest neighbours, including ties at the cutoff."""
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if len(self.labels):
            vectors = self.embed(texts)
            block_size = max(1, _COSINES_PER_BLOCK // len(self.labels))
            kth = max(0, len(self.labels) - neighbours)
            for start in range(0, len(texts), block_size):
                cosines = vectors[start : start + block_size] @ self.vectors.T
                cutoffs = np.maximum(
                    np.partition(cosines, kth, axis=1)[:, [kth]], np.finfo(float).tiny
                )
                rows, neighbour_ids = np.nonzero(cosines >= cutoffs)
                weights = np.bincount(rows, cosines[rows, neighbour_ids], len(cosines))
                votes = np.bincount(
                    rows,
                    cosines[rows, neighbour_ids] * self.labels[neighbour_ids],
                    len(cosines),
                )
                np.divide(
                    votes,
                    weights,
                    out=scores[start : start + block_size],
                    where=weights > 0,
                )
        return scores * [bool(text.strip()) for text in texts]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on up to `max_labelled` documents with a `label` of 0 or 1, sampled by a hash of `doc_id`.

    Other label values, null labels and labels with no matching document are ignored. Documents are deduplicated by id,
    using the minimum text and the mean label. IDF is computed over all documents, labelled or not.
    """
    texts = documents.select("doc_id", "text")
    doc_freqs = count_terms(
        texts.select("text"), "text", _distinct_terms, _NUM_TERMS + 1
    )
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))

    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_labelled)
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def vectorize_chunk(chunk: list[bytes]) -> tuple:
        weights = _compute_tf_idf(chunk, idf)
        counts = np.count_nonzero(weights, axis=1)
        return to_list_array(np.nonzero(weights)[1], counts), to_list_array(
            weights[weights != 0], counts
        )

    features = with_computed_columns(
        examples,
        "text",
        vectorize_chunk,
        "terms array<smallint>, weights array<double>",
    )
    sample = features.drop("text").toArrow().sort_by("doc_id")
    (terms, counts), (weights, _) = (
        from_list_array(sample[name].combine_chunks()) for name in ("terms", "weights")
    )
    matrix = np.zeros((sample.num_rows, _NUM_TERMS), np.float32)
    matrix[list_parent_indices(counts), terms] = weights
    components = _top_singular_vectors(matrix, dimensions)
    return QualityModel(
        idf,
        components.astype(float),
        _project(matrix, components),
        sample["label"].to_numpy(),
    )


def score_quality(
    df: DataFrame,
    model: QualityModel,
    neighbours: int = DEFAULT_NEIGHBOURS,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1, higher when label 1 is more likely) and `predicted` (1 when the score is at least 0.5).

    Null or blank text scores 0. Other text with no neighbours gets the mean label, or 0.5 if there are no labels.
    Identical texts score the same. Existing columns with the output names are replaced, and all others pass through.
    """
    model_broadcast = broadcast_model(df.sparkSession, model)
    scored = with_computed_columns(
        df,
        text_col,
        lambda texts: [model_broadcast.value.score(texts, neighbours)],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out test split, which covers a third of the documents."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def document_quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document with a quality model trained on the labels that aren't held out."""
    documents = read_table(spark, source, "documents", as_stored=True).select(
        "doc_id", "text"
    )
    labels = read_table(spark, source, "labels", as_stored=True).select(
        "doc_id", col("quality").alias("label")
    )
    scored = score_quality(
        documents, fit_quality_model(documents, labels.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _count_terms_by_type(texts: list[bytes]) -> list[np.ndarray]:
    """Return a document-term count matrix for each term type."""
    words = extract_words(texts)
    shapes, shape_counts = extract_trigrams(texts, _CHAR_SHAPE_TABLE, _SHAPE_BITS)
    bigrams = extract_windows(
        words.hashes, lengths_to_offsets(words.per_text)[:-1], words.per_text, 2
    )
    bigram_text_indices = words.texts[bigrams.firsts]
    terms_by_type = [
        (words.texts, (words.hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)),
        (list_parent_indices(shape_counts), shapes),
        (
            bigram_text_indices,
            _repeat_distance_buckets(
                mix_bits(bigrams.hashes + bigram_text_indices.view(np.uint64))
            ),
        ),
    ]
    counts = [
        np.bincount(text_indices * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for (text_indices, terms), size in zip(terms_by_type, _TERM_TYPE_SIZES)
    ]
    counts[1][:, 0] = 0
    return counts


def _repeat_distance_buckets(hashes: np.ndarray) -> np.ndarray:
    """Return the log2 bucket of each hash's distance from its previous occurrence, or 0 if there is none."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(hashes.view(np.int64) << index_bits | np.arange(len(hashes)))
    repeats = np.flatnonzero(np.diff(sorted_keys >> index_bits) == 0) + 1
    buckets = np.zeros(len(hashes), np.int64)
    buckets[sorted_keys[repeats] % (1 << index_bits)] = np.frexp(
        sorted_keys[repeats] - sorted_keys[repeats - 1]
    )[1]
    return np.minimum(buckets, _GAP_CLASSES - 1)


def _distinct_terms(texts: list[bytes], _: pa.RecordBatch) -> np.ndarray:
    """Return each text's distinct terms, plus a sentinel term in every text that is used to count documents."""
    return np.nonzero(
        np.hstack([*_count_terms_by_type(texts), np.ones((len(texts), 1), np.int64)])
    )[1]


def _compute_tf_idf(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    """Compute sqrt(TF) * IDF, L2-normalised per term type so that the more numerous word terms don't dominate."""
    idf_by_type = np.split(idf, np.cumsum(_TERM_TYPE_SIZES)[:-1])
    return np.hstack(
        [
            _l2_normalize(np.sqrt(counts) * weights)
            for counts, weights in zip(_count_terms_by_type(texts), idf_by_type)
        ]
    )


def _top_singular_vectors(
    matrix: np.ndarray, dimensions: int, iterations: int = 3
) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration with a fixed seed."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], dimensions + 16), np.float32
    )
    for _ in range(iterations):
        basis = np.linalg.qr(matrix.T @ np.linalg.qr(matrix @ basis).Q).Q
    reduced = matrix @ basis
    return (
        basis
        @ np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, ::-1][:, :dimensions]
    )


def _project(weights: np.ndarray, components: np.ndarray) -> np.ndarray:
    # Quantise so that cosine similarities are exact in double precision, regardless of the block they are computed in.
    return np.rint(_l2_normalize(weights @ components).astype(float) * 2**20) / 2**20


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None], 1e-12
    )
