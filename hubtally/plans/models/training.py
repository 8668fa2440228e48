"""Shared training pipeline for the risk models: fit, save, load, score and evaluate."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from hubtally.operators.joins import lookup
from hubtally.sources.scratch import ScratchSpace
from hubtally.sources.tables import publish

NUM_FOLDS = 5

# Pseudo-count used in target encoding to shrink each category's label rate towards the global rate.
SMOOTHING_WEIGHT = 20


def train_and_score_risk(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    features: Mapping[str, str],
    output_path: str,
    *,
    selects: bool = False,
) -> DataFrame:
    """Fit a logistic regression where `is_test` is 0, and return every row's key, 0/1 label, `is_test` and `risk`.

    `features` maps names to SQL expressions; null results are imputed as 0. `selects` adds an L1 penalty for feature
    selection on the training set. Writes the scores to `<output_path>/scores`, and the test ROC AUC, saved model path
    and feature names to `<output_path>/quality`.
    """
    spark = examples.sparkSession
    feature_array = expr(
        "array({})".format(
            ", ".join(f"coalesce(double({sql}), 0)" for sql in features.values())
        )
    )
    model_path = f"{output_path}/models/{uuid.uuid4().hex}"
    with ScratchSpace(spark) as scratch:
        dataset = scratch.save(
            examples.select(
                key_col, label_col, "is_test", feature_array.alias("values")
            )
        )
        class_counts = {
            (row.is_test, row[label_col]): row["count"]
            for row in dataset.groupBy("is_test", label_col).count().collect()
        }
        train_df = dataset.filter("is_test = 0").select(label_col, "values")
        if not {(0, 0), (0, 1)} <= class_counts.keys():
            train_df = _fit_base_rate_model(train_df, label_col, len(features))
        estimator = LogisticRegression(
            labelCol=label_col, family="binomial", regParam=0.01, tol=1e-4, maxIter=50
        )
        if selects:
            estimator.setElasticNetParam(0.5)
        estimator.fit(
            train_df.withColumn("features", array_to_vector(col("values")))
        ).save(model_path)

        model = LogisticRegressionModel.load(model_path)
        predictions = model.transform(
            dataset.withColumn("features", array_to_vector(col("values")))
        )
        risk = vector_to_array(col("probability"))[1].alias("risk")
        scores = publish(
            predictions.select(key_col, label_col, "is_test", risk),
            f"{output_path}/scores",
        )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol=label_col
    )
    roc_auc = (
        evaluator.evaluate(scores.filter("is_test = 1"))
        if {(1, 0), (1, 1)} <= class_counts.keys()
        else None
    )
    metrics = spark.range(1, numPartitions=1).select(
        lit(roc_auc).cast("double").alias("roc_auc"),
        lit(sum(count for (is_test, _), count in class_counts.items() if is_test))
        .cast("bigint")
        .alias("test_rows"),
        lit(model_path).alias("model_path"),
        lit(list(features)).alias("features"),
    )
    publish(metrics, f"{output_path}/quality")
    return scores


def _fit_base_rate_model(train_df: DataFrame, label_col: str, width: int) -> DataFrame:
    """Build training data for an intercept-only model, for use when the training set is missing a class.

    Sets all features to zero and adds one row per class, so the model learns only the Laplace-smoothed base rate.
    """
    smoothing_rows = train_df.sparkSession.range(2, numPartitions=1).toDF(label_col)
    return (
        train_df.select(label_col)
        .union(smoothing_rows)
        .withColumn("values", array_repeat(lit(0.0), width))
    )


def add_target_encoding(
    examples: DataFrame, key_col: str, label_col: str, *categorical_cols: str
) -> DataFrame:
    """Add `<column>_rate`, the smoothed out-of-fold target encoding of each categorical column.

    Training rows are hashed into folds by `key_col` and encoded from the other folds to prevent target leakage.
    """
    train_label = when(col("is_test") == 0, col(label_col))
    global_rate = examples.select(avg(train_label)).first()[0] or 0.0
    with_folds = examples.withColumn(
        "fold", when(col("is_test") == 0, pmod(xxhash64(key_col), lit(NUM_FOLDS)))
    )
    encoded = with_folds
    for column in categorical_cols:
        fold_stats = with_folds.groupBy(column, "fold").agg(
            count_if(train_label == 1).alias("hits"), F.count(train_label).alias("seen")
        )
        positives, total = (
            F.sum(name).over(Window.partitionBy(column)) - col(name)
            for name in ("hits", "seen")
        )
        rate = (
            (positives + global_rate * SMOOTHING_WEIGHT) / (total + SMOOTHING_WEIGHT)
        ).alias(f"{column}_rate")
        encoded = lookup(
            encoded,
            fold_stats.select(column, "fold", rate),
            [column, "fold"],
            nulls_match=True,
        )
    return encoded.drop("fold")
