"""Driver segmentation by work profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
)

from hubtally import rules
from hubtally.sources.scratch import ScratchSpace, resolve_output_path
from hubtally.sources.tables import publish
from hubtally.sources.warehouse import Source, read_table

FEATURES = {
    "log_active_days": "ln(active_days)",
    "log_scans_per_day": "ln(scans_per_day)",
    "feeding": "feeding_share",
}


def build_work_profiles(tracking_log: DataFrame) -> DataFrame:
    """Aggregate each driver's scans into `active_days`, `scans_per_day` and `feeding_share`."""
    scans = tracking_log.filter(
        rules.in_market() & rules.is_signed_in() & rules.has_status(rules.DRIVER_WORK)
    )
    return (
        scans.select("log_id", "user_id", "grass_date", "status")
        .distinct()
        .groupBy(col("user_id").alias("driver_id"))
        .agg(
            count_distinct("grass_date").alias("active_days"),
            (count("*") / count_distinct("grass_date")).alias("scans_per_day"),
            (count_if(rules.has_status(rules.FEEDING)) / count("*")).alias(
                "feeding_share"
            ),
        )
    )


def driver_productivity_segments(
    spark: SparkSession, source: Source, *, segments: int = 4, target: str | None = None
) -> DataFrame:
    """Cluster drivers with k-means on active days, scans per day and share of feeding scans.

    Writes each feature's mean and standard deviation to `<target>/scaling`, the centroids in standardised feature
    space to `<target>/centres`, and the segment assignments to `<target>/drivers`.
    """
    output_path = resolve_output_path(spark, target, "driver_segments")
    with ScratchSpace(spark) as scratch:
        drivers = scratch.save(
            build_work_profiles(read_table(spark, source, "tracking_log"))
        )
        stats_exprs = [
            f"struct(avg({sql}) AS mean, IF(min({sql}) < max({sql}), stddev_pop({sql}), 0) AS spread) AS {name}"
            for name, sql in FEATURES.items()
        ]
        stats = publish(
            drivers.selectExpr("count(*) AS drivers", *stats_exprs),
            f"{output_path}/scaling",
        ).first()
        scaled_features = [
            (
                (expr(sql) - stats[name].mean) / stats[name].spread
                if stats[name].spread
                else lit(0.0)
            )
            for name, sql in FEATURES.items()
        ]
        features_df = drivers.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        if stats.drivers:
            model = KMeans(k=segments, predictionCol="segment", seed=0, tol=0.01).fit(
                features_df
            )
            predictions, centroids = model.transform(features_df), [
                centroid.tolist() for centroid in model.clusterCenters()
            ]
        else:
            predictions, centroids = features_df.withColumn("segment", lit(0)), []
        exploded_centroids = posexplode(
            lit(centroids).cast("array<array<double>>")
        ).alias("segment", "centre")
        publish(
            spark.range(1, numPartitions=1).select(exploded_centroids),
            f"{output_path}/centres",
        )
        return publish(predictions.drop("features"), f"{output_path}/drivers")
