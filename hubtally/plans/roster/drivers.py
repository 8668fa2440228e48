"""Normalisation and entity resolution for the manually maintained driver list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, length, posexplode

from hubtally import rules
from hubtally.functions.flags import all_not_null
from hubtally.functions.text import normalize_text, collapse_whitespace
from hubtally.operators.components import connected_components
from hubtally.operators.joins import lookup
from hubtally.operators.similarity import find_edit_distance_pairs
from hubtally.sources.warehouse import Source, read_table

# Manually entered placeholders for missing values, after text normalisation.
NULL_PLACEHOLDERS = ("", "n/a")


def normalise_drivers(df: DataFrame) -> DataFrame:
    """Normalise driver name, contract type and vehicle type for reporting. This is idempotent."""
    return df.withColumns(
        {
            "driver_name": collapse_whitespace("driver_name"),
            "contract_type": rules.classify_contract(),
            "fms_vehicle_type": rules.classify_vehicle(),
        }
    )


def driver_list_normalised(spark: SparkSession, source: Source) -> DataFrame:
    """Return the driver list with whitespace collapsed in names, and contract and vehicle types categorised."""
    drivers = read_table(spark, source, "driver_list").selectExpr(
        "driver_id",
        "driver_name AS raw_name",
        "driver_name",
        "contract_type",
        "fms_vehicle_type",
    )
    return normalise_drivers(drivers)


def similar_driver_names(
    spark: SparkSession, source: Source, *, min_length: int = 8
) -> DataFrame:
    """Find pairs of driver names at edit distance 1 or 2, which change tagging treats as different people.

    Case and spacing are ignored. Names shorter than `min_length` are excluded, as they give too many false matches.
    """
    drivers = read_table(spark, source, "driver_list").filter(
        all_not_null("driver_id", "driver_name")
    )
    names = (
        drivers.groupBy(normalize_text("driver_name").alias("name"))
        .agg(count_distinct("driver_id").alias("drivers"))
        .filter(length("name") >= min_length)
    )
    return find_edit_distance_pairs(names, "name").select(
        "name_a", "name_b", "distance", "drivers_a", "drivers_b"
    )


def driver_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster driver ids that are probably one person, using connected components over shared names or licences.

    `person_id` is the cluster's minimum id. An unmatched id forms a singleton cluster.
    """
    drivers = read_table(spark, source, "driver_list").filter(all_not_null("driver_id"))
    match_keys = drivers.select(
        "driver_id",
        posexplode(
            array(normalize_text("driver_name"), normalize_text("license_number"))
        ).alias("kind", "text"),
    ).filter(~col("text").isin(*NULL_PLACEHOLDERS))
    # Linking each id to the minimum id for its match key gives the same components as linking all pairs.
    id_bounds = match_keys.groupBy("kind", "text").agg(
        F.min("driver_id").alias("anchor"), F.max("driver_id").alias("top")
    )
    edges = lookup(
        match_keys.distinct(),
        id_bounds.filter("anchor < top"),
        ["kind", "text"],
        "inner",
    )

    components = connected_components(edges, "driver_id", "anchor").toDF(
        "driver_id", "person_id"
    )
    components_with_size = lookup(
        components, components.groupBy("person_id").count(), ["person_id"]
    )
    all_drivers = (
        drivers.select("driver_id")
        .distinct()
        .join(components_with_size, "driver_id", "left")
    )
    return all_drivers.selectExpr(
        "driver_id",
        "coalesce(person_id, driver_id) AS person_id",
        "coalesce(count, 1) AS cluster_size",
    )
