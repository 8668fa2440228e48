"""Parcel weight distributions and bulky parcel thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, percentile_approx

from hubtally import rules
from hubtally.functions.flags import all_not_null
from hubtally.sources.warehouse import Source, read_table

WEIGHT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def bulky_rule_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare bulky classification per hub under the current weight limit, the former limit and the stored flag.

    Deliveries are classified by weight and feeding by the stored flag, so the two can differ for the same parcel.
    """
    orders = read_table(spark, source, "delivery_orders").filter(
        rules.is_standard_order()
    )
    return orders.groupBy(
        "dest_station_id",
        rules.classify_bulky_by_weight().alias("bulky_now"),
        rules.classify_bulky_by_weight(rules.FORMER_BULKY_LIMIT).alias("bulky_before"),
        col("bulky_type").alias("bulky_stored"),
    ).agg(count_distinct("shipment_id").alias("parcels"))


def parcel_weight_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate weight quantiles per destination hub, plus an overall rollup row with a null hub."""
    orders = read_table(spark, source, "delivery_orders")
    valid_orders = orders.filter(
        rules.is_standard_order()
        & all_not_null("dest_station_id")
        & (col("chargeable_weight") > 0)
    )
    quantiles = percentile_approx(
        "chargeable_weight", list(WEIGHT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return valid_orders.rollup("dest_station_id").agg(
        count("*").alias("row_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(WEIGHT_QUANTILES)],
    )
