"""Station network analysis based on observed parcel movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, max_by, size, struct

from hubtally import rules
from hubtally.functions.text import is_valid_path, path_elements, path_length
from hubtally.operators.graphs import page_rank, shortest_paths
from hubtally.operators.quantiles import summarize_distribution
from hubtally.operators.sequences import SequenceWindow
from hubtally.plans.parcels.journeys import PARCEL_KEY, SCAN_ORDER, read_parcel_scans
from hubtally.sources.warehouse import Source

LEG_KEY = ("from_station_id", "to_station_id")


def get_station_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return `LEG_KEY` and elapsed `seconds` for each pair of consecutive scans of a parcel at different stations."""
    scans = read_parcel_scans(spark, source, "content_station_id", "ctime")
    visits = scans.selectExpr(*PARCEL_KEY, *SCAN_ORDER, "content_station_id AS station")
    # No deduplication needed: a duplicate follows its original at the same station, so the filter drops it.
    lagged = SequenceWindow(PARCEL_KEY, SCAN_ORDER, previous=["station", "ctime"]).over(
        visits
    )
    return lagged.filter("prev_station <> station").selectExpr(
        "prev_station AS from_station_id",
        "station AS to_station_id",
        "ctime - prev_ctime AS seconds",
    )


def station_transit_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, exact median and maximum transit time between consecutive stations."""
    return summarize_distribution(
        get_station_moves(spark, source), LEG_KEY, "seconds", {"median_seconds": 50}
    ).selectExpr(
        *LEG_KEY,
        "size AS moves",
        "smallest AS min_seconds",
        "median_seconds",
        "greatest AS max_seconds",
    )


def route_leg_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Count traversals and parcels per leg from recorded route paths, which include stations with no scan.

    A parcel's route is its longest valid path, with ties broken by the latest scan.
    """
    paths = read_parcel_scans(spark, source, "order_path").filter(
        is_valid_path("order_path")
    )
    longest_path = max_by("order_path", struct("length", "log_id")).alias("route")
    routes = (
        paths.withColumn("length", path_length("order_path"))
        .groupBy(*PARCEL_KEY)
        .agg(longest_path)
    )
    stop_pairs = arrays_zip("stops", F.slice("stops", 2, size("stops")))
    return (
        routes.withColumn("stops", path_elements("route"))
        .select(*PARCEL_KEY, inline(stop_pairs).alias(*LEG_KEY))
        .filter("from_station_id <> to_station_id")
        .groupBy(*LEG_KEY, *PARCEL_KEY)
        .count()
        .groupBy(*LEG_KEY)
        .agg(F.sum("count").alias("traversals"), count("*").alias("parcels"))
    )


def station_fastest_routes(
    spark: SparkSession,
    source: Source,
    *,
    origin: int = rules.CENTRAL_SORTING_SITE,
    min_moves: int = 3,
) -> DataFrame:
    """Find the shortest transit time from `origin` (by default the central sorting site) to every reachable station.

    Each leg is weighted by its median transit time. Legs with fewer than `min_moves` moves are excluded.
    """
    legs = station_transit_times(spark, source).filter(col("moves") >= min_moves)
    edges = legs.select(*LEG_KEY, "median_seconds").toDF("source", "target", "cost")
    return shortest_paths(edges, origin).toDF("station_id", "total_seconds", "legs")


def station_flow_rank(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank, weighted by parcel moves, to identify critical stations."""
    edges = (
        get_station_moves(spark, source)
        .groupBy(*LEG_KEY)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations, damping).toDF("station_id", "score")
