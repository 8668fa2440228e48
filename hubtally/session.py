"""SparkSession setup for jobs run from the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs rerun the same plans, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few months of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit's setting is used.

    Jobs can also run in any other session, as none depends on the session time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("hubtally").config(
        map={**DEFAULT_SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
