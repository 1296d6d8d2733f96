"""Spark session setup, with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates the plan description after every query stage, even if nothing displays it.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even at the cost of an extra shuffle, and keep oversized blocks visible to
    # skew detection when a shuffle has thousands of partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A table version references each of its directories individually. Listing a few dozen on the driver
    # is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # A load generates more classes than the default cache size of 100, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and shuffle partitions are left to ``spark-submit``.

    Every job also accepts an externally created session and leaves its SQL configuration unchanged.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONFIG, **(config_overrides or {})})
        .getOrCreate()
    )
