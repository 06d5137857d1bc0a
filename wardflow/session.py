"""SparkSession factory with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An extra shuffle is cheaper than a straggler task processing a hot key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hospital rows are narrow and compress well, so even a small partition has enough work to justify its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Sketches per test or per department and week have a few hundred groups. Above this threshold, Spark falls back
    # to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Iterative and streaming jobs repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "wardflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the defaults. Results do not depend on the settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
