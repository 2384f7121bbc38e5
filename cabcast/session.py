"""A Spark session tuned for these jobs. Results do not depend on any of its settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lookup tables too large to broadcast are joined on skewed keys, such as the pickup zone.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to few month or day partitions, so it can use concurrent writers and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A training run generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS``, overridden by ``settings``.

    Leave ``master`` unset under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("cabcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
