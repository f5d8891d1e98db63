"""SparkSession builder with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs with many steps exceed the default codegen cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation makes executors do remote lookups to resolve classes in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the cluster."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
