"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up checkpoint files, since long-running streams checkpoint in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which codegen would emit for wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``options``."""
    builder = SparkSession.builder.appName("tillcast")
    return builder.config(
        map={**_DEFAULT_SPARK_OPTIONS, **(options or {})}
    ).getOrCreate()
