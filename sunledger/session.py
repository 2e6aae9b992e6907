"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession


def start_session(app_name: str = "sunledger") -> SparkSession:
    """Return a session configured by `spark-submit`, or a local one when run with plain Python."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Optimize skewed joins even if that introduces an extra shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Recording the Python call site of every column makes wide plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
