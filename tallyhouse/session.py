"""SparkSession factory with defaults tuned for these jobs, which also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default codegen cache (100 classes) fits only a few reports, so reruns would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for each expression doubles the time to build a report's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
