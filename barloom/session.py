"""SparkSession builder with the recommended configuration for these jobs.

The settings do not affect results: the library works in any session and any session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The indicator windows alone generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run unattended, so the Spark UI is disabled; use the event log to inspect a run.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "barloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resource settings come from ``spark-submit`` or ``overrides``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
