"""SparkSession builder with default settings tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has row-group statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    The settings only affect performance: job results do not depend on the session configuration.
    """
    builder = SparkSession.builder.appName("morrowatt")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
