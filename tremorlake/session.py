"""SparkSession factory for the CLI and tests. Every job also runs on an externally created session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prevent long-running streams from filling the checkpoint directory with intermediate micro-batch results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs add no JARs to their session, and a per-session class loader slows down all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tremorlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
