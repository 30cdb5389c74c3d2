"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default timestamp type (INT96) lacks the statistics needed to skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column operation slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, forcing a full recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries can only share generated classes if they share a class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tickermood").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
