"""Reports on the health of the feed and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.operators import monitoring
from tickermood.sources.datasets import read_table, repartition_if_small


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's posts, rate-limit notices, deletions, keep-alives and malformed lines per hour."""
    return monitoring.count_hourly_line_kinds(
        repartition_if_small(read_table(spark, data_dir, "raw_feed"))
    )


def topic_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between post creation and arrival on the topic, per hour."""
    return monitoring.compute_hourly_lag(
        repartition_if_small(read_table(spark, data_dir, "topic_messages"))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that were never consumed from the topic."""
    return monitoring.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))
