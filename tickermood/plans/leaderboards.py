"""Queries for the dashboard leaderboard and its daily, hourly and local-time variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickermood.functions.times import in_period
from tickermood.operators import leaderboard
from tickermood.sources.dashboard import publish_payload
from tickermood.sources.datasets import read_table, repartition_if_small
from tickermood.workspace import allocate_shared_path

# Queries never read the system clock. This date is used as "today" when none is given.
DEFAULT_AS_OF = date(2024, 1, 15)


def leaderboard_today(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten most-mentioned tickers in the ``as_of`` period, with their sentiment.

    If the table is partitioned by year, month and day, partition pruning limits the scan to that period.
    """
    return leaderboard.leaderboard(
        read_table(spark, data_dir, "mentions").where(in_period(as_of))
    )


def dashboard_payload(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Export the current leaderboard as JSON lists of tickers, scores, counts and colours for a chart."""
    payload = leaderboard.build_chart_payload(leaderboard_today(spark, data_dir, as_of))
    return publish_payload(payload, allocate_shared_path(spark, "dashboard"))


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mention count, mean score, sentiment class and per-class counts for each ticker and period."""
    return leaderboard.count_sentiment_classes(read_table(spark, data_dir, "mentions"))


def leaderboard_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's leaderboard with margins of error that show whether each sentiment class is reliable."""
    return leaderboard.compute_board_confidence(read_table(spark, data_dir, "mentions"))


def leaderboard_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers for each calendar date, with their rank on the previous day."""
    return leaderboard.build_daily_boards(read_table(spark, data_dir, "mentions"))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-hour snapshots of each date's cumulative top ten tickers."""
    return leaderboard.build_hourly_snapshots(read_table(spark, data_dir, "mentions"))


def leaderboard_local_day(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return the top ten tickers per day in the market's time zone, accounting for each post's UTC offset."""
    return leaderboard.build_local_day_boards(
        repartition_if_small(read_table(spark, data_dir, "posts")), zone
    )


def weekday_pooling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's daily leaderboard with the displayed one, which pools that weekday month to date."""
    return leaderboard.compare_pooled_and_daily_boards(
        read_table(spark, data_dir, "mentions")
    )
