"""Queries for per-ticker mention and sentiment trends, and breakdowns of the mean score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.operators import opinions, trends
from tickermood.operators.returns import compute_signal_correlations
from tickermood.operators.watchlist import get_tracked_symbols
from tickermood.sources.datasets import read_table
from tickermood.sources.listing import extract_share_prices


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mention counts and sentiment per ticker, with rolling 24-hour aggregates."""
    return trends.compute_rolling_24h(read_table(spark, data_dir, "mentions"))


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each ticker's hourly mention count relative to the preceding week."""
    return trends.detect_spikes(read_table(spark, data_dir, "mentions"))


def sentiment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's runs of consecutive days in one sentiment class, and the class that follows."""
    return trends.find_sentiment_streaks(read_table(spark, data_dir, "mentions"))


def sentiment_vs_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sentiment and mention growth with same-period and next-period returns between listings."""
    listing_lines = read_table(spark, data_dir, "listing_lines")
    return compute_signal_correlations(
        read_table(spark, data_dir, "mentions"),
        extract_share_prices(listing_lines),
        listing_lines.select("file_date"),
    )


def sentiment_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's strongest sentiment change point, with the mean score before and after."""
    return trends.detect_change_points(read_table(spark, data_dir, "mentions"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's mentions by hour of day and day of week."""
    return trends.build_weekly_profile(read_table(spark, data_dir, "mentions"))


def sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily sentiment between watchlist tickers."""
    symbols = get_tracked_symbols(read_table(spark, data_dir, "listing"))
    return trends.compute_daily_correlation(
        read_table(spark, data_dir, "mentions"), symbols
    )


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most positive and most negative posts for each ticker."""
    return opinions.get_extreme_posts(read_table(spark, data_dir, "mentions"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's score quantiles to show the spread that a near-zero mean can hide."""
    return opinions.estimate_score_quantiles(read_table(spark, data_dir, "mentions"))


def ticker_copy_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reposts and copy-paste campaigns inflate each ticker's mention count and bias its sentiment."""
    return opinions.measure_duplicate_inflation(read_table(spark, data_dir, "mentions"))
