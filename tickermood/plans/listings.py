"""Queries that load the market listing, derive the watchlist and match posts and mentions against both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.operators import watchlist
from tickermood.sources import feed
from tickermood.sources.datasets import read_table, repartition_if_small
from tickermood.sources.listing import load_listing
from tickermood.workspace import allocate_shared_path


def listing_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded CSV lines into a typed table, quarantining malformed lines."""
    return load_listing(
        read_table(spark, data_dir, "listing_lines"),
        allocate_shared_path(spark, "listing"),
    )


def watchlist_top_caps(
    spark: SparkSession, data_dir: str, size: int = watchlist.WATCHLIST_SIZE
) -> DataFrame:
    """Return the largest companies by market cap, with the cashtags to track."""
    return watchlist.get_largest_companies(read_table(spark, data_dir, "listing"), size)


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's watchlist membership periods across successive listing downloads."""
    return watchlist.compute_membership_periods(
        read_table(spark, data_dir, "listing_lines")
    )


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived posts that mention a watchlist symbol."""
    symbols = watchlist.get_tracked_symbols(read_table(spark, data_dir, "listing"))
    return watchlist.filter_tracked_posts(read_table(spark, data_dir, "posts"), symbols)


def tracked_posts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed lines against the watchlist as of the date they were received, avoiding look-ahead bias."""
    posts = feed.parse_events(
        repartition_if_small(read_table(spark, data_dir, "raw_feed")), "text"
    )
    return watchlist.match_watchlist_as_of(
        posts, read_table(spark, data_dir, "listing_lines")
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each watchlist symbol's share of mentions with its share of market cap."""
    return watchlist.compute_coverage(
        read_table(spark, data_dir, "mentions"), read_table(spark, data_dir, "listing")
    )


def off_watchlist_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tickers that are not tracked, which may be watchlist candidates or noise."""
    mentions = read_table(spark, data_dir, "mentions")
    return watchlist.find_untracked_tickers(
        mentions, read_table(spark, data_dir, "listing")
    )


def mistyped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted tickers at edit distance 1 from a watchlist symbol, and count the possibly mistyped mentions."""
    return watchlist.find_mistyped_tickers(
        read_table(spark, data_dir, "mentions"), read_table(spark, data_dir, "listing")
    )


def sector_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily mentions and sentiment at the industry, sector and market levels."""
    mentions = read_table(spark, data_dir, "mentions")
    return watchlist.roll_up_by_sector(mentions, read_table(spark, data_dir, "listing"))
