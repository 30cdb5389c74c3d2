"""Author, repost and reply thread queries over the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickermood.operators import audience
from tickermood.operators.enrich import Enricher
from tickermood.operators.threads import trace_threads
from tickermood.operators.watchlist import get_tracked_symbols
from tickermood.sources.datasets import read_table, repartition_if_small
from tickermood.streaming.reach import ReachSummaries
from tickermood.workspace import allocate_shared_path


def _read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "raw_feed"))


def ticker_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's most active authors and their share of its posts."""
    return audience.top_authors(_read_raw_feed(spark, data_dir))


def follower_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's unweighted and follower-weighted mean sentiment."""
    return audience.compute_follower_weighted_sentiment(
        _read_raw_feed(spark, data_dir), Enricher.load(spark, data_dir)
    )


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's sentiment with authors weighted equally, so high-volume accounts cannot skew it."""
    return audience.compute_author_balanced_sentiment(
        _read_raw_feed(spark, data_dir), Enricher.load(spark, data_dir)
    )


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tickers, reach and time span of each repost cascade."""
    return audience.summarize_repost_cascades(_read_raw_feed(spark, data_dir))


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's distinct author count, per date and overall (period ``all``)."""
    sketches = ReachSummaries(spark, allocate_shared_path(spark, "reach"))
    sketches.apply(_read_raw_feed(spark, data_dir))
    daily = sketches.read().select(
        "ticker", col("date").cast("string").alias("period"), "authors"
    )
    return daily.unionByName(sketches.between().withColumn("period", lit("all")))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the author overlap between each pair of watchlist tickers."""
    symbols = get_tracked_symbols(read_table(spark, data_dir, "listing"))
    return audience.estimate_audience_overlap(_read_raw_feed(spark, data_dir), symbols)


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's thread root and depth. A reply without a cashtag inherits its parent's ticker."""
    return trace_threads(_read_raw_feed(spark, data_dir))
