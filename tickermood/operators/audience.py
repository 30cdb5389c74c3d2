"""Per-ticker audience metrics based on author data in the raw feed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.scores import mean_score, to_score_units, sentiment_class
from tickermood.functions.tags import tickers
from tickermood.operators.enrich import Enricher
from tickermood.operators.joins import lookup_join
from tickermood.operators.pairs import explode_pairs
from tickermood.operators.ranking import get_top_k_per_group
from tickermood.sources import feed
from tickermood.workspace import materialize

# Log2 of the theta sketch size. Keeps the standard error of overlap estimates at or below 0.006.
OVERLAP_PRECISION = 13


def top_authors(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return each ticker's top ``k`` authors by post count, with their post share and latest screen name."""
    deliveries = feed.deliveries(lines, "author_id", "screen_name").select(
        "post_id",
        "seq",
        "author_id",
        "screen_name",
        tickers(col("text")).alias("tickers"),
    )
    posts = (
        feed.deduplicate_posts(deliveries)
        .dropna(subset="author_id")
        .withColumn("ticker", explode("tickers"))
    )
    # Each ticker gets a subtotal row with a null author. It ranks first, so the top-k filter keeps it.
    counts = posts.groupingSets(
        [["ticker", "author_id"], ["ticker"]], "ticker", "author_id"
    ).agg(
        max_by("screen_name", "seq").alias("screen_name"),
        count("*").alias("post_count"),
    )
    ranked = get_top_k_per_group(
        counts, ["ticker"], [desc("post_count"), asc_nulls_first("author_id")], k + 1
    )
    share = col("post_count") / F.max("post_count").over(Window.partitionBy("ticker"))
    rank = (col("rank") - 1).alias("rank")
    shares = ranked.select(
        "ticker",
        rank,
        "author_id",
        "screen_name",
        "post_count",
        share.alias("post_share"),
    )
    return shares.dropna(subset="author_id")


def _score_ticker_mentions(
    lines: DataFrame, enricher: Enricher, field: str
) -> DataFrame:
    """Return one row per post and ``ticker``, with the given feed ``field`` and the post's score in ``units``."""
    with_tickers = feed.deliveries(lines, field).select(
        "*", evaluate_once(tickers(col("text"))).alias("tickers")
    )
    # Score before deduplicating to avoid shuffling text, and skip scoring for posts without tickers.
    scored = enricher.scored(
        with_tickers.withColumn("text", when(size("tickers") > 0, col("text")))
    )
    posts = feed.deduplicate_posts(
        scored.select(
            "post_id", "seq", field, "tickers", to_score_units().alias("units")
        )
    )
    return posts.select(explode("tickers").alias("ticker"), field, "units")


def compute_follower_weighted_sentiment(
    lines: DataFrame, enricher: Enricher
) -> DataFrame:
    """Compute the unweighted and follower-weighted mean score for each ticker."""
    weight = greatest("followers", lit(0))
    decimal_weight = weight.cast("decimal(19, 0)")
    return (
        _score_ticker_mentions(lines, enricher, "followers")
        .groupBy("ticker")
        .agg(
            count("*").alias("post_count"),
            F.sum(weight).alias("total_weight"),
            mean_score(F.sum("units"), count("*")),
            mean_score(
                F.sum(decimal_weight * col("units")), F.sum(decimal_weight)
            ).alias("weighted_score"),
        )
    )


def compute_author_balanced_sentiment(
    lines: DataFrame, enricher: Enricher
) -> DataFrame:
    """Compute each ticker's mean score, mean of rounded per-author means, and author counts by sentiment class."""
    mentions = _score_ticker_mentions(lines, enricher, "author_id").dropna(
        subset="author_id"
    )
    author_stats = mentions.groupBy("ticker", "author_id").agg(
        count("*").alias("posts"),
        F.sum("units").alias("units"),
        mean_score(F.sum("units"), count("*")),
    )
    return author_stats.groupBy("ticker").agg(
        F.sum("posts").alias("post_count"),
        count("*").alias("author_count"),
        mean_score(F.sum("units"), F.sum("posts")),
        mean_score(F.sum(to_score_units("mean_score")), count("*")).alias(
            "balanced_score"
        ),
        count_if(sentiment_class("mean_score") == "positive").alias("positive_authors"),
        count_if(sentiment_class("mean_score") == "negative").alias("negative_authors"),
    )


def summarize_repost_cascades(lines: DataFrame) -> DataFrame:
    """Aggregate repost count, author count and time range per original post, even if it is missing from the feed.

    Each author contributes their maximum follower count once. ``tickers`` come from the original text embedded
    in the earliest repost, falling back to that repost's own text, which may be truncated.
    """
    deliveries = feed.deliveries(
        lines, "original_id", "original_text", "author_id", "followers"
    )
    with_tickers = deliveries.withColumn(
        "tickers", tickers(coalesce("original_text", "text"))
    )
    posts = feed.deduplicate_posts(with_tickers.drop("text", "original_text"))
    by_author = posts.dropna(subset="original_id").groupBy("original_id", "author_id")
    author_stats = by_author.agg(
        count("*").alias("reposts"),
        greatest(F.max("followers"), lit(0)).alias("followers"),
        F.min(struct("received_at", "seq", "tickers")).alias("first"),
        F.max("received_at").alias("last"),
    )
    return author_stats.groupBy("original_id").agg(
        F.min("first")["tickers"].alias("tickers"),
        F.sum("reposts").alias("repost_count"),
        count("author_id").alias("author_count"),
        F.sum(when(col("author_id").isNull(), 0).otherwise(col("followers"))).alias(
            "followers_reached"
        ),
        F.min("first.received_at").alias("first_repost"),
        F.max("last").alias("last_repost"),
    )


def authors_by_ticker(lines: DataFrame) -> DataFrame:
    """Return ``(received_at, author_id, ticker)`` for each ticker in each feed line that has an author."""
    events = feed.parse_events(lines, "text", "author_id").dropna(subset="author_id")
    return events.select(
        "received_at", "author_id", explode(tickers(col("text"))).alias("ticker")
    )


def estimate_audience_overlap(lines: DataFrame, symbols: Collection[str]) -> DataFrame:
    """Estimate the pairwise Jaccard index of the author sets of ``symbols``, omitting symbols with no authors.

    Each audience is aggregated into one fixed-size theta sketch and only the given symbols are paired, so
    the cost after the scan is independent of the feed size.
    """
    ticker_authors = authors_by_ticker(lines).where(col("ticker").isin(list(symbols)))
    sketch = theta_sketch_agg("author_id", OVERLAP_PRECISION).alias("sketch")
    sketches = materialize(ticker_authors.groupBy("ticker").agg(sketch))
    observed_tickers = sketches.agg(sort_array(collect_list("ticker")).alias("tickers"))
    pairs = explode_pairs(
        observed_tickers, "tickers", "ticker_a", "ticker_b", spread=True
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, sketches.toDF(f"ticker_{side}", side), [f"ticker_{side}"]
        )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", OVERLAP_PRECISION + 2))
    return pairs.select(
        "ticker_a",
        "ticker_b",
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )
