"""Sentiment distribution per ticker: extreme posts, score quantiles and inflation from duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, percentile_approx

from tickermood.functions.scores import (
    mean_score,
    aggregate_totals,
    to_score_units,
    sentiment_class,
    merge_totals,
)
from tickermood.operators.ranking import get_first_per_key, get_top_k_per_group


def get_extreme_posts(mentions: DataFrame, k: int = 3) -> DataFrame:
    """Return each ticker's ``k`` most positive and ``k`` most negative posts, deduplicated by text."""
    classified = mentions.dropna(subset="ticker").withColumn(
        "side", sentiment_class("sentiment_score")
    )
    magnitude_order = [F.abs("sentiment_score").desc(), desc("seq")]
    deduplicated = get_first_per_key(
        classified.where(col("side") != "neutral"),
        ["ticker", "side", "cleaned_tweet"],
        magnitude_order,
    )
    ranked = get_top_k_per_group(deduplicated, ["ticker", "side"], magnitude_order, k)
    return ranked.select("ticker", "side", "rank", "seq", "sentiment_score", "text")


def estimate_score_quantiles(mentions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each ticker's p10, p50 and p90 scores, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx("sentiment_score", [0.1, 0.5, 0.9], accuracy)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(["p10", "p50", "p90"])
    )
    scored = mentions.dropna(subset=["ticker", "sentiment_score"])
    return scored.groupBy("ticker").agg(
        count("*").alias("scored_count"), *quantile_cols
    )


def measure_duplicate_inflation(mentions: DataFrame) -> DataFrame:
    """Compute each ticker's count and mean score over all rows, and over only the first occurrence of each text."""
    by_text = mentions.dropna(subset="ticker").groupBy("ticker", "cleaned_tweet")
    text_totals = by_text.agg(
        *aggregate_totals(), min_by(to_score_units(), "seq").alias("original_units")
    )
    totals = text_totals.groupBy("ticker").agg(
        *merge_totals(),
        count("*").alias("original_count"),
        F.max("mention_count").alias("largest_group"),
        mean_score(F.sum("original_units"), count("original_units")).alias(
            "original_mean"
        ),
    )
    return totals.select(
        "ticker",
        "mention_count",
        "original_count",
        "largest_group",
        mean_score(),
        "original_mean",
    )
