"""Queries that train a model on the posts and apply or evaluate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.learning import (
    activity,
    classifiers,
    evaluation,
    expansion,
    themes,
    valences,
)
from tickermood.learning.features import with_labels
from tickermood.operators.enrich import Enricher
from tickermood.operators.watchlist import get_tracked_symbols
from tickermood.sources.datasets import read_table, repartition_if_small
from tickermood.sources.dictionaries import read_emoji_names
from tickermood.workspace import allocate_shared_path


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "posts"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(
        _read_posts(spark, data_dir), read_table(spark, data_dir, "post_labels")
    )


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on human labels, as an alternative to the lexicon, and classify every post."""
    labels = read_table(spark, data_dir, "post_labels")
    return classifiers.train_and_classify(
        _read_posts(spark, data_dir), labels, allocate_shared_path(spark, "model")
    )


def class_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon score against human labels over a range of class thresholds."""
    return evaluation.sweep_thresholds(
        Enricher.load(spark, data_dir).scored(_labelled(spark, data_dir))
    )


def learned_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit market-specific word valences on labelled posts and compare them with the general lexicon."""
    emoji = read_emoji_names(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    return valences.fit_word_weights(_labelled(spark, data_dir), emoji, lexicon)


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate valences to unrated slang from lexicon words used in similar contexts."""
    emoji = read_emoji_names(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    return expansion.expand_lexicon(_read_posts(spark, data_dir), emoji, lexicon)


def suggest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely watchlist ticker from the text of posts that have no cashtag."""
    symbols = get_tracked_symbols(read_table(spark, data_dir, "listing"))
    return classifiers.suggest_tickers(_read_posts(spark, data_dir), symbols)


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the stored posts and return each topic's words, tickers and sentiment."""
    return themes.discover_themes(read_table(spark, data_dir, "mentions"))


def ticker_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers by their hour-of-day mention profile."""
    return activity.cluster_by_hourly_profile(read_table(spark, data_dir, "mentions"))


def mention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a week-ahead forecast of each ticker's daily mentions on the latest week."""
    return activity.backtest_week(read_table(spark, data_dir, "mentions"))
