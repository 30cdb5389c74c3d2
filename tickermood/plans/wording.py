"""Text analysis queries over the words, phrases, hashtags and emoji in posts about tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.operators import wording
from tickermood.operators.enrich import Enricher
from tickermood.sources.datasets import read_table, repartition_if_small


def _read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "mentions"))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon words that contribute most to each ticker's sentiment."""
    return wording.rank_words_by_contribution(
        _read_mentions(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most distinctive words for each ticker, ranked by TF-IDF."""
    return wording.rank_words_by_tfidf(_read_mentions(spark, data_dir))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that appear in clearly positive or negative posts but are missing from the lexicon."""
    lexicon = read_table(spark, data_dir, "lexicon")
    modifiers = read_table(spark, data_dir, "modifier_words")
    return wording.find_unrated_polar_words(
        _read_mentions(spark, data_dir), lexicon, modifiers
    )


def approx_top_phrases(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Return the most frequent bigrams. Counts are approximate unless ``exact`` is set."""
    find_frequent = wording.dominant_by_count if exact else wording.dominant_by_sketch
    return find_frequent(wording.extract_bigrams(_read_mentions(spark, data_dir)))


def ticker_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hashtags for each ticker. Reads raw posts because cleaning strips hashtags."""
    return wording.get_top_hashtags(read_table(spark, data_dir, "posts"))


def missed_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions that pass the feed's loose tag match but are missed by strict cashtag extraction."""
    return wording.count_missed_cashtags(read_table(spark, data_dir, "posts"))


def emoji_score_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emoji usage and how replacing emoji with their names affects sentiment scores."""
    return wording.measure_emoji_effect(
        repartition_if_small(read_table(spark, data_dir, "posts")),
        Enricher.load(spark, data_dir),
    )
