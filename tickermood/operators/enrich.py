"""Transform raw posts into scored mentions. All steps are row-wise, so they work in both batch and streaming."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size

from tickermood.functions.emoji import EmojiNames
from tickermood.functions.expressions import evaluate_once
from tickermood.functions.sentiment import SentimentRules
from tickermood.functions.tags import cashtags
from tickermood.functions.text import plain_words
from tickermood.functions.times import extract_time_parts
from tickermood.sources.dictionaries import read_emoji_names, read_sentiment_rules


def clean_text(text: Column, emoji: EmojiNames) -> Column:
    """Normalize text for scoring and storage: replace emoji with their names, then strip noise and punctuation."""
    return plain_words(emoji.replace(text))


def explode_mentions(tagged: DataFrame, tickers: Column) -> DataFrame:
    """Explode :meth:`Enricher.tagged` posts into one row per element of ``tickers``, in the store's schema."""
    return tagged.select(
        *("seq", "year", "month", "day", "hour", "minute", "second"),
        explode(tickers).alias("ticker"),
        *("sentiment_score", "cleaned_tweet", "text", "event_date"),
    )


@dataclass(frozen=True)
class Enricher:
    """Cleans and scores posts with one set of dictionaries."""

    emoji: EmojiNames
    rules: SentimentRules

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Enricher:
        """Load the ``emoji_names``, ``lexicon`` and ``modifier_words`` tables from ``data_dir``."""
        return cls(
            read_emoji_names(spark, data_dir), read_sentiment_rules(spark, data_dir)
        )

    @cached_property
    def _cleaned(self) -> Column:
        return clean_text(col("text"), self.emoji)

    def scored(self, posts: DataFrame) -> DataFrame:
        """Add ``cleaned_tweet`` and ``sentiment_score`` columns derived from ``text``."""
        cleaned = posts.select("*", evaluate_once(self._cleaned).alias("cleaned_tweet"))
        return self.rules.with_score(cleaned, col("cleaned_tweet"))

    def tagged(self, posts: DataFrame) -> DataFrame:
        """Add ``tags``, a score and time columns to the posts ``(seq, created_at, text)`` that contain cashtags.

        Posts without cashtags are filtered out first to avoid the cost of cleaning them.
        """
        tagged = posts.select(
            "seq",
            "created_at",
            "text",
            evaluate_once(cashtags(col("text"))).alias("tags"),
        )
        scored = self.scored(tagged.where(size("tags") > 0))
        return scored.withColumns(extract_time_parts(col("created_at"))).drop(
            "created_at"
        )

    def mentions(self, posts: DataFrame) -> DataFrame:
        """Return one row per cashtag occurrence in the store's schema. Each post is scored once, before the explode."""
        return explode_mentions(self.tagged(posts), col("tags"))
