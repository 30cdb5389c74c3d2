"""Loaders for the dictionaries used in text cleaning and sentiment scoring.

Dictionaries are embedded in the expressions sent to the executors, so the same scorer works for batch and
streaming. A dictionary that is too large to embed raises an error rather than changing how posts are scored. For
a large lexicon, set ``joined`` to use :class:`~tickermood.operators.large_lexicon.JoinedSentimentRules`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.functions.emoji import EmojiNames
from tickermood.functions.sentiment import SentimentRules
from tickermood.operators.large_lexicon import JoinedSentimentRules
from tickermood.sources.datasets import read_table

# Emoji and modifiers are fixed lists of a few thousand entries, so exceeding this limit indicates bad input.
MAX_ENTRIES = 100_000
MAX_LEXICON_ENTRIES = 2_000_000


def _entries(dictionary: DataFrame, limit: int = MAX_ENTRIES) -> list[tuple]:
    """Collect the rows without nulls to the driver, raising ``ValueError`` if there are more than ``limit``."""
    entries = dictionary.dropna().limit(limit + 1).toArrow()
    if entries.num_rows > limit:
        raise ValueError(
            f"a shipped dictionary of {dictionary.columns} may have at most {limit} entries"
        )
    return list(zip(*entries.to_pydict().values()))


def build_emoji_names(emoji_names: DataFrame) -> EmojiNames:
    """Build the emoji name lookup from an ``(emoji, name)`` table."""
    return EmojiNames(dict(_entries(emoji_names.select("emoji", "name"))))


def build_sentiment_rules(
    lexicon: DataFrame, modifiers: DataFrame, joined: bool = False
) -> SentimentRules:
    """Build sentiment rules from a ``(token, valence)`` lexicon and ``(term, kind, weight)`` modifiers."""
    modifier_entries = _entries(modifiers.select("term", "kind", "weight"))
    boosters, negators, idioms = (
        {term: weight for term, kind, weight in modifier_entries if kind == target_kind}
        for target_kind in ("booster", "negator", "idiom")
    )
    if joined:
        return JoinedSentimentRules(lexicon, boosters, negators, idioms)
    valences = _entries(lexicon.select("token", "valence"), MAX_LEXICON_ENTRIES)
    return SentimentRules(dict(valences), boosters, negators, idioms)


def read_emoji_names(spark: SparkSession, data_dir: str) -> EmojiNames:
    """Load the emoji name lookup from the ``emoji_names`` table in ``data_dir``."""
    return build_emoji_names(read_table(spark, data_dir, "emoji_names"))


def read_sentiment_rules(spark: SparkSession, data_dir: str) -> SentimentRules:
    """Load sentiment rules from the ``lexicon`` and ``modifier_words`` tables in ``data_dir``."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return build_sentiment_rules(lexicon, read_table(spark, data_dir, "modifier_words"))
