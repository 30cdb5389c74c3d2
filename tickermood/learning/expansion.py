"""Lexicon expansion from word contexts in unlabelled posts.

Two signals are learned from rated words and applied to unrated ones. The first is the contexts in which
sentiment words occur, such as after "looks" or "very". The second is the relationship between a word's
valence and its context valence (*mood*), the mean valence of the other rated words in its passage. This
regression is fitted per preceding word, so it learns negation after "not" without an explicit rule. Words
are compared through shared contexts rather than pairwise, and the posts are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tickermood.functions.emoji import EmojiNames
from tickermood.functions.expressions import evaluate_once
from tickermood.operators.enrich import clean_text
from tickermood.operators.joins import lookup_join
from tickermood.sources.datasets import SCHEMAS, empty_dataframe
from tickermood.sources.dictionaries import build_sentiment_rules
from tickermood.workspace import materialize_measured

PASSAGE_WORDS = 32
MAX_VALENCE = 4.0
# Smoothing pseudo-count: a context's own mood-on-valence slope outweighs the global one after this many uses.
_PRIOR_COUNT = 20


def _split_passages(
    posts: DataFrame, emoji: EmojiNames, lexicon: DataFrame
) -> DataFrame:
    """Split distinct texts into passages of ``words`` and ``valences``, so mood is computed locally in long texts.

    ``word_before`` and ``valence_after`` preserve context across passage boundaries.
    """
    rules = build_sentiment_rules(
        lexicon, empty_dataframe(posts.sparkSession, SCHEMAS["modifier_words"])
    )
    without_cashtags = posts.select(
        evaluate_once(regexp_replace("text", r"\$\p{L}+", " ")).alias("text")
    )
    texts = without_cashtags.select(
        clean_text(col("text"), emoji).alias("text")
    ).distinct()
    start_positions = explode(sequence(lit(1), size("words"), lit(PASSAGE_WORDS)))
    exploded = rules.plain_valences(texts, col("text")).withColumn(
        "start", start_positions
    )
    return exploded.select(
        *(
            F.slice(name, col("start"), PASSAGE_WORDS).alias(name)
            for name in ("words", "valences")
        ),
        get("words", col("start") - 2).alias("word_before"),
        get("valences", col("start") + PASSAGE_WORDS - 1).alias("valence_after"),
    )


def _aggregate_context_stats(passages: DataFrame) -> DataFrame:
    """Aggregate occurrences (``uses``) and the count, sum and sum of squares of moods per word and context."""
    # Deduplicate valences so that a repeated word does not contribute to its own context valence.
    with_ratings = passages.withColumn(
        "ratings", array_compact(array_distinct("valences"))
    )
    rating_sum = aggregate("ratings", lit(0.0), lambda acc, rating: acc + rating)
    with_totals = with_ratings.select(
        *passages.columns, size("ratings").alias("size"), rating_sum.alias("total")
    )
    occurrences = with_totals.select("*", posexplode("valences").alias("at", "valence"))
    position, valence = col("at"), col("valence")
    mood = try_divide(
        col("total") - zeroifnull(valence),
        col("size") - valence.isNotNull().cast("int"),
    )
    next_valence = when(position == PASSAGE_WORDS - 1, col("valence_after")).otherwise(
        get("valences", position + 1)
    )
    return occurrences.groupBy(
        get("words", position).alias("word"),
        "valence",
        coalesce(get("words", position - 1), "word_before", lit("")).alias("preceding"),
        next_valence.isNotNull().alias("before_rated"),
    ).agg(
        count("*").alias("uses"),
        count(mood).alias("moods"),
        zeroifnull(F.sum(mood)).alias("mood_sum"),
        F.sum(mood * mood).alias("mood_squares"),
    )


def _sum_over_rated_words(value: Column) -> Column:
    """Sum ``value`` over words with a non-null valence, returning zero if there are none."""
    return zeroifnull(F.sum(when(col("valence").isNotNull(), value)))


def expand_lexicon(
    posts: DataFrame,
    emoji: EmojiNames,
    lexicon: DataFrame,
    min_occurrences: int = 5,
    min_likeness: float = 0.6,
) -> DataFrame:
    """Return ``(word, occurrences, likeness, valence)`` for unrated words that share contexts with rated words.

    ``likeness`` is the fraction of rated words in a word's contexts, relative to that of a typical rated word.
    ``valence`` is the most likely value given the word's moods, shrunk toward the mean when data is sparse.
    """
    valence, occurrences, mood_count, mood_sum = map(
        col, ("valence", "uses", "moods", "mood_sum")
    )
    word_context_stats, global_metrics = materialize_measured(
        _aggregate_context_stats(_split_passages(posts, emoji, lexicon)),
        valence=try_divide(
            _sum_over_rated_words(mood_count * valence),
            _sum_over_rated_words(mood_count),
        ),
        valence_square=try_divide(
            _sum_over_rated_words(mood_count * valence * valence),
            _sum_over_rated_words(mood_count),
        ),
        mood=try_divide(
            _sum_over_rated_words(mood_sum), _sum_over_rated_words(mood_count)
        ),
        mood_square=try_divide(
            _sum_over_rated_words(col("mood_squares")),
            _sum_over_rated_words(mood_count),
        ),
        product=try_divide(
            _sum_over_rated_words(mood_sum * valence), _sum_over_rated_words(mood_count)
        ),
    )
    means = {name: value or 0.0 for name, value in global_metrics.items()}
    variance = means["valence_square"] - means["valence"] ** 2
    covariance = means["product"] - means["valence"] * means["mood"]
    noise_ratio = try_divide(
        lit(means["mood_square"] - means["mood"] ** 2), lit(variance)
    )
    centered_valence = valence - means["valence"]
    centered_mood_sum = mood_sum - mood_count * means["mood"]

    slope = try_divide(
        _sum_over_rated_words(centered_valence * centered_mood_sum)
        + _PRIOR_COUNT * covariance,
        _sum_over_rated_words(centered_valence**2 * mood_count)
        + _PRIOR_COUNT * variance,
    )
    contexts = word_context_stats.groupBy("preceding", "before_rated").agg(
        F.sum(occurrences).alias("all_uses"),
        _sum_over_rated_words(occurrences).alias("rated_uses"),
        slope.alias("link"),
    )
    other_rated_count = col("rated_uses") - when(valence.isNull(), 0).otherwise(
        occurrences
    )
    valence_offset = try_divide(
        F.sum(col("link") * centered_mood_sum),
        F.sum(col("link") ** 2 * mood_count) + noise_ratio,
    )
    by_word = lookup_join(
        word_context_stats, contexts, ["preceding", "before_rated"]
    ).groupBy("word", "valence")
    estimates, baseline_metrics = materialize_measured(
        by_word.agg(
            F.sum(occurrences).alias("occurrences"),
            (
                F.sum(
                    occurrences
                    * other_rated_count
                    / (col("all_uses") - occurrences + 1)
                )
                / F.sum(occurrences)
            ).alias("rated_share"),
            (means["valence"] + zeroifnull(valence_offset)).alias("estimate"),
        ).where(col("occurrences") >= min_occurrences),
        rated_share=try_divide(
            _sum_over_rated_words(col("rated_share") * col("occurrences")),
            _sum_over_rated_words(col("occurrences")),
        ),
    )
    candidates = estimates.where(valence.isNull()).select(
        "word",
        "occurrences",
        F.round(
            try_divide("rated_share", lit(baseline_metrics["rated_share"])), 3
        ).alias("likeness"),
        F.round(
            greatest(least("estimate", lit(MAX_VALENCE)), lit(-MAX_VALENCE)), 2
        ).alias("valence"),
    )
    return candidates.where(col("likeness") >= min_likeness)
