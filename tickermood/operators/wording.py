"""Text analysis of the words, phrases, hashtags and emoji in posts about each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    call_function,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    posexplode_outer,
    size,
    spark_partition_id,
)

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.scores import (
    mean_score,
    aggregate_totals,
    to_score_units,
    sentiment_class,
    merge_totals,
)
from tickermood.functions.tags import cashtags, hashtags, loose_tags, tickers
from tickermood.functions.text import plain_words, tokens, words
from tickermood.operators.enrich import Enricher
from tickermood.operators.joins import lookup_join
from tickermood.operators.ranking import get_top_k_per_group

_SKETCH_GROUPS = 256


def rank_words_by_contribution(
    mentions: DataFrame, lexicon: DataFrame, k: int = 5
) -> DataFrame:
    """Return each ticker's top ``k`` lexicon words by ``abs(occurrences * valence)``, ignoring context."""
    word_col = explode(words(col("cleaned_tweet"))).alias("word")
    ticker_words = mentions.dropna(subset="ticker").select("seq", "ticker", word_col)
    with_valence = lookup_join(
        ticker_words, lexicon.select(col("token").alias("word"), "valence"), ["word"]
    )
    counts = with_valence.groupBy("ticker", "word", "valence").agg(
        count("*").alias("occurrences")
    )
    weighted = counts.withColumn(
        "contribution", F.round(col("occurrences") * col("valence"), 4)
    )
    ranked = get_top_k_per_group(
        weighted, ["ticker"], [F.abs("contribution").desc(), "word"], k
    )
    return ranked.select("ticker", "rank", "word", "occurrences", "contribution")


def _explode_distinct_words(mentions: DataFrame, *keep_cols: str) -> DataFrame:
    return mentions.select(
        *keep_cols, explode(array_distinct(words(col("cleaned_tweet")))).alias("word")
    )


def rank_words_by_tfidf(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Return each ticker's top ``k`` words by TF-IDF, treating all of a ticker's posts as one document."""
    with_ticker = mentions.dropna(subset="ticker")
    ticker_words = _explode_distinct_words(with_ticker, "ticker").where(
        col("word") != lower("ticker")
    )
    counts = ticker_words.groupBy("ticker", "word").agg(count("*").alias("row_count"))
    idf_ratio = with_ticker.agg(count_distinct("ticker")).scalar() / col(
        "tickers_with_word"
    )
    weighted = counts.withColumn(
        "tickers_with_word", count("*").over(Window.partitionBy("word"))
    ).withColumn("weight", F.round(col("row_count") * log(idf_ratio), 6))
    ranked = get_top_k_per_group(weighted, ["ticker"], [desc("weight"), "word"], k)
    return ranked.select("ticker", "rank", "word", "row_count", "weight")


def find_unrated_polar_words(
    mentions: DataFrame, lexicon: DataFrame, modifiers: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Find words whose posts have a non-neutral mean score, excluding lexicon words, modifiers and tickers."""
    ticker_words = _explode_distinct_words(
        mentions.dropna(subset="sentiment_score"), "ticker", "sentiment_score"
    )
    per_ticker = ticker_words.groupBy("word", "ticker").agg(*aggregate_totals())
    per_word = per_ticker.groupBy("word").agg(
        *merge_totals(), count("ticker").alias("ticker_count")
    )
    word_stats = per_word.select(
        "word", col("mention_count").alias("row_count"), "ticker_count", mean_score()
    )
    polar = word_stats.where(
        (col("row_count") >= min_rows) & (sentiment_class("mean_score") != "neutral")
    )
    symbols = mentions.select(lower("ticker").alias("word")).distinct()
    return polar.join(
        symbols.union(lexicon.select("token")).union(modifiers.select("term")),
        "word",
        "left_anti",
    )


def extract_bigrams(mentions: DataFrame) -> DataFrame:
    """Return one lower-cased ``phrase`` row for each pair of adjacent tokens in each cleaned text."""
    tokenized = mentions.select(tokens(lower("cleaned_tweet")).alias("words"))
    exploded = tokenized.select(
        "words", posexplode_outer("words").alias("index", "second")
    ).where(col("index") > 0)
    return exploded.select(
        concat_ws(" ", get("words", col("index") - 1), "second").alias("phrase")
    )


def dominant_by_count(occurrences: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the phrases that make up at least ``1 / one_in`` of all occurrences. Every phrase is shuffled."""
    counts = occurrences.groupBy("phrase").agg(count("*").alias("occurrences"))
    return counts.where(
        col("occurrences") * one_in >= counts.agg(F.sum("occurrences")).scalar()
    )


def dominant_by_sketch(occurrences: DataFrame, one_in: int = 1000) -> DataFrame:
    """Approximate :func:`dominant_by_count`, shuffling only one fixed-size frequent-items sketch per task.

    There are no false negatives. A count may be too high by up to a quarter of the threshold, but never too low.
    The sketches are merged in two stages so that no single task has to fetch them all.
    """
    partial_sketches = occurrences.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("phrase"), lit(12 * one_in)).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch")).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_phrases = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    )
    counts = merged.select(top_phrases.alias("phrase", "occurrences"), "total")
    return counts.where(col("occurrences") * one_in >= col("total")).drop("total")


def get_top_hashtags(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return each ticker's top ``k`` hashtags by post count."""
    text = col("text")
    with_hashtags = posts.where(text.contains("#")).select(
        "text", evaluate_once(hashtags(text)).alias("hashtags")
    )
    with_ticker = with_hashtags.select(
        explode(tickers(text)).alias("ticker"), "hashtags"
    )
    pairs = with_ticker.select("ticker", explode("hashtags").alias("hashtag"))
    counts = pairs.groupBy("ticker", "hashtag").agg(count("*").alias("post_count"))
    ranked = get_top_k_per_group(counts, ["ticker"], [desc("post_count"), "hashtag"], k)
    return ranked.select("ticker", "rank", "hashtag", "post_count")


def count_missed_cashtags(posts: DataFrame) -> DataFrame:
    """Count, per tag, the posts that a feed subscription matches but strict cashtag extraction misses."""
    text = col("text")
    with_cashtags = posts.select("text", evaluate_once(cashtags(text)).alias("strict"))
    is_missed = ~array_contains("strict", col("tag"))
    return (
        with_cashtags.select("strict", explode(loose_tags(text)).alias("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("loose_posts"),
            count_if(is_missed).alias("missed_posts"),
            count_if(size("strict") == 0).alias("dropped_posts"),
        )
        .withColumn("missed_share", col("missed_posts") / col("loose_posts"))
    )


def measure_emoji_effect(posts: DataFrame, enricher: Enricher) -> DataFrame:
    """Compare the mean score of each emoji's posts with and without emoji-to-text conversion."""
    text = col("text")
    with_emoji = posts.select(
        "text",
        evaluate_once(array_distinct(enricher.emoji.names_in(text))).alias("names"),
    )
    scored = enricher.scored(with_emoji.where(size("names") > 0))
    with_plain_score = enricher.rules.with_score(
        scored, plain_words(text), name="plain_score"
    )
    post_count = count("*")
    return (
        with_plain_score.select(
            explode("names").alias("name"), "sentiment_score", "plain_score"
        )
        .groupBy("name")
        .agg(
            post_count.alias("post_count"),
            mean_score(F.sum(to_score_units("sentiment_score")), post_count).alias(
                "mean_with"
            ),
            mean_score(F.sum(to_score_units("plain_score")), post_count).alias(
                "mean_without"
            ),
            count_if(
                sentiment_class("sentiment_score") != sentiment_class("plain_score")
            ).alias("class_changes"),
        )
    )
