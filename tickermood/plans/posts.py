"""Queries for each step of the pipeline from raw posts and messages to scored mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, contains, lit, posexplode

from tickermood.functions.tags import cashtags
from tickermood.functions.text import strip_punctuation_and_digits, strip_social_noise
from tickermood.functions.times import extract_time_parts
from tickermood.operators.enrich import Enricher, clean_text
from tickermood.sources.datasets import read_table, repartition_if_small
from tickermood.sources.dictionaries import read_emoji_names, read_sentiment_rules
from tickermood.sources.topic import FolderTopic, decode_records, encode_posts
from tickermood.workspace import allocate_shared_path


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "posts"))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "topic_messages").select("seq", "value")
    return decode_records(repartition_if_small(records.distinct()))


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived posts to a topic as JSON messages for replay, then read them back."""
    topic = FolderTopic(allocate_shared_path(spark, "topic"))
    topic.publish(encode_posts(read_table(spark, data_dir, "posts")))
    return topic.read(spark).withColumn("value", col("value").cast("string"))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into its text, creation time and a parse-success flag."""
    return _read_messages(spark, data_dir)


def post_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's creation time into the store's six time columns and an event date."""
    posts = read_table(spark, data_dir, "posts")
    return posts.withColumns(extract_time_parts(col("created_at"))).drop(
        "created_at", "text"
    )


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cashtag occurrence, numbered from 1 within each post."""
    tags = posexplode(cashtags(col("text"))).alias("position", "ticker")
    return (
        read_table(spark, data_dir, "posts")
        .select("seq", tags)
        .withColumn("position", col("position") + 1)
    )


def emoji_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace emoji with their names and count the emoji in each post."""
    emoji_names = read_emoji_names(spark, data_dir)
    text = col("text")
    emoji_count = array_size(emoji_names.names_in(text))
    return _read_posts(spark, data_dir).select(
        "seq",
        emoji_names.replace(text).alias("named_text"),
        emoji_count.alias("emoji_count"),
    )


def social_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs, handles, hashtags, non-ASCII characters, emoticons, numbers and repost markers from posts."""
    return _read_posts(spark, data_dir).select(
        "seq", strip_social_noise(col("text")).alias("cleaned")
    )


def strip_punctuation_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace punctuation and digits in each post with spaces."""
    return _read_posts(spark, data_dir).select(
        "seq", strip_punctuation_and_digits(col("text")).alias("stripped")
    )


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each post's text for scoring and storage."""
    cleaned_text = clean_text(col("text"), read_emoji_names(spark, data_dir))
    return _read_posts(spark, data_dir).select(
        "seq", cleaned_text.alias("cleaned_tweet")
    )


def word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context-adjusted valence of each lexicon word in the stored posts, to explain their scores."""
    mentions = repartition_if_small(read_table(spark, data_dir, "mentions")).select(
        "seq", "cleaned_tweet"
    )
    valences = read_sentiment_rules(spark, data_dir).word_valences(
        mentions, col("cleaned_tweet")
    )
    return valences.drop("cleaned_tweet")


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's sentiment score in the range [-1, 1]."""
    return (
        Enricher.load(spark, data_dir)
        .scored(_read_posts(spark, data_dir))
        .select("seq", "sentiment_score")
    )


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and score ticker mentions from topic messages in a single batch."""
    records = read_table(spark, data_dir, "topic_messages").select("seq", "value")
    # Cashtags require a literal or escaped dollar sign, so filter out other messages before the shuffle.
    has_dollar_sign = contains("value", lit(b"$")) | contains("value", lit(b"\\u0024"))
    messages = decode_records(
        repartition_if_small(records.where(has_dollar_sign).dropDuplicates(["seq"]))
    )
    return Enricher.load(spark, data_dir).mentions(messages).drop("event_date")
