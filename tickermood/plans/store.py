"""Queries that load, read and maintain the keyed mention store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tickermood import maintenance
from tickermood.functions.scores import sentiment_class
from tickermood.functions.times import in_period
from tickermood.operators import keys
from tickermood.operators.enrich import Enricher
from tickermood.operators.ranking import with_global_row_number
from tickermood.plans.leaderboards import DEFAULT_AS_OF
from tickermood.retention import RetentionManager
from tickermood.sources.datasets import read_table
from tickermood.sources.dictionaries import read_sentiment_rules
from tickermood.sources.store import MentionStore
from tickermood.workspace import allocate_shared_path


def _create_empty_store(spark: SparkSession) -> MentionStore:
    return MentionStore(spark, allocate_shared_path(spark, "store"))


def _create_populated_store(spark: SparkSession, data_dir: str) -> MentionStore:
    store = _create_empty_store(spark)
    store.replace(read_table(spark, data_dir, "mentions"))
    return store


def store_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mentions partitioned by period and sorted newest first, and return per-partition statistics."""
    return keys.describe_partitions(_create_populated_store(spark, data_dir).read())


def partition_newest_first(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Read one store partition and number its rows by descending time of day."""
    store = _create_empty_store(spark)
    store.replace(read_table(spark, data_dir, "mentions").where(in_period(as_of)))
    return with_global_row_number(store.read_period(as_of), keys.newest_first())


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending writes into the store with last-write-wins semantics."""
    store = _create_populated_store(spark, data_dir)
    store.upsert(read_table(spark, data_dir, "mention_writes"))
    return store.read()


def backfill_posts_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived posts into a store whose key prevents collisions across tickers and weeks."""
    store = MentionStore.by_date(spark, allocate_shared_path(spark, "store"))
    maintenance.backfill(
        read_table(spark, data_dir, "posts"), Enricher.load(spark, data_dir), store
    )
    return store.read()


def compact_write_log(
    spark: SparkSession, data_dir: str, key: Sequence[str] = keys.LOSSLESS_KEY
) -> DataFrame:
    """Compact the write log to the latest row per key, with each key's write count."""
    writes = read_table(spark, data_dir, "mention_writes")
    return maintenance.write_compacted_log(
        writes, allocate_shared_path(spark, "compacted-log"), key
    )


def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid writes and return them deduplicated, with their missing fields and counts."""
    writes = read_table(spark, data_dir, "mention_writes")
    _, quarantined = maintenance.validate_writes(
        writes, allocate_shared_path(spark, "validated")
    )
    reject_counts = quarantined.groupBy("seq", "ticker", "missing_fields", "text").agg(
        count("*").alias("copies")
    )
    return reject_counts.select("seq", "ticker", "missing_fields", "copies", "text")


def store_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored mentions with the current dictionaries and flag rows whose sentiment class changed."""
    mentions = read_table(spark, data_dir, "mentions")
    store = _create_empty_store(spark)
    maintenance.rescore(mentions, read_sentiment_rules(spark, data_dir), store)
    old_scores = mentions.select(
        "seq", "ticker", col("sentiment_score").alias("old_score")
    )
    new_scores = store.read().select("seq", col("sentiment_score").alias("new_score"))
    class_changed = sentiment_class("old_score") != sentiment_class("new_score")
    return old_scores.join(new_scores, "seq").withColumn("class_changed", class_changed)


def store_retention(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up expired posts into daily totals and report retained and expired row counts per ticker."""
    retention = RetentionManager(
        _create_populated_store(spark, data_dir), allocate_shared_path(spark, "expired")
    )
    retention.expire(cutoff)
    return retention.report()


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's mentions lost to collisions because the store key omits ticker, post and date."""
    return keys.count_collision_losses(read_table(spark, data_dir, "mention_writes"))
