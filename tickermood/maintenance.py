"""Batch jobs that populate and maintain the store. Each is safe to rerun after an interruption."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickermood.functions.sentiment import SentimentRules
from tickermood.operators import keys
from tickermood.operators.enrich import Enricher, explode_mentions
from tickermood.sources.datasets import repartition_if_small, write_result
from tickermood.sources.store import MentionSink, MentionStore
from tickermood.workspace import staged


def upsert_posts(
    posts: DataFrame, enricher: Enricher, sink: MentionSink, label: str | None = None
) -> None:
    """Score posts once and upsert their mentions, skipping any that another mention in the same post would overwrite."""
    with staged(enricher.tagged(posts)) as tagged:
        sink.upsert(
            explode_mentions(tagged, keys.candidate_tags(col("tags"), sink.key)), label
        )


def backfill(posts: DataFrame, enricher: Enricher, store: MentionStore) -> None:
    """Upsert the mentions from a full archive of posts."""
    upsert_posts(repartition_if_small(posts), enricher, store)


def rescore(mentions: DataFrame, rules: SentimentRules, store: MentionStore) -> None:
    """Rescore the cleaned text of ``mentions`` (usually the store's own rows) and overwrite the store."""
    store.replace(
        rules.with_score(repartition_if_small(mentions), col("cleaned_tweet"))
    )


def validate_writes(writes: DataFrame, destination: str) -> tuple[DataFrame, DataFrame]:
    """Split writes into the tables ``<destination>/accepted`` and ``<destination>/quarantine``."""
    valid_df = write_result(keys.filter_valid_writes(writes), f"{destination}/accepted")
    return valid_df, write_result(
        keys.filter_rejected_writes(writes), f"{destination}/quarantine"
    )


def write_compacted_log(
    writes: DataFrame, destination: str, key: Sequence[str] = keys.LOSSLESS_KEY
) -> DataFrame:
    """Write the latest row for each key, partitioned by period. The source log is not modified."""
    return write_result(keys.compact_log(writes, key), destination, keys.PERIOD_COLUMNS)
