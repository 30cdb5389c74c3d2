"""Tests for partition balance, shuffle volume and query plan efficiency on large, skewed data."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import (
    assert_results_equal,
    create_df,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)
from tickermood.functions.scores import CLASSES
from tickermood.learning import valences
from tickermood.learning.bayes import NaiveBayes
from tickermood.operators import keys, monitoring
from tickermood.operators.enrich import Enricher
from tickermood.operators.joins import lookup_join
from tickermood.operators.ranking import with_global_row_number
from tickermood.plans import monitoring_sql
from tickermood.plans.catalog import QUERIES
from tickermood.sources import feed
from tickermood.sources.datasets import read_table
from tickermood.sources.dictionaries import read_emoji_names
from tickermood.sources.store import MentionStore
from tickermood.sources.topic import decode_records
from tickermood.streaming.ingest import build_tracked_records


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def generate_words(count: int) -> list[str]:
    return [f"w{''.join(letters)}" for letters in product("bcdfghjklm", repeat=3)][
        :count
    ]


def test_ingest_and_enrichment_avoid_shuffles_and_python_udfs(spark, sample_dir):
    records_df = build_tracked_records(
        read_table(spark, sample_dir, "raw_feed"), ["ABC"]
    )
    plan = get_physical_plan(
        Enricher.load(spark, sample_dir).mentions(decode_records(records_df))
    )
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)


def test_filters_do_not_duplicate_scoring_or_parsing(spark, sample_dir):
    mentions_df = Enricher.load(spark, sample_dir).mentions(
        read_table(spark, sample_dir, "posts")
    )
    filtered_df = keys.filter_valid_writes(mentions_df).where("sentiment_score > 0")
    assert get_physical_plan(filtered_df).count("crc32") == get_physical_plan(
        mentions_df
    ).count("crc32")
    feed_df = read_table(spark, sample_dir, "raw_feed")
    parse_counts = [
        get_physical_plan(df).count("from_json")
        for df in (feed.deliveries(feed_df), feed.parse_events(feed_df, "text"))
    ]
    assert parse_counts[0] == parse_counts[1]


def test_leaderboard_uses_column_pruning_and_predicate_pushdown(
    spark, configure, sample_dir
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(QUERIES["leaderboard_today"](spark, sample_dir))
    assert (
        "ReadSchema: struct<year:int,month:int,day:int,ticker:string,sentiment_score:double>"
        in plan
    )
    assert "EqualTo(year,2024), EqualTo(month,1), EqualTo(day,1)" in plan
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1


def test_leaderboard_uses_partition_pruning(spark, configure, sample_dir, tmp_path):
    configure("spark.sql.maxMetadataStringLength", "1000")
    read_table(spark, sample_dir, "mentions").write.partitionBy(
        *keys.PERIOD_COLUMNS
    ).parquet(f"{tmp_path}/mentions.parquet")
    leaderboard_df = QUERIES["leaderboard_today"](spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: [^]]*year#\d+ = 2024[^]]*month#\d+ = 1[^]]*day#\d+ = 1",
        get_physical_plan(leaderboard_df),
    )
    assert_results_equal(
        leaderboard_df, run_sql(get_reference_sql("leaderboard_today"), sample_dir)
    )


def test_keys_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        keys.get_latest_per_key(read_table(spark, sample_dir, "mention_writes"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_upsert_does_not_shuffle_entire_partitions(spark, sample_dir, tmp_path):
    store = MentionStore(spark, str(tmp_path))
    mentions_df = read_table(spark, sample_dir, "mentions")
    store.replace(mentions_df)
    for batch_size in (5, 2):
        store.upsert(mentions_df.orderBy("seq").limit(batch_size))
    merge_row_counts = []

    def merge_spy(df):
        merge_row_counts.append(df.count())
        return store.table.merge(df)

    table = replace(store.table, merge=merge_spy)
    assert_results_equal(table.read(), mentions_df)
    added_df, previous_df = table.read_appends(after=1, until=2)
    assert_results_equal(added_df, previous_df)
    assert merge_row_counts == [5 + 5 + 2, 2 + 2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_handles_skewed_keys_without_broadcast(
    spark, configure, as_if_large, how
):
    configure("spark.sql.shuffle.partitions", "32")
    facts_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_largest_task_share(joined_df) < 0.15
    assert_results_equal(joined_df, facts_df.join(lookup_df, "key", how))


def test_global_row_numbering_is_distributed_across_tasks(spark, as_if_large):
    numbered_df = with_global_row_number(
        spark.range(10_000).selectExpr("id", "least(id, 5000) AS tie"),
        [desc("tie"), desc("id")],
    )
    assert get_largest_task_share(numbered_df) < 0.5
    assert numbered_df.where("position = 10000 - id").count() == 10_000


@pytest.mark.parametrize("offsets_per_block", [1, 7])
def test_finds_offset_gaps_across_block_boundaries(
    spark, awkward_dir, offsets_per_block
):
    gaps_df = monitoring.find_offset_gaps(
        read_table(spark, awkward_dir, "topic_messages"), offsets_per_block
    )
    assert_results_equal(
        gaps_df, run_sql(monitoring_sql.TOPIC_OFFSET_GAPS, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "co_mention_pairs",
        "ticker_basket_rules",
        "ticker_groups",
        "reply_threads",
        "sentiment_drivers",
        "tracked_posts_as_of",
        "store_upsert",
        "stream_live_leaderboard",
        "stream_repost_join",
        "stream_sentiment_alerts",
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, as_if_large, awkward_dir, name
):
    assert_results_equal(
        QUERIES[name](spark, awkward_dir), run_sql(get_reference_sql(name), awkward_dir)
    )


def test_valence_training_shuffles_posts_once_and_converges_quickly(
    spark, as_if_large, sample_dir, monkeypatch
):
    # Synthetic posts: overlapping fixed phrases, plus one rarer word per post.
    rng = np.random.default_rng(0)
    vocabulary = generate_words(60)
    materialize_calls = []
    features, targets = np.zeros((30_000, len(vocabulary))), rng.integers(-1, 2, 30_000)
    for vector, phrase_start, rare_index in zip(
        features,
        rng.integers(0, 10, len(features)),
        rng.integers(20, 60, len(features)),
    ):
        vector[[*range(phrase_start, phrase_start + 11), rare_index]] = 1
    rows = [
        (seq, " ".join(np.compress(vector, vocabulary)), CLASSES[targets[seq] + 1])
        for seq, vector in enumerate(features)
    ]
    labelled_df = create_df(spark, rows, "seq bigint, text string, label string")
    original_materialize = valences.materialize_measured
    monkeypatch.setattr(
        valences,
        "materialize_measured",
        lambda df, **metrics: materialize_calls.append(1)
        or original_materialize(df, **metrics),
    )

    emoji_names = read_emoji_names(spark, sample_dir)
    bytes_before = get_shuffle_write_bytes(spark)
    weight_rows = sorted(
        valences.fit_word_weights(
            labelled_df, emoji_names, create_df(spark, [], "lexicon")
        ).collect()
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * sum(
        len(text) for _, text, _ in rows
    )
    assert len(materialize_calls) <= 20
    features -= features.mean(axis=0)
    expected_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(vocabulary)), features.T @ targets
    )
    assert [row.weight for row in weight_rows] == pytest.approx(
        expected_weights, abs=0.002
    )


def test_classifier_does_not_shuffle_weights_per_word_occurrence(
    spark, as_if_large, tmp_path
):
    # Synthetic texts: nearly every word occurs in every class, and one text is very long.
    rng = random.Random(0)
    vocabulary = generate_words(30)
    word_counts = np.random.default_rng(0).integers(0, 40, (250, len(vocabulary)))
    examples = [
        (f"T{label:03}", " ".join(np.repeat(vocabulary, counts)))
        for label, counts in enumerate(word_counts)
    ]
    model = NaiveBayes.fit(
        create_df(spark, examples, "label string, text string"), f"{tmp_path}/model"
    )
    token_lists = [
        rng.choices([*vocabulary, "unseen"], k=size) for size in [0, 3000] + [12] * 3000
    ]
    posts_df = create_df(
        spark,
        [(seq, " ".join(tokens)) for seq, tokens in enumerate(token_lists)],
        "seq bigint, text string",
    )

    bytes_before = get_shuffle_write_bytes(spark)
    predictions = sorted(model.classify(posts_df).collect())
    assert get_shuffle_write_bytes(spark) - bytes_before < 50 * sum(
        map(len, token_lists)
    )
    word_probs = (word_counts + 1) / (word_counts + 1).sum(axis=1, keepdims=True)
    log_likelihoods = (
        np.array(
            [[tokens.count(word) for word in vocabulary] for tokens in token_lists]
        )
        @ np.log(word_probs).T
    )
    assert [row.predicted for row in predictions] == [
        f"T{label:03}" for label in log_likelihoods.argmax(axis=1)
    ]
    expected_probs = 1 / np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ).sum(axis=1)
    assert [row.probability for row in predictions] == pytest.approx(
        expected_probs, rel=1e-5
    )
