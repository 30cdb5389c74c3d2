"""Streaming jobs that process all available input from a table and then stop."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickermood.operators.enrich import Enricher
from tickermood.operators.watchlist import get_tracked_symbols
from tickermood.sources.datasets import read_table, stream_table, table_path
from tickermood.sources.listing import get_latest_listing
from tickermood.sources.store import MentionStore
from tickermood.sources.topic import FolderTopic, decode_records
from tickermood.streaming.alerts import SentimentAlerts
from tickermood.streaming.application import Application
from tickermood.streaming.archive import FeedArchive
from tickermood.streaming.enrichment import start_enrichment
from tickermood.streaming.ingest import start_ingest
from tickermood.streaming.leaderboard import LiveLeaderboard
from tickermood.streaming.payloads import LiveDashboard
from tickermood.streaming.reposts import RepostMatches
from tickermood.streaming.runner import DRAIN, StreamView, start_foreach_batch
from tickermood.streaming.windows import Bursts, SlidingWindows
from tickermood.workspace import allocate_shared_path

Boards = TypeVar("Boards", bound=LiveLeaderboard)


def _load_current_symbols(spark: SparkSession, data_dir: str) -> list[str]:
    return get_tracked_symbols(
        get_latest_listing(read_table(spark, data_dir, "listing_lines"))
    )


def _run_stream_to_view(stream: DataFrame, view_type: type[StreamView]) -> DataFrame:
    work_dir = allocate_shared_path(stream.sparkSession, "view")
    view = view_type(stream.sparkSession, f"{work_dir}/output")
    start_foreach_batch(
        stream, view.apply, f"{work_dir}/checkpoint", DRAIN
    ).awaitTermination()
    return view.read()


def ingest_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed posts about the largest listed companies to a topic and return the decoded messages."""
    work_dir = allocate_shared_path(spark, "ingest")
    raw_feed = stream_table(spark, data_dir, "raw_feed")
    topic = FolderTopic(f"{work_dir}/topic")
    start_ingest(
        raw_feed,
        _load_current_symbols(spark, data_dir),
        topic,
        f"{work_dir}/checkpoint",
        DRAIN,
    ).awaitTermination()
    return decode_records(topic.read(spark)).select("seq", "created_at", "text")


def stream_topic_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich topic messages, write them to an empty store and return its contents."""
    work_dir = allocate_shared_path(spark, "enrichment")
    records = FolderTopic(table_path(data_dir, "topic_messages")).subscribe(spark)
    store = MentionStore(spark, f"{work_dir}/store")
    enricher = Enricher.load(spark, data_dir)
    start_enrichment(
        records, enricher, store, f"{work_dir}/checkpoint", DRAIN
    ).awaitTermination()
    return store.read().drop("event_date")


def _stream_writes_to_boards(
    spark: SparkSession, data_dir: str, board_type: type[Boards]
) -> Boards:
    work_dir = allocate_shared_path(spark, "live-leaderboard")
    store = MentionStore(spark, f"{work_dir}/store")
    store.replace(read_table(spark, data_dir, "mentions"))
    boards = board_type(store, f"{work_dir}/leaderboard")
    boards.refresh()
    writes = stream_table(spark, data_dir, "mention_writes")
    start_foreach_batch(
        writes, boards.upsert, f"{work_dir}/checkpoint", DRAIN
    ).awaitTermination()
    return boards


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending writes into the store, keeping each period's leaderboard up to date."""
    return _stream_writes_to_boards(spark, data_dir, LiveLeaderboard).read()


def stream_dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending writes into the store, keeping each period's chart payload up to date."""
    return _stream_writes_to_boards(spark, data_dir, LiveDashboard).payloads.read()


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application end to end, from the listing and raw feed to a leaderboard per stored period."""
    application = Application(spark, allocate_shared_path(spark, "application"), DRAIN)
    raw_feed = stream_table(spark, data_dir, "raw_feed")
    application.run(
        raw_feed, _load_current_symbols(spark, data_dir), Enricher.load(spark, data_dir)
    )
    return application.leaderboard.read()


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mentions and sentiment per ticker over one-hour windows that slide every 15 minutes."""
    return _run_stream_to_view(
        stream_table(spark, data_dir, "mentions"), SlidingWindows
    )


def stream_ticker_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's mentions into session windows with a 30-minute inactivity gap."""
    return _run_stream_to_view(stream_table(spark, data_dir, "mentions"), Bursts)


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a mention changes the sentiment class of its ticker's running mean for the period."""
    return _run_stream_to_view(
        stream_table(spark, data_dir, "mentions"), SentimentAlerts
    )


def stream_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, deduplicating redelivered posts and excluding deleted posts."""
    return _run_stream_to_view(stream_table(spark, data_dir, "raw_feed"), FeedArchive)


def stream_repost_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reposts to their originals and report the delay and any tickers missing from the repost."""
    return _run_stream_to_view(stream_table(spark, data_dir, "raw_feed"), RepostMatches)
