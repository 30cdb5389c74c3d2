"""First pipeline stage: publish tracked posts from the raw feed to the topic."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickermood.operators.watchlist import filter_tracked_posts
from tickermood.sources import feed
from tickermood.sources.topic import Topic, encode_posts
from tickermood.streaming import runner


def build_tracked_records(lines: DataFrame, symbols: Collection[str]) -> DataFrame:
    """Build a topic record with only the timestamp and text of each feed line that tags any of ``symbols``."""
    return encode_posts(
        filter_tracked_posts(feed.parse_events(lines, "created_at", "text"), symbols)
    )


def start_ingest(
    lines: DataFrame,
    symbols: Collection[str],
    topic: Topic,
    checkpoint: str,
    schedule: runner.Schedule = runner.LIVE,
) -> StreamingQuery:
    """Start publishing tracked posts from a stream of feed lines, skipping notices and malformed lines."""
    return runner.start(
        topic.publisher(build_tracked_records(lines, symbols)), checkpoint, schedule
    )
