"""The end-to-end pipeline: feed to topic, topic to store, store to leaderboards and chart payloads."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickermood.operators.enrich import Enricher
from tickermood.sources import files
from tickermood.sources.store import MentionStore
from tickermood.sources.topic import FolderTopic, Topic
from tickermood.streaming.enrichment import start_enrichment
from tickermood.streaming.ingest import start_ingest
from tickermood.streaming.leaderboard import LiveLeaderboard
from tickermood.streaming.payloads import LiveDashboard
from tickermood.streaming.runner import LIVE, Schedule

_POLL_SECONDS = 0.5


def supervise(
    queries: Sequence[StreamingQuery],
    store: MentionStore,
    schedule: Schedule,
    leaderboard: LiveLeaderboard | None = None,
) -> None:
    """Wait for any of the queries to terminate, then stop the others.

    The last query must be the one that writes to the store. The leaderboard is refreshed after it commits a batch,
    and a background thread compacts the store every ``schedule.compact_after`` batches. Neither blocks the queries.
    """
    with ThreadPoolExecutor(1) as pool:
        compaction, refreshed_batch_id, compacted_batch_id = (
            pool.submit(store.compact),
            None,
            -1,
        )
        try:
            terminated = False
            while not terminated:
                terminated = any(
                    query.awaitTermination(_POLL_SECONDS) for query in queries
                )
                progress = queries[-1].lastProgress
                # An idle query reports the id of the next batch, not the last committed one.
                committed_batch_id = (
                    progress.batchId - ("addBatch" not in progress.durationMs)
                    if progress
                    else -1
                )
                if leaderboard and (
                    terminated or committed_batch_id != refreshed_batch_id
                ):
                    leaderboard.refresh()
                refreshed_batch_id = committed_batch_id
                if (
                    committed_batch_id - compacted_batch_id >= schedule.compact_after
                    and compaction.done()
                ):
                    compaction.result()
                    compaction, compacted_batch_id = (
                        pool.submit(store.compact),
                        committed_batch_id,
                    )
        finally:
            for query in queries:
                query.stop()
    compaction.result()


class Application:
    """The streaming pipeline, with ``topic``, ``store``, ``leaderboard`` and ``checkpoints`` folders under ``path``.

    Each stage reads only the output of the previous stage, so stages can be stopped and resumed independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schedule: Schedule = LIVE,
        topic: Topic | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schedule = schedule
        self.topic = topic or FolderTopic(files.ensure_folder(spark, f"{path}/topic"))
        self.store = MentionStore(spark, f"{path}/store")
        self.leaderboard = LiveDashboard(self.store, f"{path}/leaderboard")

    def start_ingest(
        self, lines: DataFrame, symbols: Collection[str]
    ) -> StreamingQuery:
        """Start publishing the feed lines that tag any of ``symbols``."""
        return start_ingest(
            lines, symbols, self.topic, f"{self.path}/checkpoints/ingest", self.schedule
        )

    def start_enrichment(self, enricher: Enricher) -> StreamingQuery:
        """Start scoring the topic's messages and writing the results to the store."""
        records = self.topic.subscribe(self.spark)
        checkpoint = f"{self.path}/checkpoints/enrichment"
        return start_enrichment(
            records, enricher, self.store, checkpoint, self.schedule
        )

    def run(
        self, lines: DataFrame, symbols: Collection[str], enricher: Enricher
    ) -> None:
        """Run the stages sequentially in drain mode; otherwise run them concurrently until one terminates."""
        ingest_query = self.start_ingest(lines, symbols)
        try:
            if self.schedule.drain:
                ingest_query.awaitTermination()
            active_queries = [] if self.schedule.drain else [ingest_query]
            supervise(
                [*active_queries, self.start_enrichment(enricher)],
                self.store,
                self.schedule,
                self.leaderboard,
            )
        finally:
            ingest_query.stop()
