"""Second pipeline stage: enrich topic records and write them to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickermood.maintenance import upsert_posts
from tickermood.operators.enrich import Enricher
from tickermood.sources.datasets import repartition_if_small
from tickermood.sources.store import MentionSink
from tickermood.sources.topic import decode_records
from tickermood.streaming import runner


def start_enrichment(
    records: DataFrame,
    enricher: Enricher,
    sink: MentionSink,
    checkpoint: str,
    schedule: runner.Schedule = runner.LIVE,
) -> StreamingQuery:
    """Start a query that converts topic records to scored mentions and upserts each micro-batch into ``sink``.

    No watermark is used: late posts are assigned to a period by event time, and records that are read twice
    are deduplicated by the store's key.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        upsert_posts(
            decode_records(repartition_if_small(batch_df)), enricher, sink, label
        )

    return runner.start_foreach_batch(records, upsert_batch, checkpoint, schedule)
