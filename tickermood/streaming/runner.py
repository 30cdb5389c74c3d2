"""Helpers for starting streaming queries and passing their micro-batches to table writers."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickermood.sources.tables import Table


@dataclass(frozen=True)
class Schedule:
    """Trigger and compaction settings for a streaming query.

    By default, a micro-batch runs every ``interval`` until the query is stopped. With ``drain``, the query processes
    all available data and then stops. The target store, if any, is compacted every ``compact_after`` batches.
    """

    interval: str = "5 seconds"
    drain: bool = False
    compact_after: int = 60


LIVE = Schedule()
DRAIN = Schedule(drain=True)


class StreamView(Protocol):
    """A materialized view that is stored in ``tables`` under a path and updated incrementally with each batch."""

    tables: tuple[Table, ...]

    def __init__(self, spark: SparkSession, path: str):
        """Open the view, which is empty until a batch has been applied."""

    def apply(self, batch_df: DataFrame, label: str | None = None, /) -> None:
        """Apply one batch. Reapplying it with the same ``label`` is a no-op."""

    def read(self) -> DataFrame:
        """Return the result over all batches applied so far."""


def start(
    writer: DataStreamWriter, checkpoint: str, schedule: Schedule = LIVE
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``, a folder that must be accessible to all executors."""
    trigger = (
        {"availableNow": True}
        if schedule.drain
        else {"processingTime": schedule.interval}
    )
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    schedule: Schedule = LIVE,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, label)`` for each micro-batch of ``stream_df``.

    A batch replayed after a restart has the same label, which lets each table commit it exactly once.
    Batch ids reset with a new checkpoint, so the label also includes the checkpoint's query id.
    """
    query_id: Future[str] = Future()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"{query_id.result()}-{batch_id}")

    query = start(stream_df.writeStream.foreachBatch(on_batch), checkpoint, schedule)
    query_id.set_result(query.id)
    return query
