"""An archive of the raw feed that deduplicates redelivered posts and excludes deleted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from tickermood.sources import feed
from tickermood.sources.datasets import repartition_if_small
from tickermood.sources.tables import Table

_SCHEMA = "post_id bigint, first struct<seq bigint, created_at string, text string>, deliveries bigint, deleted boolean"
# Ten minutes at a five-second trigger interval, which is how long deleted text may remain in storage.
COMPACT_AFTER = 120


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries by post id. A deletion leaves a permanent, empty tombstone that also suppresses redeliveries."""
    is_deleted = F.max("deleted")
    return entries.groupBy("post_id", feed.id_block().alias("id_block")).agg(
        when(~is_deleted, F.min("first")).alias("first"),
        F.sum("deliveries").alias("deliveries"),
        is_deleted.alias("deleted"),
    )


class FeedArchive:
    """A table with one entry per post id, partitioned by id range.

    Merging is order-independent, so a batch can be appended without looking up existing entries. Compaction fully
    rewrites the changed partitions with no grace period, which purges deleted text from the files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            f"{_SCHEMA}, id_block int",
            partition_by=["id_block"],
            order_by=["post_id"],
            merge=_merge_entries,
            compact_after=COMPACT_AFTER,
            rewrite_share=0,
            grace_seconds=0,
        )
        self.tables = (self.table,)

    def apply(self, lines: DataFrame, label: str | None = None) -> None:
        """Record the deliveries and deletions in one batch of feed lines."""
        delivered_id = when(col("text").isNotNull(), col("post_id"))
        stacked_ids = stack(lit(2), delivered_id, lit(False), "deleted_id", lit(True))
        events = feed.parse_events(
            repartition_if_small(lines), "post_id", "created_at", "text", "deleted_id"
        )
        unpivoted_events = events.select(
            stacked_ids.alias("post_id", "deleted"), "seq", "created_at", "text"
        )
        is_delivery = ~col("deleted")
        entries = unpivoted_events.dropna(subset="post_id").withColumns(
            {
                "first": when(is_delivery, struct("seq", "created_at", "text")),
                "deliveries": is_delivery.cast("int"),
            }
        )
        self.table.append(_merge_entries(entries), label)

    def read(self) -> DataFrame:
        """Return the first delivery of each non-deleted post, along with its delivery count."""
        return (
            self.table.read()
            .where(~col("deleted"))
            .select("post_id", "first.*", "deliveries")
        )
