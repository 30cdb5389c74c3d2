"""Match reposts to their originals to measure repost delay and recover tickers lost to truncation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
)

from tickermood.functions.tags import tickers
from tickermood.functions.times import HOUR_SECONDS, to_utc_date
from tickermood.operators.joins import lookup_join
from tickermood.sources import feed
from tickermood.sources.datasets import repartition_if_small
from tickermood.sources.tables import Table
from tickermood.streaming.totals import COMPACT_AFTER
from tickermood.workspace import staged

_MATCH_SCHEMA = (
    "repost_id bigint, original_id bigint, delay_ms bigint, lost_tickers array<string>"
)
_POST_SCHEMA = "post_id bigint, received_ms bigint, original_id bigint, tickers array<string>, date date"


class RepostMatches:
    """Appends matches to ``<path>/matches`` and tracks every post, without its text, in two state tables.

    ``<path>/posts`` is partitioned by arrival date, and ``<path>/seen`` by id range.

    A stream-stream join would need a watermark, which drops late lines and evicts deduplication state. It would
    also suffer from skew, as all reposts of a viral post go to one task. Instead, each batch looks up only
    the relevant id and time ranges. Batches must arrive in ``seq`` order.
    """

    def __init__(self, spark: SparkSession, path: str, max_hours_apart: int = 24):
        self.max_delay_ms = max_hours_apart * HOUR_SECONDS * 1000
        create_table = partial(Table, spark, compact_after=COMPACT_AFTER)
        self.matches = create_table(f"{path}/matches", _MATCH_SCHEMA)
        self.posts = create_table(f"{path}/posts", _POST_SCHEMA, ["date"], ["post_id"])
        self.seen = create_table(
            f"{path}/seen", "post_id bigint, id_block int", ["id_block"], ["post_id"]
        )
        self.tables = (self.matches, self.posts, self.seen)

    def apply(self, lines: DataFrame, label: str | None = None) -> None:
        """Append the matches completed by one batch of feed lines. The repost and original may arrive in any order."""
        deliveries = feed.deliveries(repartition_if_small(lines), "original_id").select(
            *("seq", "post_id", "original_id"),
            unix_millis("received_at").alias("received_ms"),
            to_utc_date(col("received_at")).alias("date"),
            tickers(col("text")).alias("tickers"),
        )
        # Write the seen ids last so that replaying an interrupted batch still treats its posts as new.
        with staged(feed.deduplicate_posts(deliveries).drop("seq")) as posts:
            seen_ids, candidate_posts = self._seen_around(posts)
            with staged(
                posts.join(
                    seen_ids.join(posts, "post_id", "left_semi"), "post_id", "left_anti"
                )
            ) as new_posts:
                matches = self._match(
                    new_posts, candidate_posts.unionByName(new_posts)
                ).unionByName(self._match(candidate_posts, new_posts))
                self.matches.append(matches, label)
                self.posts.append(new_posts, label)
                self.seen.append(
                    new_posts.withColumn("id_block", feed.id_block()), label
                )

    def read(self) -> DataFrame:
        """Return each matched repost with its delay and the tickers that appear only in the original."""
        return self.matches.read()

    def _seen_around(self, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return previously seen ids in the batch's id ranges, and stored posts close enough in time to match."""
        date_bounds = [
            to_utc_date(timestamp_millis(col("received_ms") + sign * self.max_delay_ms))
            for sign in (-1, 1)
        ]
        exploded_posts = posts.withColumn("date", explode(sequence(*date_bounds)))
        filter_values = exploded_posts.agg(
            F.min("post_id"), collect_set(feed.id_block()), collect_set("date")
        )
        min_post_id, id_blocks, dates = filter_values.first()
        id_filter = col("id_block").isin(id_blocks) & (
            col("post_id") >= lit(min_post_id)
        )
        return self.seen.read().where(id_filter), self.posts.read().where(
            col("date").isin(dates)
        )

    def _match(self, reposts: DataFrame, originals: DataFrame) -> DataFrame:
        original = struct("received_ms", "tickers").alias("original")
        originals_by_id = originals.select(
            col("post_id").alias("original_id"), original
        )
        matched = lookup_join(
            reposts.where(col("original_id") != col("post_id")),
            originals_by_id,
            ["original_id"],
        )
        delay_ms = col("received_ms") - col("original.received_ms")
        return matched.where(F.abs(delay_ms) <= self.max_delay_ms).select(
            col("post_id").alias("repost_id"),
            "original_id",
            delay_ms.alias("delay_ms"),
            array_except("original.tickers", "tickers").alias("lost_tickers"),
        )
