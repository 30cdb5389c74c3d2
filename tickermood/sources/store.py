"""The keyed store of mentions that the dashboard reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tickermood.functions.times import in_period, get_period_dates
from tickermood.operators import keys
from tickermood.operators.joins import HashedKey
from tickermood.sources.datasets import MENTION_SCHEMA
from tickermood.sources.tables import WRITE_COLUMN, Table

# The full rejected record, plus the names of its null key columns.
REJECT_SCHEMA = f"{MENTION_SCHEMA}, missing_fields array<string>"


class MentionSink(Protocol):
    """A sink that upserts a stream of mentions, keeping one row per ``key``."""

    key: Sequence[str]

    def upsert(self, updates: DataFrame, label: str | None = None) -> None:
        """Upsert ``updates``. This is idempotent, whether or not a retry uses the same ``label``."""


def _rejects_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected records, which deduplicates repeated writes."""
    return Table(
        spark,
        path,
        REJECT_SCHEMA,
        merge=lambda df: df.drop(WRITE_COLUMN).distinct(),
        compact_after=60,
    )


class MentionStore:
    """Stores one row per ``key`` in ``<path>/mentions``, newest first. Rejected records go to ``<path>/rejects``.

    Duplicate keys are resolved by highest ``seq``, then greatest ticker, then latest write. The table is
    merge-on-read: upserts only append files, and changed partitions are deduplicated on read or compaction, so a
    five-second micro-batch never rewrites a multi-terabyte partition. ``partition_by`` must be a subset of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = keys.STORE_KEY,
        partition_by: Sequence[str] = keys.PERIOD_COLUMNS,
    ):
        if not set(partition_by) <= set(key):
            raise ValueError(
                f"the partition columns {list(partition_by)} must be part of the key"
            )
        self.key = key
        self.rejects = _rejects_table(spark, f"{path}/rejects")
        self.table = Table(
            spark,
            f"{path}/mentions",
            MENTION_SCHEMA,
            partition_by=partition_by,
            order_by=keys.newest_first(),
            merge=lambda df: keys.get_latest_per_key(
                df, key, then_by=[desc(WRITE_COLUMN)]
            ),
            key=HashedKey(key, prune_by=partition_by),
        )
        self.tables = (self.table, self.rejects)

    @classmethod
    def by_date(cls, spark: SparkSession, path: str) -> MentionStore:
        """Create a store partitioned by ``event_date``, keyed so that different tickers or weeks never collide."""
        return cls(spark, path, key=keys.LOSSLESS_KEY, partition_by=["event_date"])

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.read()

    def read_period(self, as_of: date) -> DataFrame:
        """Return the rows that the dashboard shows on ``as_of``. Partitions for other periods are pruned."""
        mentions = self.read().where(in_period(as_of))
        is_date_partitioned = "event_date" in self.table.partition_by
        return (
            mentions.where(col("event_date").isin(get_period_dates(as_of)))
            if is_date_partitioned
            else mentions
        )

    def replace(self, mentions: DataFrame) -> None:
        """Overwrite the store with ``mentions``, which must have unique keys."""
        self.table.replace(mentions)

    def upsert(self, updates: DataFrame, label: str | None = None) -> None:
        """Upsert ``updates``. The input is evaluated twice, so materialize it first if it is expensive to compute."""
        self.rejects.append(
            keys.filter_rejected_writes(updates, self.key).distinct(), label
        )
        self.table.append(
            keys.get_latest_per_key(
                keys.filter_valid_writes(updates, self.key), self.key
            ),
            label,
        )

    def compact(self) -> None:
        """Compact pending upserts, merging them into the base partition once they are a significant fraction of it."""
        self.table.compact()


class ConnectorStore:
    """A sink that writes through a Spark connector to an external database that upserts by primary key.

    Each batch is deduplicated with the same rule as :class:`MentionStore`. The database resolves conflicts
    across batches.
    """

    key = keys.STORE_KEY

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        options: Mapping[str, str],
        rejects_path: str,
    ):
        self.source, self.options = source, options
        self.rejects = _rejects_table(spark, rejects_path)

    def upsert(self, updates: DataFrame, label: str | None = None) -> None:
        self.rejects.append(keys.filter_rejected_writes(updates).distinct(), label)
        deduplicated = keys.get_latest_per_key(keys.filter_valid_writes(updates)).drop(
            "seq", "event_date"
        )
        deduplicated.write.format(self.source).options(**self.options).mode(
            "append"
        ).save()
