"""Data retention: expire old posts from the store while preserving their counts and sentiment as daily totals."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from tickermood.functions.scores import (
    TOTALS_SCHEMA,
    mean_score,
    aggregate_totals,
    merge_totals,
)
from tickermood.operators.keys import PERIOD_COLUMNS
from tickermood.sources.store import MentionStore
from tickermood.sources.tables import Table
from tickermood.streaming.totals import totals_table

_KEY = "year int, month int, day int, event_date date, ticker string"


class RetentionManager:
    """Expires rows from a store and rolls them up into daily totals in ``<path>/daily``.

    Each run stages its totals in ``<path>/pending`` and commits them only once the store has a write with that
    run's label. If a run fails at any point, the next one recovers without losing or double-counting rows.
    """

    def __init__(self, store: MentionStore, path: str):
        spark, self.store = store.table.spark, store
        self.totals = totals_table(spark, f"{path}/daily", _KEY, PERIOD_COLUMNS[:2])
        self._pending = Table(
            spark, f"{path}/pending", f"{_KEY}, {TOTALS_SCHEMA}", compact_after=1
        )

    def expire(self, cutoff: date) -> list[str]:
        """Remove rows dated before ``cutoff`` by rewriting their partitions. Null dates fall back to year and month.

        Returns the superseded folders created by earlier jobs, which must be deleted manually.
        """
        self._add_pending()
        is_earlier_month = struct("year", "month") < struct(
            lit(cutoff.year), lit(cutoff.month)
        )
        is_expired = coalesce(col("event_date") < cutoff, is_earlier_month)
        mentions, label = self.store.read(), uuid4().hex
        self._pending.replace(
            mentions.where(is_expired)
            .groupBy(*PERIOD_COLUMNS, "event_date", "ticker")
            .agg(*aggregate_totals()),
            label,
        )
        expired_totals = self._pending.read()
        self.store.table.renew(
            self.store.table.read_partitions_of(expired_totals).where(~is_expired),
            label,
            also=expired_totals,
        )
        self._add_pending()
        return self.store.table.tidy(grace_seconds=0)

    def report(self) -> DataFrame:
        """Return retained and expired row counts and their combined mean score, per period and ticker."""
        retained = self.store.read().groupBy(*PERIOD_COLUMNS, "ticker")
        retained = retained.agg(
            *aggregate_totals(),
            count("*").alias("kept"),
            F.min("event_date").alias("kept_since"),
        )
        combined = retained.unionByName(
            self.totals.read(), allowMissingColumns=True
        ).dropna(subset="ticker")
        period_totals = combined.groupBy(*PERIOD_COLUMNS, "ticker").agg(
            *merge_totals(),
            zeroifnull(F.sum("kept")).alias("kept_count"),
            F.min("kept_since").alias("since"),
        )
        expired_count = (col("mention_count") - col("kept_count")).alias(
            "expired_count"
        )
        first_kept_date = col("since").alias("first_kept_date")
        return period_totals.select(
            *PERIOD_COLUMNS,
            "ticker",
            "kept_count",
            expired_count,
            first_kept_date,
            mean_score(),
        )

    def _add_pending(self) -> None:
        self.store.table.recover()
        pending_write = self._pending.latest()
        if pending_write and any(
            write.label == pending_write.label for write in self.store.table.writes()
        ):
            self.totals.append(self._pending.read(), pending_write.label)
