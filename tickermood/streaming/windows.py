"""Aggregate mentions per ticker into event-time sliding windows and session windows (bursts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when, window

from tickermood.functions.scores import (
    TOTALS_SCHEMA,
    mean_score,
    aggregate_totals,
    merge_totals,
)
from tickermood.functions.times import (
    get_mention_timestamp,
    to_time_bucket,
    to_utc_date,
)
from tickermood.sources.tables import Table
from tickermood.streaming.totals import COMPACT_AFTER, totals_table


def _with_event_time(mentions: DataFrame) -> DataFrame:
    return mentions.withColumn("time", get_mention_timestamp()).dropna(
        subset=["ticker", "time"]
    )


class SlidingWindows:
    """A table of per-ticker aggregates over windows of ``length`` that start every ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        self.length, self.slide = length, slide
        key_schema = (
            "window_start timestamp, window_end timestamp, ticker string, date date"
        )
        self.table = totals_table(spark, path, key_schema, partition_by=["date"])
        self.tables = (self.table,)

    def apply(self, mentions: DataFrame, label: str | None = None) -> None:
        """Aggregate a batch of mentions by window and append the totals. Late data is never dropped."""
        grouped = _with_event_time(mentions).groupBy(
            window("time", self.length, self.slide), "ticker"
        )
        start = col("window.start")
        end = col("window.end")
        window_columns = {
            "window_start": start,
            "window_end": end,
            "date": to_utc_date(start),
        }
        self.table.append(
            grouped.agg(*aggregate_totals()).withColumns(window_columns), label
        )

    def read(self) -> DataFrame:
        """Return the mention count and mean score for each ticker's non-empty windows."""
        return self.table.read().select(
            "window_start", "window_end", "ticker", "mention_count", mean_score()
        )


class Bursts:
    """A table of per-ticker bursts: sessions that end after more than ``gap_seconds`` of inactivity.

    Mentions in the same ``gap_seconds`` time bucket always belong to the same session, so each batch is
    pre-aggregated by bucket, leaving only a few dozen rows per day to sort even for the busiest ticker. Sessions
    are stored per date and can be merged in any order, so a batch never reads existing state, even for late data.
    Sessions that span midnight are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 30 * 60):
        self.gap_seconds = gap_seconds
        self.table = Table(
            spark,
            path,
            f"ticker string, first_time timestamp, last_time timestamp, {TOTALS_SCHEMA}, date date",
            partition_by=["date"],
            merge=lambda partial_sessions: self._joined(
                partial_sessions, "ticker", "date"
            ),
            compact_after=COMPACT_AFTER,
        )
        self.tables = (self.table,)

    def apply(self, mentions: DataFrame, label: str | None = None) -> None:
        """Sessionize a batch of mentions and append the resulting partial sessions."""
        event_time = col("time")
        time_buckets = _with_event_time(mentions).groupBy(
            "ticker",
            to_utc_date(event_time).alias("date"),
            to_time_bucket(event_time, self.gap_seconds),
        )
        partial_sessions = time_buckets.agg(
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            *aggregate_totals(),
        )
        self.table.append(self.table.merge(partial_sessions), label)

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        sessions = self._joined(self.table.read(), "ticker")
        return sessions.select(
            "ticker", "first_time", "last_time", "mention_count", mean_score()
        )

    def _joined(self, partial_sessions: DataFrame, *group_columns: str) -> DataFrame:
        """Merge partial sessions within each group that are at most ``gap_seconds`` apart."""
        window_spec = Window.partitionBy(*group_columns).orderBy("first_time")
        previous_max_end = F.max("last_time").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = make_dt_interval(secs=lit(self.gap_seconds))
        is_session_start = previous_max_end.isNull() | (
            col("first_time") > previous_max_end + gap
        )
        with_session_starts = partial_sessions.withColumn(
            "opened", when(is_session_start, col("first_time"))
        )
        sessions = with_session_starts.withColumn(
            "first_time", F.max("opened").over(window_spec)
        ).groupBy(*group_columns, "first_time")
        return sessions.agg(F.max("last_time").alias("last_time"), *merge_totals())
