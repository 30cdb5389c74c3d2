"""Third pipeline stage: incrementally update the leaderboards from the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from tickermood.functions.scores import TOTALS_COLUMNS, aggregate_totals, merge_totals
from tickermood.operators import keys
from tickermood.operators.leaderboard import BOARD_SIZE, build_boards_from_totals
from tickermood.sources.store import MentionStore
from tickermood.sources.tables import WRITE_COLUMN, Table
from tickermood.streaming.totals import COMPACT_AFTER, period_totals_table
from tickermood.workspace import staged

_LEADERBOARD_SCHEMA = (
    "year int, month int, day int, rank int, ticker string, mention_count bigint, mean_score double, "
    "sentiment_class string"
)


def _get_latest_leaderboards(rows: DataFrame) -> DataFrame:
    latest_write = F.max(WRITE_COLUMN).over(Window.partitionBy(*keys.PERIOD_COLUMNS))
    return rows.withColumn("newest", latest_write).where(
        col(WRITE_COLUMN) == col("newest")
    )


def _aggregate_period_totals(
    mentions: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Aggregate totals by period and ticker. Null-ticker rows have zero weight but keep their period in the result."""
    effective_weight = when(col("ticker").isNull(), 0).otherwise(weight)
    return mentions.groupBy(*keys.PERIOD_COLUMNS, "ticker").agg(
        *aggregate_totals(weight=effective_weight)
    )


class LiveLeaderboard:
    """Publishes a leaderboard for each period in the store to ``<path>/boards``.

    Leaderboards are built from running totals in ``<path>/totals``. New rows are added to the totals and the rows
    they replace are subtracted, which avoids recomputing a period after every batch. The totals are labelled
    with the number of the last store commit they include and are written last, so an interrupted refresh is
    simply repeated.
    """

    def __init__(self, store: MentionStore, path: str, size: int = BOARD_SIZE):
        spark = store.table.spark
        self.store, self.size = store, size
        self.totals = period_totals_table(spark, f"{path}/totals")
        self.boards = Table(
            spark,
            f"{path}/boards",
            _LEADERBOARD_SCHEMA,
            merge=_get_latest_leaderboards,
            compact_after=COMPACT_AFTER,
        )
        self.tables = (self.totals, self.boards)

    def read(self) -> DataFrame:
        """Return the latest leaderboard for each period, excluding tickers whose rows have all been replaced."""
        return self.boards.read().where(col("mention_count") > 0)

    def upsert(self, updates: DataFrame, label: str | None = None) -> None:
        """Upsert one batch into the store and publish the affected leaderboards."""
        self.store.upsert(updates, label)
        self.refresh()

    def refresh(self) -> None:
        """Apply all store commits made since the last refresh, including those from other jobs."""
        for table in self.tables:
            table.recover()
        store_commit = self.store.table.latest()
        totals_commit = self.totals.latest()
        if store_commit is None or (
            totals_commit and totals_commit.label == str(store_commit.number)
        ):
            return
        last_processed = int(totals_commit.label) if totals_commit else -1
        label = str(store_commit.number)
        if appends := totals_commit and self.store.table.read_appends(
            last_processed, store_commit.number
        ):
            self._update(self._changes(*appends), label)
            return
        mentions, full_refresh = self.store.table.read_changed(
            last_processed, store_commit.number
        )
        if (
            full_refresh
            or not totals_commit
            or tuple(self.store.table.partition_by) != keys.PERIOD_COLUMNS
        ):
            with staged(
                _aggregate_period_totals(
                    self.store.table.read_changed(-1, store_commit.number)[0]
                )
            ) as totals:
                self.boards.replace(build_boards_from_totals(totals, self.size))
                self.totals.replace(totals, label)
        else:
            # Recompute only the periods that were rewritten.
            with staged(_aggregate_period_totals(mentions)) as totals:
                retractions = self.totals.read_partitions_of(totals).withColumns(
                    {name: -col(name) for name in TOTALS_COLUMNS}
                )
                deltas = (
                    totals.unionByName(retractions)
                    .groupBy(*keys.PERIOD_COLUMNS, "ticker")
                    .agg(*merge_totals())
                )
                self._update(deltas, label)

    def _update(self, deltas: DataFrame, label: str) -> None:
        with staged(deltas) as deltas:
            totals_with_deltas = self.totals.read_partitions_of(deltas).unionByName(
                deltas
            )
            totals = totals_with_deltas.groupBy(*keys.PERIOD_COLUMNS, "ticker").agg(
                *merge_totals()
            )
            self.boards.append(build_boards_from_totals(totals, self.size))
            self.totals.append(deltas, label)

    def _changes(self, appended_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the net change in totals (current minus previous) for the keys in ``appended_df``."""
        if {"hour", "minute"} <= set(self.store.key):
            existing_df = keys.filter_to_time_ranges(existing_df, appended_df)
        combined_df = existing_df.withColumn("stored", lit(True)).unionByName(
            appended_df.withColumn("stored", lit(False))
        )
        # Each key has at most two rows here, one existing and one appended. An unmatched existing row nets to zero.
        dedup_window = Window.partitionBy(*self.store.key).orderBy(
            *keys.dedup_order(), "stored"
        )
        sign = (row_number().over(dedup_window) == 1).cast("int") - col("stored").cast(
            "int"
        )
        return _aggregate_period_totals(
            combined_df.withColumn("sign", sign), col("sign")
        )
