"""Final pipeline stage: keep each period's chart payload in sync with its leaderboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickermood.functions.times import in_period
from tickermood.operators.keys import PERIOD_COLUMNS
from tickermood.operators.leaderboard import (
    build_boards_from_totals,
    build_chart_payload,
)
from tickermood.sources.dashboard import PAYLOAD_SCHEMA
from tickermood.sources.store import MentionStore
from tickermood.sources.tables import Table
from tickermood.streaming.leaderboard import LiveLeaderboard
from tickermood.streaming.totals import COMPACT_AFTER


def payload_table(spark: SparkSession, path: str) -> Table:
    """Return the payload table of the :class:`LiveDashboard` at ``path``, which holds one JSON object per period."""
    schema = f"year int, month int, day int, {PAYLOAD_SCHEMA}"
    return Table(
        spark,
        f"{path}/payloads",
        schema,
        PERIOD_COLUMNS,
        compact_after=COMPACT_AFTER,
        file_format="json",
    )


def read_latest_payload(spark: SparkSession, path: str, as_of: date) -> dict[str, list]:
    """Return the latest payload for the period containing ``as_of``, or a payload of empty lists if there is none."""
    payloads = (
        payload_table(spark, path).read().where(in_period(as_of)).drop(*PERIOD_COLUMNS)
    )
    row = payloads.first()
    return row.asDict() if row else {name: [] for name in payloads.columns}


class LiveDashboard(LiveLeaderboard):
    """A live leaderboard that also publishes each period's chart payload to ``<path>/payloads``.

    Payloads are labelled with the last totals commit they include, so stale payloads are refreshed after a restart.
    """

    def __init__(self, store: MentionStore, path: str):
        super().__init__(store, path)
        self.payloads = payload_table(store.table.spark, path)
        self.tables += (self.payloads,)

    def refresh(self) -> None:
        """Refresh the leaderboards from the store and publish payloads for the periods that changed."""
        super().refresh()
        totals_commit = self.totals.latest()
        payload_commit = self.payloads.latest()
        if totals_commit is None or (
            payload_commit and payload_commit.label == str(totals_commit.number)
        ):
            return
        totals, full_refresh = self.totals.read_changed(
            int(payload_commit.label) if payload_commit else -1, totals_commit.number
        )
        boards = build_boards_from_totals(
            totals.where(col("mention_count") > 0), self.size
        )
        # Add a null-rank placeholder row per period so that empty leaderboards still get a payload.
        chart_rows = boards.unionByName(
            totals.select(*PERIOD_COLUMNS).distinct(), allowMissingColumns=True
        )
        publish = self.payloads.replace if full_refresh else self.payloads.renew
        publish(
            build_chart_payload(chart_rows, PERIOD_COLUMNS), str(totals_commit.number)
        )
