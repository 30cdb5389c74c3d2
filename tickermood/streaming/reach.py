"""Approximate distinct author counts per ticker, computed from daily sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tickermood.functions.times import to_utc_date
from tickermood.operators.audience import authors_by_ticker
from tickermood.sources.tables import Table
from tickermood.streaming.totals import COMPACT_AFTER

# Base-2 logarithm of the sketch size (lgConfigK). This value gives a standard error of 0.8%.
REACH_PRECISION = 14


class ReachSummaries:
    """HyperLogLog sketches of authors per ticker and UTC date, which can be merged over any date range.

    Duplicate authors do not affect a sketch, so lines may be added in any order and more than once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "ticker string, sketch binary, date date",
            partition_by=["date"],
            merge=lambda df: df.groupBy("date", "ticker").agg(
                hll_union_agg("sketch").alias("sketch")
            ),
            compact_after=COMPACT_AFTER,
        )
        self.tables = (self.table,)

    def apply(self, lines: DataFrame, label: str | None = None) -> None:
        """Add the authors from one batch of feed lines to the sketches."""
        daily_authors = authors_by_ticker(lines).groupBy(
            "ticker", to_utc_date(col("received_at")).alias("date")
        )
        self.table.append(
            daily_authors.agg(
                hll_sketch_agg("author_id", REACH_PRECISION).alias("sketch")
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return the estimated number of distinct ``authors`` per ticker and date."""
        return self.table.read().select(
            "ticker", "date", hll_sketch_estimate("sketch").alias("authors")
        )

    def between(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Return the estimated number of distinct ``authors`` per ticker over an inclusive date range."""
        daily_sketches = self.table.read().where(
            col("date").between(start_date.isoformat(), end_date.isoformat())
        )
        return daily_sketches.groupBy("ticker").agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("authors")
        )
