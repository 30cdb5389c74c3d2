"""Alerts raised when a ticker's running sentiment within a period changes class."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickermood.functions.scores import (
    classify_mean_score,
    mean_score,
    aggregate_totals,
    to_score_units,
)
from tickermood.operators.joins import get_shuffle_parallelism
from tickermood.operators.keys import PERIOD_COLUMNS
from tickermood.operators.leaderboard import aggregate_ticker_totals
from tickermood.sources.tables import Table
from tickermood.streaming.totals import COMPACT_AFTER, period_totals_table
from tickermood.workspace import cached

_GROUP_KEYS = (*PERIOD_COLUMNS, "ticker")
_SCHEMA = (
    "seq bigint, year int, month int, day int, ticker string, old_class string, new_class string, "
    "scored_count bigint, mean_score double"
)


def _assign_seq_slices(df: DataFrame) -> DataFrame:
    """Add a zero-based ``slice`` column that buckets rows into consecutive ``seq`` ranges with similar row counts."""
    num_slices = get_shuffle_parallelism(df.sparkSession)
    quantiles = df.approxQuantile(
        "seq", [index / num_slices for index in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [float("-inf"), *sorted({*quantiles} or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol="seq", outputCol="slice").transform(df)


def class_changes(scored_mentions: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Return the scored mentions that change their group's sentiment class, starting from ``previous_totals``.

    The running mean is based on a prefix sum, which is computed per slice in parallel and then offset by the totals
    of the preceding slices. This avoids skew by spreading a single ticker's rows across all tasks.
    """
    sliced = _assign_seq_slices(scored_mentions)
    slice_totals = (
        sliced.groupBy(*_GROUP_KEYS, "slice")
        .agg(*aggregate_totals())
        .unionByName(previous_totals.withColumn("slice", lit(-1.0)))
    )
    preceding_window = (
        Window.partitionBy(*_GROUP_KEYS)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = slice_totals.select(
        *_GROUP_KEYS,
        "slice",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in ("scored_count", "score_sum")
        ),
    )
    running_window = (
        Window.partitionBy(*_GROUP_KEYS, "slice")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count = col("scored_count")
    total = col("score_sum")
    running_totals = sliced.join(slice_offsets, [*_GROUP_KEYS, "slice"]).withColumns(
        {
            "scored_count": count + F.count("*").over(running_window),
            "score_sum": total + F.sum(to_score_units()).over(running_window),
        }
    )
    class_columns = {
        "old_class": classify_mean_score(total - to_score_units(), count - 1),
        "new_class": classify_mean_score(total, count),
    }
    changes = running_totals.withColumns(class_columns).where(
        col("old_class") != col("new_class")
    )
    return changes.withColumn("mean_score", mean_score())


class SentimentAlerts:
    """Appends alerts to ``<path>/alerts`` and maintains running totals in ``<path>/totals``.

    Batches must arrive in ``seq`` order; the rows within a batch may be in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.alerts = Table(
            spark, f"{path}/alerts", _SCHEMA, compact_after=COMPACT_AFTER
        )
        self.totals = period_totals_table(spark, f"{path}/totals")
        self.tables = (self.alerts, self.totals)

    def apply(self, mentions: DataFrame, label: str | None = None) -> None:
        """Append the alerts for one batch of mentions and update the running totals."""
        # Write the totals last so that replaying an interrupted batch starts from the same running means.
        with cached(
            mentions.select("seq", *_GROUP_KEYS, "sentiment_score").dropna()
        ) as scored_mentions:
            self.alerts.append(
                class_changes(
                    scored_mentions, self.totals.read_partitions_of(scored_mentions)
                ),
                label,
            )
            self.totals.append(
                aggregate_ticker_totals(scored_mentions, PERIOD_COLUMNS), label
            )

    def read(self) -> DataFrame:
        """Return all alerts, each with the ``seq`` of the mention that triggered it."""
        return self.alerts.read()
