"""Feed and topic health metrics: message volume, ingestion lag and offset gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lead,
    struct,
    unix_seconds,
    when,
)

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.messages import parse_json_object
from tickermood.functions.text import TOKEN_CHARACTER
from tickermood.functions.times import parse_created_at, hour_start
from tickermood.sources.topic import decode_records

LINE_KINDS = ("blank", "broken", "post", "limit", "delete", "other")
LATE_SECONDS = 60
OFFSETS_PER_BLOCK = 1 << 18


def count_hourly_line_kinds(lines: DataFrame) -> DataFrame:
    """Count feed lines per arrival hour for each of the :data:`LINE_KINDS`."""
    json_fields = parse_json_object(
        col("value"), "text string, limit string, delete string"
    )
    kind = (
        when(col("value").isNull() | ~col("value").rlike(TOKEN_CHARACTER), "blank")
        .when(col("members").isNull(), "broken")
        .when(col("members.text").isNotNull(), "post")
        .when(col("members.limit").isNotNull(), "limit")
        .when(col("members.delete").isNotNull(), "delete")
        .otherwise("other")
    )
    parsed = lines.select(
        "received_at", "value", evaluate_once(json_fields).alias("members")
    )
    classified = parsed.select(
        hour_start(col("received_at")).alias("hour_start"), kind.alias("kind")
    )
    counts = (
        count_if(col("kind") == name).alias(f"{name}_count") for name in LINE_KINDS
    )
    return classified.groupBy("hour_start").agg(count("*").alias("line_count"), *counts)


def compute_hourly_lag(records: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from post creation to arrival in the topic, per arrival hour.

    Percentiles are exact. They are computed from a histogram with one-second bins, so even a busy hour has
    only one row per distinct lag.
    """
    lag = unix_seconds("broker_ts") - unix_seconds(parse_created_at(col("created_at")))
    arrival_hour = hour_start(col("broker_ts")).alias("hour_start")
    messages = (
        decode_records(records).select("seq", arrival_hour, lag.alias("lag")).distinct()
    )
    histogram = messages.groupBy("hour_start", "lag").agg(count("*").alias("messages"))

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("messages")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("timed_so_far") * 100 >= col("timed") * percent, col("lag"))
        )

    hour_window = Window.partitionBy("hour_start")
    timed_count = count_messages_if(col("lag").isNotNull())
    return (
        histogram.withColumns(
            {
                "timed_so_far": timed_count.over(hour_window.orderBy("lag")),
                "timed": timed_count.over(hour_window),
            }
        )
        .groupBy("hour_start")
        .agg(
            F.sum("messages").alias("message_count"),
            timed_count.alias("timed_count"),
            count_messages_if(col("lag") < 0).alias("early_count"),
            count_messages_if(col("lag") > LATE_SECONDS).alias("late_count"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def find_offset_gaps(
    records: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find the ranges of missing offsets between the consumed offsets of each topic partition.

    A topic has few partitions, so adjacent offsets are compared within blocks for parallelism. Only the first
    and last offset of each block are then compared across blocks.
    """
    offsets = records.groupBy("partition_id", "msg_offset").agg(
        F.min("broker_ts").alias("after_ts")
    )
    blocks = offsets.withColumn("block", expr(f"msg_offset div {offsets_per_block:d}"))

    def with_previous_offset(df: DataFrame, *group_cols: str) -> DataFrame:
        offset_window = Window.partitionBy("partition_id", *group_cols).orderBy(
            "msg_offset"
        )
        previous = F.lag(struct("msg_offset", "after_ts", "block")).over(offset_window)
        return df.withColumns(
            {
                "before": previous,
                "is_last": lead("msg_offset").over(offset_window).isNull(),
            }
        )

    within_blocks = with_previous_offset(blocks, "block")
    boundaries = within_blocks.where(col("before").isNull() | col("is_last"))
    across_blocks = with_previous_offset(boundaries).where(
        col("before.block") != col("block")
    )
    previous_offset = col("before.msg_offset")
    current_offset = col("msg_offset")
    return (
        within_blocks.unionByName(across_blocks)
        .where(previous_offset + 1 < current_offset)
        .select(
            "partition_id",
            (previous_offset + 1).alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            (current_offset - previous_offset - 1).alias("missing_count"),
            col("before.after_ts").alias("before_ts"),
            "after_ts",
        )
    )
