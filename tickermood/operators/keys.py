"""Store key operations: write validation, deduplication, and per-ticker losses from key collisions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    lead,
    lit,
    max_by,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from tickermood.operators.joins import get_shuffle_parallelism
from tickermood.operators.ranking import get_first_per_key

# ``day`` is the ISO weekday, so a period pools, for example, all the Mondays of a month.
PERIOD_COLUMNS = ("year", "month", "day")
# The dashboard's primary key. It excludes the ticker, so a post that mentions several tickers is stored once.
STORE_KEY = (*PERIOD_COLUMNS, "hour", "minute", "second", "cleaned_tweet")
# Extended key that prevents collisions across tickers and weeks.
LOSSLESS_KEY = (*STORE_KEY, "event_date", "ticker")

# The store key without the text column.
_TIME_COLUMNS = (*PERIOD_COLUMNS, "hour", "minute", "second")
# A bucket is hot if its writes exceed this fraction of the average rows per task.
_HOT_KEY_SHARE = 0.25
# High enough that a bucket without skew stays well below the hot key threshold.
_BUCKETS_PER_TASK = 16


def newest_first() -> list[Column]:
    """Return the sort order for rows within a store partition."""
    return [
        desc("hour"),
        desc("minute"),
        desc("second"),
        asc("cleaned_tweet"),
        asc("seq"),
    ]


def filter_to_time_ranges(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows between the first and last minute of each hour in ``reference_df``.

    The predicate has at most 24 literal ranges, so a scan can skip most of a file sorted by :func:`newest_first`.
    """
    bounds = [
        agg_func(name) for name in ("hour", "minute") for agg_func in (F.min, F.max)
    ]
    time_ranges = reference_df.groupBy(pmod("hour", 24)).agg(*bounds).collect()
    predicates = (
        col("hour").between(first_hour, last_hour)
        & col("minute").between(first_minute, last_minute)
        for _, first_hour, last_hour, first_minute, last_minute in time_ranges
    )
    return df.where(reduce(or_, predicates, lit(False)))


def dedup_order() -> list[Column]:
    """Return the sort order for deduplication: highest ``seq`` first, then greatest ticker."""
    return [desc("seq"), desc_nulls_last("ticker")]


def filter_valid_writes(writes: DataFrame, key: Sequence[str] = STORE_KEY) -> DataFrame:
    """Return the writes with no null key columns."""
    return writes.dropna(subset=list(key))


def filter_rejected_writes(
    writes: DataFrame, key: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Return the writes with null key columns, listing those columns in ``missing_fields``."""
    missing_fields = concat_ws(",", *(when(col(name).isNull(), name) for name in key))
    return writes.where(missing_fields != "").withColumn(
        "missing_fields", split(missing_fields, ",")
    )


def candidate_tags(tags: Column, key: Sequence[str]) -> Column:
    """Return the ``tags`` of a post that can produce their own stored or rejected row."""
    if "ticker" in key:
        return array_distinct(tags)
    is_rejected = reduce(or_, (col(name).isNull() for name in key))
    return when(is_rejected, array_distinct(tags)).otherwise(array(array_max(tags)))


def get_latest_per_key(
    df: DataFrame, key: Sequence[str] = STORE_KEY, then_by: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest row per key by :func:`dedup_order`, breaking ties with ``then_by``."""
    return get_first_per_key(df, key, [*dedup_order(), *then_by])


def compact_log(writes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest valid write per key, with the key's total number of writes in ``write_count``."""
    value_columns = [column for column in writes.columns if column not in key]
    latest = max_by(struct(*value_columns), struct("seq", "ticker"))
    grouped = (
        filter_valid_writes(writes, key)
        .groupBy(*key)
        .agg(latest.alias("winner"), count("*").alias("write_count"))
    )
    return grouped.select(*key, "winner.*", "write_count").select(
        *writes.columns, "write_count"
    )


def describe_partitions(mentions: DataFrame) -> DataFrame:
    """Summarize the rows, tickers and pooled calendar dates in each period of the store."""
    grouped = mentions.groupBy(*PERIOD_COLUMNS, "ticker", "event_date")
    daily_counts = grouped.agg(count("*").alias("rows"), F.max("seq").alias("seq"))
    return daily_counts.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("ticker").alias("ticker_count"),
        count_distinct("event_date").alias("date_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.max("seq").alias("max_seq"),
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count. Coalescing by compressed size would give tasks more rows to sort."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(get_shuffle_parallelism(spark), int(initial_partitions or 0))


def _is_hot_key_candidate(writes: DataFrame, num_partitions: int) -> Column:
    """Flag writes whose store key may be too large for one partition. All writes of a key get the same flag.

    Triggers a job that counts writes per hash bucket of the time columns. It reads no text and collects only
    the hot bucket IDs, which are limited to a few per partition regardless of the input size.
    """
    bucket = pmod(xxhash64(*_TIME_COLUMNS), _BUCKETS_PER_TASK * num_partitions)
    bucket_counts = (
        filter_valid_writes(writes, _TIME_COLUMNS).groupBy(bucket.alias("slot")).count()
    )
    rows_per_partition = bucket_counts.select(F.sum("count") / num_partitions).scalar()
    hot_buckets = bucket_counts.where(
        col("count") > _HOT_KEY_SHARE * rows_per_partition
    )
    return bucket.isin([row.slot for row in hot_buckets.collect()])


def _aggregate_mentions(writes: DataFrame) -> DataFrame:
    """Return the latest ``seq`` and the distinct mention count (``size``) per store key, date and ticker.

    Most writes are shuffled once, by store key, and counted in sorted order, so a later window over that key
    needs no extra shuffle or sort. Hot key candidates are pre-aggregated across many tasks, so a text
    duplicated a million times in one second reaches its task as only a few rows.
    """
    num_partitions = _get_shuffle_partitions(writes.sparkSession)
    mentions = filter_valid_writes(writes).select(*LOSSLESS_KEY, "seq")
    is_hot = _is_hot_key_candidate(writes, num_partitions)
    hot_groups = mentions.where(is_hot).distinct().groupBy(*LOSSLESS_KEY)
    hot_counts = hot_groups.agg(F.max("seq").alias("seq"), count("*").alias("size"))
    seq_window = Window.partitionBy(*LOSSLESS_KEY).orderBy("seq")
    return (
        mentions.where(~is_hot)
        .unionByName(hot_counts, allowMissingColumns=True)
        .repartition(num_partitions, *STORE_KEY)
        .select(
            *LOSSLESS_KEY,
            "seq",
            coalesce("size", dense_rank().over(seq_window)).alias("size"),
            lead(lit(True)).over(seq_window).isNull().alias("is_last"),
        )
        .where("is_last")
        .drop("is_last")
    )


def count_collision_losses(writes: DataFrame) -> DataFrame:
    """Count each ticker's retained mentions and those lost to store key collisions, by collision type.

    Each key's mentions are first aggregated per ticker and date. Only the latest mention in each group can
    come from the same post as the retained row.
    """
    aggregated = _aggregate_mentions(writes)
    latest = F.max(struct("seq", "ticker", "event_date")).over(
        Window.partitionBy(*STORE_KEY)
    )
    is_same_post = col("seq") == col("winner.seq")
    is_same_ticker = col("ticker").eqNullSafe(col("winner.ticker"))
    other_post_count = col("size") - is_same_post.cast("int")
    is_other_date = col("event_date") != col("winner.event_date")
    return (
        aggregated.withColumn("winner", latest)
        .groupBy("ticker")
        .agg(
            F.sum("size").alias("mention_count"),
            count_if(is_same_post & is_same_ticker).alias("kept"),
            count_if(is_same_post & ~is_same_ticker).alias("lost_same_post"),
            F.sum(when(is_other_date, other_post_count).otherwise(0)).alias(
                "lost_other_date"
            ),
            F.sum(when(is_other_date, 0).otherwise(other_post_count)).alias(
                "lost_same_second"
            ),
        )
    )
