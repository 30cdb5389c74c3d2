"""Top-k selection and row numbering that avoid shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tickermood.functions.expressions import json_literal
from tickermood.workspace import materialize

SortOrder = Sequence[Column | str]


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in the column ``name``.

    Spark plans this with a partial ``WindowGroupLimit``: each input task emits at most ``k`` rows
    per group, so even a heavily skewed group is small before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).where(col(name) <= k)


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key. Hot keys are reduced before the shuffle, as in :func:`get_top_k_per_group`."""
    return get_top_k_per_group(df, key, order_by, 1, name="_place").drop("_place")


def get_global_top_k(df: DataFrame, sort_keys: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending order of ``sort_keys``, with a 1-based ``rank``."""
    entry = struct(struct(*sort_keys).alias("order"), struct(*df.columns).alias("row"))
    top_k = (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_k.select(posexplode("entries")).select(
        (col("pos") + 1).alias("rank"), "col.row.*"
    )


def with_global_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a 1-based global ``position`` column. ``order_by`` must define a total order.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of earlier partitions.
    Range boundaries are sampled, so the partitions are materialized once to keep both steps consistent.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    position = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = position - first_row_id
        position += row_count
    offset = json_literal(offsets, "array<bigint>")[col("_range")]
    return indexed.select((col("_row") + offset).alias("position"), *df.columns)
