"""Tests for per-ticker mention losses caused by store key collisions. All writes are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_results_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tickermood.operators import keys
from tickermood.plans import store_sql
from tickermood.plans.store import key_collision_audit


def write(
    seq: int | None,
    ticker: str | None,
    text: str | None,
    day_of_month: int | None = 12,
    second: int | None = 55,
) -> tuple:
    return (
        seq,
        2021,
        8,
        4,
        8,
        50,
        second,
        ticker,
        0.5,
        text,
        "",
        day_of_month and date(2021, 8, day_of_month),
    )


def generate_steady_writes(num_posts: int) -> list[tuple]:
    """Generate writes for one post per second, each mentioning two tickers."""
    return [
        (
            seq,
            2021,
            8,
            4,
            seq // 3600,
            seq // 60 % 60,
            seq % 60,
            ticker,
            0.5,
            f"post {seq}",
            "",
            date(2021, 8, 12),
        )
        for seq in range(num_posts)
        for ticker in ("ABC", "XYZ")
    ]


# Maps each case to (input writes, expected rows). An expected row holds the ticker and its mention counts:
# total, kept, and lost to a collision within the same post, with another date and within the same second.
EDGE_CASE_WRITES = {
    "no writes": ([], []),
    "incomplete keys": ([write(1, "A", None), write(2, "A", "up", second=None)], []),
    "copies": (
        [
            write(1, "A", "up"),
            write(2, "A", "up"),
            write(3, "A", "up"),
            write(3, "B", "up"),
        ]
        * 3,
        [("A", 3, 0, 1, 0, 2), ("B", 1, 1, 0, 0, 0)],
    ),
    "similar and empty texts": (
        [write(seq, "A", text) for seq, text in enumerate(["up", "Up", "up ", "", ""])],
        [("A", 5, 4, 0, 0, 1)],
    ),
    "null dates": (
        [write(1, "A", "up", 5), write(2, "A", "up", None), write(3, "A", "up")]
        + [write(4, "B", "down"), write(5, "B", "down", None)],
        [("A", 3, 1, 0, 1, 1), ("B", 2, 1, 0, 0, 1)],
    ),
    "null tickers": (
        [write(1, None, "up"), write(1, "A", "up"), write(2, None, "down")] * 2,
        [("A", 1, 1, 0, 0, 0), (None, 2, 1, 1, 0, 0)],
    ),
    "null ids": (
        [write(None, "A", "up"), write(1, "A", "up"), write(None, "B", "up")] * 2,
        [("A", 2, 1, 0, 0, 1), ("B", 1, 0, 0, 0, None)],
    ),
    "one id under several keys and dates": (
        [write(1, "A", "up"), write(1, "A", "up", 5), write(1, "A", "down")],
        [("A", 3, 3, 0, 0, 0)],
    ),
}


@pytest.mark.parametrize("case", EDGE_CASE_WRITES)
@pytest.mark.parametrize("other_posts", [0, 2000], ids=["crowded", "calm"])
def test_edge_case_loss_counts_match_with_and_without_skew(spark, case, other_posts):
    writes, expected = EDGE_CASE_WRITES[case]
    losses_df = keys.count_collision_losses(
        create_df(spark, writes + generate_steady_writes(other_posts), "mention_writes")
    )
    assert [
        row for row in collect_sorted_rows(losses_df) if row[0] not in ("ABC", "XYZ")
    ] == expected


def test_text_column_is_shuffled_once_without_skew(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"mention_writes": generate_steady_writes(2000)})
    plan = get_physical_plan(key_collision_audit(spark, data_dir))
    assert len(re.findall("Exchange.*cleaned_tweet", plan)) == 1
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_shuffle_uses_configured_partition_count(spark, setting):
    session = spark.newSession()
    session.conf.set(f"spark.sql.{setting}", "23")
    losses_df = keys.count_collision_losses(
        create_df(session, generate_steady_writes(2000), "mention_writes")
    )
    assert re.search(r"Exchange.*cleaned_tweet#\d+, 23\)", get_physical_plan(losses_df))


def test_hot_key_does_not_skew_final_repartition(
    spark, configure, tmp_path, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "16")
    hot_writes = [
        write(10_000 + i, "HOT" if i % 4 else "ABC", "buy now", 5 + i % 3 * 7)
        for i in range(1000)
    ]
    data_dir = write_tables(
        tmp_path,
        {"mention_writes": hot_writes + generate_steady_writes(4000) + hot_writes},
    )
    df_class = type(spark.range(0))
    repartitioned_dfs = []
    original_repartition = df_class.repartition

    def repartition_spy(df, *columns):
        repartitioned_dfs.append(original_repartition(df, *columns))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    assert_results_equal(
        key_collision_audit(spark, data_dir),
        run_sql(store_sql.KEY_COLLISION_AUDIT, data_dir),
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_dfs[-1].groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 16
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 16
    )
