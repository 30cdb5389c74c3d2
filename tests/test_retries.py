"""Tests that results are unchanged when tasks fail midway and are retried, as after executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tests.support import assert_results_equal, run_sql
from tickermood.operators import keys, pairs
from tickermood.operators.ranking import with_global_row_number
from tickermood.plans import network_sql, store_sql
from tickermood.sources.datasets import read_table
from tickermood.sources.store import MentionStore
from tickermood.workspace import materialize_measured


@pytest.fixture
def flaky(spark, awkward_dir, tmp_path):
    """Yield a table reader whose tasks fail on their first attempt, after emitting their rows."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise InterruptedError("failure staged by the test")

    def read(table_name: str) -> DataFrame:
        df = read_table(spark, awkward_dir, table_name)
        return df.repartition(2).mapInArrow(fail_first_attempt, df.schema)

    yield read
    assert failure_marker.exists()


def test_metrics_count_each_row_once_after_retry(spark, awkward_dir, flaky):
    materialized_df, metrics = materialize_measured(flaky("posts"), size=count("*"))
    assert (
        metrics["size"]
        == materialized_df.count()
        == read_table(spark, awkward_dir, "posts").count()
    )


def test_store_contains_each_row_once_after_retry(spark, awkward_dir, tmp_path, flaky):
    store = MentionStore(spark, f"{tmp_path}/store")
    store.replace(flaky("mentions"))
    store.upsert(flaky("mention_writes"))
    assert_results_equal(store.read(), run_sql(store_sql.STORE_UPSERT, awkward_dir))


def test_row_numbers_have_no_gaps_after_retry(awkward_dir, flaky):
    period_df = flaky("mentions").where("year = 2024 AND month = 1 AND day = 1")
    assert_results_equal(
        with_global_row_number(period_df, keys.newest_first()),
        run_sql(store_sql.PARTITION_NEWEST_FIRST, awkward_dir),
    )


def test_basket_counts_are_unchanged_after_retry(awkward_dir, flaky):
    rules_df = pairs.mine_association_rules(pairs.Baskets.of(flaky("posts")))
    assert_results_equal(
        rules_df, run_sql(network_sql.TICKER_BASKET_RULES, awkward_dir)
    )
