"""Tests that results are unchanged when tasks fail midway and are retried, as happens on executor loss."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf

from tests.llm.corpus import sort_rows
from tickermood.llm import queries, tasks
from tickermood.llm.exact_dedup import ExactDeduplicator, sha256


@pytest.fixture
def pass_or_die(tmp_path):
    """Yield an identity function that fails on the first task attempt for partition 0 of each stage."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(value: pa.Array) -> pa.Array:
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            failure_marker.touch()
            raise InterruptedError("failure staged by the test")
        return value

    yield fail_first_attempt
    assert failure_marker.exists()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        queries.byte_bpe_round_trip,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.packed_sequences,
    ],
)
def test_results_are_unchanged_by_retry_in_every_python_stage(
    spark, sample_dir, monkeypatch, pass_or_die, query
):
    expected = sort_rows(query(spark, sample_dir).collect())
    table_maker = tasks.table_maker

    def flaky_table_maker(session, schema):
        make_table = table_maker(session, schema)
        return lambda columns: pass_or_die(make_table(columns))

    monkeypatch.setattr(tasks, "table_maker", flaky_table_maker)
    assert sort_rows(query(spark, sample_dir).collect()) == expected


def test_streaming_dedup_counts_each_document_once_after_retries(
    spark, sample_dir, tmp_path, pass_or_die
):
    flaky_udf = arrow_udf(pass_or_die, "string")
    source = f"{sample_dir}/documents.parquet"
    deduplicator = ExactDeduplicator(
        spark, source, str(tmp_path / "home"), lambda text: flaky_udf(sha256(text))
    )
    decisions_df = deduplicator.catch_up().decisions().drop("place")
    assert sort_rows(decisions_df.collect()) == sort_rows(
        queries.exact_duplicates(spark, sample_dir).collect()
    )
