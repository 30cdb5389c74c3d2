"""Tests for streaming deduplication: state, byte-level comparison and failure recovery."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import assert_results_equal, append_stream_file
from tickermood.llm import queries, queries_sql
from tickermood.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates

SCHEMA = "doc_id long, text string"


def compute_expected_decisions(rows) -> list[tuple]:
    decisions = []
    for text in {text or "" for _, text in rows}:
        ids = sorted(
            (i for i, row_text in rows if (row_text or "") == text),
            key=lambda i: (i is not None, i or 0),
        )
        decisions += [
            (doc_id, ids[-1], len(ids), rank == len(ids))
            for rank, doc_id in enumerate(ids, 1)
        ]
    return sort_rows(decisions)


def collect_decisions(deduplicator: ExactDeduplicator) -> list[tuple]:
    return sort_rows(
        deduplicator.decisions()
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


def test_state_persists_across_batches_and_restarts(spark, tmp_path):
    source = tmp_path / "a folder"
    new_rows = [(0, "one"), (50, ""), (51, "One")]
    append_stream_file(source, EDGE_CASE_ROWS[:8], SCHEMA)
    deduplicator = ExactDeduplicator(
        spark,
        append_stream_file(source, EDGE_CASE_ROWS[8:], SCHEMA),
        str(tmp_path / "home"),
    )
    assert collect_decisions(
        deduplicator.catch_up(files_per_batch=1)
    ) == compute_expected_decisions(EDGE_CASE_ROWS)

    append_stream_file(source, new_rows, SCHEMA)
    query = deduplicator.start()
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert query.lastProgress.numInputRows == len(new_rows)
    assert (
        any(name.startswith("rocksdb") for name in state.customMetrics)
        and state.numRowsRemoved == 0
    )
    assert collect_decisions(deduplicator) == compute_expected_decisions(
        EDGE_CASE_ROWS + new_rows
    )


def test_hash_collisions_do_not_merge_different_texts(spark, tmp_path):
    rows = list(enumerate(["ab", "cd", "ab", "xyz", "cd", "ef", "ab", "", None]))
    append_stream_file(tmp_path / "source", rows[:4], SCHEMA)
    source = append_stream_file(tmp_path / "source", rows[4:], SCHEMA)
    deduplicator = ExactDeduplicator(
        spark, source, str(tmp_path / "home"), lambda text: length(text).cast("string")
    )
    assert collect_decisions(
        deduplicator.catch_up(files_per_batch=1)
    ) == compute_expected_decisions(rows)


def test_hot_key_comparisons_are_spread_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [*EDGE_CASE_ROWS, *((100 + n, "the same again") for n in range(900))]
    deduplicator = ExactDeduplicator(
        spark,
        append_stream_file(tmp_path / "source", rows, SCHEMA),
        str(tmp_path / "home"),
    )
    assert collect_decisions(deduplicator.catch_up()) == compute_expected_decisions(
        rows
    )
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("home/ledger/*/*.parquet")
    ]
    assert max(rows_per_task) < len(rows) / 2


def test_batch_replay_is_idempotent(spark, tmp_path):
    class FailingDeduplicator(ExactDeduplicator):
        def _record(self, updates, batch_id):
            super()._record(updates, batch_id)
            raise RuntimeError("lost before the batch was committed")

    rows = [(1, "a"), (2, "a"), (3, "b")]
    args = (
        spark,
        append_stream_file(tmp_path / "source", rows, SCHEMA),
        str(tmp_path / "home"),
    )
    with pytest.raises(StreamingQueryException):
        FailingDeduplicator(*args).catch_up()
    assert collect_decisions(
        ExactDeduplicator(*args).catch_up()
    ) == compute_expected_decisions(rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_deduplication_preserves_input_columns(spark, rows):
    input_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = sort_rows(
        [i] for i, *_, is_kept in compute_expected_decisions(rows) if is_kept
    )
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == expected
    assert deduplicated_df.exceptAll(input_df).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_results_equal(queries.exact_duplicates(spark, sample_dir), expected)


def test_single_batch_leaves_no_state_store_open(spark, sample_dir, tmp_path):
    ExactDeduplicator(
        spark, f"{sample_dir}/documents.parquet", str(tmp_path / "home")
    ).catch_up()
    state_store = getattr(
        getattr(
            spark._jvm.org.apache.spark.sql.execution.streaming.state, "StateStore$"
        ),
        "MODULE$",
    )
    fields = state_store.getClass().getDeclaredFields()
    (providers_field,) = (
        field for field in fields if field.getName().endswith("loadedProviders")
    )
    providers_field.setAccessible(True)
    assert str(tmp_path) not in providers_field.get(state_store).keySet().toString()
