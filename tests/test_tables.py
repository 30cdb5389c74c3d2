from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tickermood import workspace
from tickermood.sources import files
from tickermood.sources.datasets import write_result
from tickermood.sources.tables import Table

SCHEMA = "part int, name string, amount bigint"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    def sum_amounts(df):
        return df.groupBy("part", "name").agg(F.sum("amount").alias("amount"))

    seeded_table = Table(
        spark, str(tmp_path / "table"), SCHEMA, partition_by=["part"], merge=sum_amounts
    )
    seeded_table.replace(create_df(spark, [(1, "a", 1), (2, "a", 2)], SCHEMA))
    return seeded_table


def add(table: Table, *rows: tuple, label: str | None = None) -> None:
    table.append(create_df(table.spark, rows, SCHEMA), label)


def test_unwritten_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), SCHEMA)
    assert (table.latest(), table.read().columns, table.read().count()) == (
        None,
        ["part", "name", "amount"],
        0,
    )


def test_append_is_idempotent_per_label(table):
    for label in ("first", "second", "first"):
        add(table, (1, "a", 10), (-3, None, 5), label=label)
    assert collect_sorted_rows(table.read()) == [
        (-3, None, 10),
        (1, "a", 21),
        (2, "a", 2),
    ]


def test_table_can_be_overwritten_from_its_own_rows(table):
    table.replace(table.read().where("part = 2").withColumn("amount", lit(7)))
    assert collect_sorted_rows(table.read()) == [(2, "a", 7)]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_write_is_atomic_and_retryable(table, monkeypatch, moves):
    original_place = files.place
    remaining_moves = iter(range(moves))

    def place_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError("crash staged by the test")
        original_place(*args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "place", place_or_fail)
        add(table, (1, "a", 10), (2, "a", 20), label="batch")
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "a", 2)]
    add(table, (1, "a", 10), (2, "a", 20), label="batch")
    assert collect_sorted_rows(table.read()) == [(1, "a", 11), (2, "a", 22)]


def test_compaction_eliminates_shuffle_on_read(spark, table):
    add(table, (1, "a", 10))
    add(table, (1, "b", 20), (3, "a", 30))
    rows_before = collect_sorted_rows(table.read())
    assert "Exchange" in get_physical_plan(table.read())
    replace(table, grace_seconds=0).compact()
    assert "Exchange" not in get_physical_plan(table.read())
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(
            spark.read.parquet(table.path).select("part", "name", "amount")
        )
        == rows_before
    )


def test_auto_compaction_bounds_directory_count(table):
    compacting_table = replace(table, compact_after=3, grace_seconds=0)
    dir_counts = []
    for _ in range(12):
        add(compacting_table, (1, "a", 10))
        dir_counts.append(sum(path.is_dir() for path in Path(table.path).rglob("*")))
    assert dir_counts[-3:] == dir_counts[3:6]
    assert collect_sorted_rows(compacting_table.read()) == [(1, "a", 121), (2, "a", 2)]


def test_late_rows_do_not_rewrite_large_partition_and_empty_append_adds_no_files(
    spark, table
):
    table.replace(
        spark.range(20_000).selectExpr(
            "1 AS part", "string(id) AS name", "id AS amount"
        )
    )
    base_files = set(table.read().inputFiles())
    add(table)
    assert set(table.read().inputFiles()) == base_files
    for _ in range(2):
        add(table, (1, "7", 10))
    table.compact()
    assert len(set(table.read().inputFiles()) ^ base_files) == 1
    assert collect_sorted_rows(table.read().where("name = '7'")) == [(1, "7", 27)]


def test_compaction_preserves_concurrent_append(spark, table):
    def merge_while_appending(df):
        add(table, (1, "a", 100))
        return table.merge(df)

    add(table, (1, "a", 10))
    Table(spark, table.path, SCHEMA, ["part"], merge=merge_while_appending).compact()
    assert collect_sorted_rows(table.read()) == [(1, "a", 111), (2, "a", 2)]


def test_obsolete_directories_from_other_jobs_are_listed_but_not_deleted(
    table, monkeypatch
):
    for label in ("first", "second", "third"):
        add(table, (1, "a", 10), label=label)
    monkeypatch.setattr(files, "_own_folders", {})
    table.compact()
    obsolete_dirs = table.tidy(grace_seconds=0)
    assert len(obsolete_dirs) == 6
    for directory in obsolete_dirs:
        shutil.rmtree(directory)
    add(table, (1, "a", 10), label="third")
    assert collect_sorted_rows(table.read()) == [(1, "a", 31), (2, "a", 2)]


def test_snapshot_remains_readable_after_compaction(table):
    add(table, (1, "a", 10))
    snapshot_df = table.read()
    table.compact()
    assert collect_sorted_rows(snapshot_df) == [(1, "a", 11), (2, "a", 2)]


def test_write_result_writes_plain_parquet_atomically(spark, tmp_path):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_result(spark.range(3).selectExpr("6 div id AS id"), f"{tmp_path}/out")
    write_result(spark.range(3), f"{tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (0,),
        (1,),
        (2,),
    ]
    with pytest.raises(FileExistsError):
        write_result(spark.range(3), f"{tmp_path}/out")


def test_read_appends_returns_new_and_prior_rows_of_affected_partitions(table):
    add(table, (1, "a", 10))
    add(table, (1, "a", 20), (3, "a", 30))
    appended_df, prior_df = table.read_appends(after=0, until=2)
    assert (collect_sorted_rows(appended_df), collect_sorted_rows(prior_df)) == (
        [(1, "a", 30), (3, "a", 30)],
        [(1, "a", 1)],
    )
    table.compact()
    assert table.read_appends(after=1, until=2) is None


def test_staging_uses_shared_folder_and_cleans_up_on_exit(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        [*_, file] = staged_df.inputFiles()
        path = Path(file.removeprefix("file://"))
        assert (
            path.is_relative_to(
                workspace.get_shared_folder(spark).removeprefix("file:")
            )
            and staged_df.count() == 3
        )
    assert not path.parent.exists()


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_is_read_from_session_config():
    assert (
        workspace.get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session(master, {}))
