from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_results_equal,
    create_df,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from tickermood import maintenance
from tickermood.operators import keys
from tickermood.operators.enrich import Enricher
from tickermood.operators.leaderboard import build_chart_payload, leaderboard
from tickermood.plans import leaderboards_sql, store_sql
from tickermood.retention import RetentionManager
from tickermood.sources.dashboard import publish_payload
from tickermood.sources.datasets import read_table
from tickermood.sources.dictionaries import read_sentiment_rules
from tickermood.sources.store import ConnectorStore, MentionStore
from tickermood.sources.tables import Table

MONDAY = date(2024, 1, 15)


@pytest.fixture
def store(spark, awkward_dir, tmp_path) -> MentionStore:
    seeded_store = MentionStore(spark, str(tmp_path / "store"))
    seeded_store.replace(read_table(spark, awkward_dir, "mentions"))
    return seeded_store


def write(
    seq: int,
    day_of_month: int,
    ticker: str | None,
    cleaned_tweet: str | None,
    text: str = "",
) -> tuple:
    return (
        seq,
        2021,
        8,
        4,
        8,
        50,
        55,
        ticker,
        0.5,
        cleaned_tweet,
        text,
        date(2021, 8, day_of_month),
    )


def list_data_files(store: MentionStore) -> set[Path]:
    return set(Path(store.table.path).rglob("*.parquet"))


def test_upsert_deduplicates_by_store_key(spark, tmp_path):
    rows = [write(1, 12, "ABC", "both"), write(1, 12, "XYZ", "both")]
    rows += [
        write(2, 12, "ABC", "one"),
        write(3, 12, "ABC", "one"),
        write(4, 19, "ABC", "one"),
    ]
    weekday_store = MentionStore(spark, f"{tmp_path}/weekday")
    date_store = MentionStore.by_date(spark, f"{tmp_path}/date")
    for store in (weekday_store, date_store):
        store.upsert(create_df(spark, rows, "mentions"))
    assert collect_sorted_rows(weekday_store.read().select("seq", "ticker")) == [
        (1, "XYZ"),
        (4, "ABC"),
    ]
    assert collect_sorted_rows(date_store.read().select("seq", "ticker")) == [
        (1, "ABC"),
        (1, "XYZ"),
        (3, "ABC"),
        (4, "ABC"),
    ]


def test_upsert_ignores_stale_seq_and_overwrites_on_equal_seq(spark, tmp_path):
    store = MentionStore(spark, str(tmp_path))
    store.replace(
        create_df(
            spark,
            [write(5, 12, "ABC", "", "stored"), write(5, 12, "ABC", "x", "stored")],
            "mentions",
        )
    )
    store.upsert(
        create_df(
            spark,
            [write(4, 12, "XYZ", "", "stale"), write(5, 12, "ABC", "x", "equal")],
            "mentions",
        )
    )
    assert collect_sorted_rows(store.read().select("cleaned_tweet", "text")) == [
        ("", "stored"),
        ("x", "equal"),
    ]


def test_partition_columns_must_be_in_the_key(spark, tmp_path):
    with pytest.raises(ValueError, match="part of the key"):
        MentionStore(spark, str(tmp_path), partition_by=["event_date"])


def test_upserts_are_idempotent_and_independent_of_batching(spark, awkward_dir, store):
    writes_df = read_table(spark, awkward_dir, "mention_writes")
    for bucket in (2, 0, 1, 0):
        store.upsert(writes_df.where(f"pmod(hash(seq, ticker), 3) = {bucket}"))
        if bucket == 1:
            store.compact()
    assert_results_equal(store.read(), run_sql(store_sql.STORE_UPSERT, awkward_dir))
    expected_rejects = run_sql(store_sql.WRITE_REJECTS, awkward_dir).drop_columns(
        "copies"
    )
    assert_results_equal(
        store.rejects.read().select(expected_rejects.column_names), expected_rejects
    )


def test_upsert_writes_only_to_affected_partition(spark, store):
    files_before = list_data_files(store)
    store.upsert(create_df(spark, [write(1, 12, "ABC", "new")], "mentions"))
    [new_file] = list_data_files(store) - files_before
    assert files_before < list_data_files(store) and new_file.parents[1].match(
        "year=2021/month=8/day=4"
    )


def test_data_files_are_sorted_by_time_descending(store):
    for file in list_data_files(store):
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [
            (-row["hour"], -row["minute"], -row["second"], row["cleaned_tweet"])
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_leaderboard_prunes_partitions_outside_period(spark, awkward_dir, store):
    store.upsert(read_table(spark, awkward_dir, "mentions"))
    for file in list_data_files(store):
        if not file.parents[1].match("year=2024/month=1/day=1"):
            file.write_text("made unreadable for the test")
    assert_results_equal(
        leaderboard(store.read_period(MONDAY)),
        run_sql(leaderboards_sql.LEADERBOARD_TODAY, awkward_dir),
    )
    assert leaderboard(store.read_period(date(1999, 1, 1))).collect() == []


def test_date_partitioned_store_prunes_dates_outside_period(spark, tmp_path):
    store = MentionStore.by_date(spark, str(tmp_path))
    store.upsert(
        create_df(
            spark, [write(day, day, "ABC", "") for day in (5, 13, 26)], "mentions"
        )
    )
    next(tmp_path.glob("mentions/event_date=2021-08-13/*/*.parquet")).write_text(
        "made unreadable for the test"
    )
    assert collect_sorted_rows(store.read_period(date(2021, 8, 12)).select("seq")) == [
        (26,),
        (5,),
    ]


def test_expiry_recovers_from_failures_and_preserves_other_partitions(
    spark, awkward_dir, store, tmp_path, monkeypatch
):
    store.upsert(
        create_df(
            spark,
            [(1, 2030, 1, 2, 0, 0, 0, None, 0.5, "", "", date(2030, 1, 1))],
            "mentions",
        )
    )
    retention = RetentionManager(store, f"{tmp_path}/totals")
    unexpired_files = set(tmp_path.rglob("year=2030/**/*.parquet"))
    for failing_method, cutoff in [
        ("renew", date(2024, 1, 12)),
        ("append", date(2024, 1, 9)),
    ]:
        with monkeypatch.context() as patched, pytest.raises(AttributeError):
            patched.delattr(Table, failing_method)
            retention.expire(cutoff)
    for _ in range(2):
        assert retention.expire(MONDAY) == []
    assert_results_equal(
        retention.report(), run_sql(store_sql.STORE_RETENTION, awkward_dir)
    )
    assert (
        spark.read.parquet(store.table.path)
        .where("event_date < '2024-01-15'")
        .isEmpty()
    )
    assert set() < unexpired_files < list_data_files(store)


def test_each_payload_is_published_as_one_json_object_in_new_version(store, tmp_path):
    for as_of in (MONDAY, date(1999, 1, 1)):
        publish_payload(
            build_chart_payload(leaderboard(store.read_period(as_of))),
            f"{tmp_path}/chart",
        )
    full_payload, empty_payload = (
        json.loads(file.read_text())
        for file in sorted(tmp_path.glob("chart/write=*/*.json"))
    )
    assert empty_payload == dict.fromkeys(
        ["ticker", "sentiment_score", "count", "border_colour", "background_colour"], []
    )
    assert {
        name: len(values) for name, values in full_payload.items()
    } == dict.fromkeys(empty_payload, 10)


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    store = MentionStore.by_date(spark, str(tmp_path))
    enricher = Enricher.load(spark, awkward_dir)
    rejects_per_run = []
    for _ in range(2):
        maintenance.backfill(read_table(spark, awkward_dir, "posts"), enricher, store)
        rejects_per_run.append(collect_sorted_rows(store.rejects.read()))
    assert_results_equal(
        store.read(), run_sql(store_sql.BACKFILL_POSTS_TO_STORE, awkward_dir)
    )
    assert rejects_per_run[0] == rejects_per_run[1] != []
    assert all(file.parents[1].match("event_date=*") for file in list_data_files(store))


def test_upsert_posts_matches_full_enrichment_for_store_and_rejects(
    spark, awkward_dir, tmp_path
):
    posts_df = read_table(spark, awkward_dir, "posts")
    enricher = Enricher.load(spark, awkward_dir)
    optimized_store = MentionStore(spark, f"{tmp_path}/direct")
    baseline_store = MentionStore(spark, f"{tmp_path}/thorough")
    maintenance.upsert_posts(posts_df, enricher, optimized_store)
    baseline_store.upsert(enricher.mentions(posts_df))
    for actual, expected in zip(optimized_store.tables, baseline_store.tables):
        assert_results_equal(actual.read(), expected.read())


def test_rescore_changes_only_scores_and_is_idempotent(spark, awkward_dir, store):
    rules = read_sentiment_rules(spark, awkward_dir)
    versions = [store.read()]
    for _ in range(2):
        maintenance.rescore(store.read(), rules, store)
        versions.append(store.read())
    assert (
        collect_sorted_rows(versions[0])
        != collect_sorted_rows(versions[1])
        == collect_sorted_rows(versions[2])
    )
    assert_results_equal(
        versions[0].drop("sentiment_score"), versions[1].drop("sentiment_score")
    )


def test_validation_accepts_or_quarantines_every_row(spark, awkward_dir, tmp_path):
    writes_df = read_table(spark, awkward_dir, "mention_writes")
    valid_df, quarantine_df = maintenance.validate_writes(writes_df, str(tmp_path))
    assert_results_equal(
        valid_df.union(quarantine_df.drop("missing_fields")), writes_df
    )
    complete_key_rows = [
        row
        for row in read_rows(awkward_dir, "mention_writes")
        if None not in map(row.get, keys.STORE_KEY)
    ]
    assert valid_df.count() == len(complete_key_rows)


def test_connector_store_writes_one_row_per_key(spark, tmp_path):
    sink = ConnectorStore(
        spark, "orc", {"path": f"{tmp_path}/rows"}, f"{tmp_path}/rejects"
    )
    rows = [
        write(1, 12, "XYZ", "same"),
        write(2, 12, "ABC", "same"),
        write(3, 12, "ABC", None),
    ]
    sink.upsert(create_df(spark, rows, "mentions"))
    assert collect_sorted_rows(spark.read.orc(f"{tmp_path}/rows")) == [
        (2021, 8, 4, 8, 50, 55, "ABC", 0.5, "same", "")
    ]
    assert collect_sorted_rows(sink.rejects.read().select("seq", "missing_fields")) == [
        (3, ["cleaned_tweet"])
    ]
