"""Test that streaming results match a single batch run, regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.support import (
    assert_results_equal,
    append_stream_file,
    create_df,
    get_physical_plan,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from tickermood.operators.enrich import Enricher
from tickermood.operators.leaderboard import build_period_boards
from tickermood.operators.watchlist import get_tracked_symbols
from tickermood.plans import posts_sql, streams_sql
from tickermood.sources.datasets import SCHEMAS, read_stream, read_table, stream_table
from tickermood.sources.listing import get_latest_listing
from tickermood.sources.store import MentionStore
from tickermood.sources.tables import Table
from tickermood.sources.topic import FolderTopic, decode_records
from tickermood.streaming.alerts import SentimentAlerts
from tickermood.streaming.application import Application
from tickermood.streaming.archive import FeedArchive
from tickermood.streaming.enrichment import start_enrichment
from tickermood.streaming.ingest import start_ingest
from tickermood.streaming.leaderboard import LiveLeaderboard
from tickermood.streaming.payloads import LiveDashboard, read_latest_payload
from tickermood.streaming.reposts import RepostMatches
from tickermood.streaming.runner import DRAIN, Schedule, start_foreach_batch
from tickermood.streaming.windows import Bursts, SlidingWindows


def batches(
    data_dir: str, table: str, num_batches: int, in_order: bool = False
) -> list[list[tuple]]:
    rows = sorted(
        (tuple(row.values()) for row in read_rows(data_dir, table)),
        key=lambda row: row[0],
    )
    if not in_order:
        random.Random(2).shuffle(rows)
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def make_mention(
    seq: int, ticker: str, minute: int = 0, second: int = 0, words: str = ""
) -> tuple:
    return (
        seq,
        2024,
        1,
        1,
        8 + minute // 60,
        minute % 60,
        second,
        ticker,
        0.5,
        words,
        None,
        date(2024, 1, 15),
    )


@pytest.fixture
def stream_of(spark, awkward_dir, tmp_path):
    def create_stream(table: str, num_batches: int, in_order: bool = False):
        for rows in batches(awkward_dir, table, num_batches, in_order):
            append_stream_file(tmp_path / "source", rows, table)
        return read_stream(
            spark, str(tmp_path / "source"), SCHEMAS[table], files_per_batch=1
        )

    return create_stream


@pytest.fixture
def drain_with_crashes(monkeypatch) -> Callable[[Callable[[], StreamingQuery]], int]:
    """Run a query to completion, crashing and restarting it after each new commit. The runner returns the crash count."""

    def run_with_restarts(start_query: Callable[[], StreamingQuery]) -> int:
        original_append = Table.append
        committed_writes = set()

        def append_then_fail_once(table, rows, label=None):
            original_append(table, rows, label)
            if (table.path, label) not in committed_writes:
                committed_writes.add((table.path, label))
                raise InterruptedError("crash staged by the test")

        monkeypatch.setattr(Table, "append", append_then_fail_once)
        for crash_count in count():
            try:
                start_query().awaitTermination()
                return crash_count
            except StreamingQueryException as exc:
                assert "crash staged by the test" in str(exc)

    return run_with_restarts


@pytest.mark.parametrize(
    ("view_type", "table", "in_order", "statement"),
    [
        pytest.param(
            SlidingWindows,
            "mentions",
            False,
            streams_sql.STREAM_SLIDING_SENTIMENT,
            id="windows",
        ),
        pytest.param(
            Bursts, "mentions", False, streams_sql.STREAM_TICKER_BURSTS, id="bursts"
        ),
        pytest.param(
            SentimentAlerts,
            "mentions",
            True,
            streams_sql.STREAM_SENTIMENT_ALERTS,
            id="alerts",
        ),
        pytest.param(
            FeedArchive,
            "raw_feed",
            False,
            streams_sql.STREAM_FEED_ARCHIVE,
            id="archive",
        ),
        pytest.param(
            RepostMatches,
            "raw_feed",
            True,
            streams_sql.STREAM_REPOST_JOIN,
            id="reposts",
        ),
    ],
)
def test_views_match_batch_results_after_crashes_and_compaction(
    spark,
    awkward_dir,
    tmp_path,
    stream_of,
    drain_with_crashes,
    view_type,
    table,
    in_order,
    statement,
):
    stream_df = stream_of(table, 3, in_order)
    output_path = f"{tmp_path}/output"
    restart_counter = count()

    def start_query():
        view = view_type(spark, output_path)
        if next(restart_counter) % 2 == 0:
            for backing_table in view.tables:
                backing_table.compact()
        return start_foreach_batch(
            stream_df, view.apply, f"{tmp_path}/checkpoint", DRAIN
        )

    assert drain_with_crashes(start_query) >= 3
    assert_results_equal(
        view_type(spark, output_path).read(), run_sql(statement, awkward_dir)
    )


def test_enrichment_matches_batch_results_after_crashes(
    spark, awkward_dir, tmp_path, stream_of, drain_with_crashes
):
    records_df = stream_of("topic_messages", 2)
    enricher = Enricher.load(spark, awkward_dir)
    store = MentionStore(spark, f"{tmp_path}/store")
    assert (
        drain_with_crashes(
            lambda: start_enrichment(
                records_df, enricher, store, f"{tmp_path}/checkpoint", DRAIN
            )
        )
        == 4
    )
    assert_results_equal(
        store.read().drop("event_date"),
        run_sql(streams_sql.STREAM_TOPIC_TO_STORE, awkward_dir),
    )


def test_leaderboards_match_batch_results_after_crashes(
    spark, awkward_dir, tmp_path, stream_of, drain_with_crashes
):
    store = MentionStore(spark, f"{tmp_path}/store")
    writes_df = stream_of("mention_writes", 3)
    store.replace(read_table(spark, awkward_dir, "mentions"))
    dashboard = LiveDashboard(store, f"{tmp_path}/boards")
    dashboard.refresh()
    assert (
        drain_with_crashes(
            lambda: start_foreach_batch(
                writes_df, dashboard.upsert, f"{tmp_path}/checkpoint", DRAIN
            )
        )
        >= 9
    )
    assert_results_equal(
        dashboard.read(), run_sql(streams_sql.STREAM_LIVE_LEADERBOARD, awkward_dir)
    )
    assert_results_equal(
        dashboard.payloads.read(),
        run_sql(streams_sql.STREAM_DASHBOARD_PAYLOAD, awkward_dir),
    )


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite the files with invalid data so that any job that reads them fails."""
    assert [file.write_text("made unreadable for the test") for file in files]


def test_refresh_after_compaction_reads_and_publishes_only_affected_period(
    spark, tmp_path
):
    store = MentionStore(spark, f"{tmp_path}/store")
    store.replace(
        create_df(
            spark,
            [make_mention(1, "OLD"), (2, 2020, *make_mention(2, None)[2:])],
            "mentions",
        )
    )
    dashboard = LiveDashboard(store, f"{tmp_path}/boards")
    dashboard.refresh()
    corrupt_files(tmp_path.glob("store/mentions/year=2020/**/*.parquet"))
    store.upsert(create_df(spark, [make_mention(3, "NEW")], "mentions"))
    store.table.compact(fully=True)
    dashboard.refresh()
    assert collect_sorted_rows(dashboard.payloads.read().select("year", "ticker")) == [
        (2020, []),
        (2024, ["NEW"]),
    ]
    assert len(list(tmp_path.glob("boards/payloads/year=2020/**/*.json"))) == 1
    assert (
        read_latest_payload(spark, f"{tmp_path}/boards", date(1999, 1, 1))["count"]
        == []
    )


def test_refresh_pushes_down_filters_for_batch_minutes(spark, tmp_path, configure):
    class PlanCapturingLeaderboard(LiveLeaderboard):
        def _update(self, changes_df, label):
            plans.append(get_physical_plan(changes_df))
            super()._update(changes_df, label)

    configure("spark.sql.maxMetadataStringLength", "10000")
    store = MentionStore(spark, f"{tmp_path}/store")
    plans = []
    store.replace(
        create_df(
            spark,
            [make_mention(minute, "OLD", minute) for minute in range(180)],
            "mentions",
        )
    )
    leaderboard = PlanCapturingLeaderboard(store, f"{tmp_path}/boards")
    leaderboard.upsert(create_df(spark, [make_mention(500, "MID", 7)], "mentions"))
    leaderboard.upsert(
        create_df(
            spark,
            [make_mention(600 + minute, "NEW", minute) for minute in (7, 9, 161)],
            "mentions",
        )
    )
    assert collect_sorted_rows(
        leaderboard.read().select("ticker", "mention_count")
    ) == [("NEW", 3), ("OLD", 177)]
    scans = [
        line for line in plans[-1].splitlines() if "write=000000000-000000000" in line
    ]
    [pushed_filters] = {
        scan.partition("PushedFilters")[2].partition("ReadSchema")[0] for scan in scans
    }
    assert all(
        bound in pushed_filters
        for bound in ("(minute,7)", "(minute,9)", "(hour,10)", "(minute,41)")
    )


def make_feed_line(seq: int, day: int, **fields) -> tuple:
    """Build a synthetic raw feed row with the given JSON fields."""
    return (seq, datetime(2024, 1, day, tzinfo=UTC), json.dumps(fields))


def test_compaction_purges_deleted_text_from_archive_files(spark, tmp_path):
    archive = FeedArchive(spark, str(tmp_path))
    archive.apply(
        create_df(
            spark,
            [
                make_feed_line(1, 1, id=5, text="regretted"),
                make_feed_line(2, 1, id=2**60, text="kept"),
            ],
            "raw_feed",
        )
    )
    unaffected_paths = set(tmp_path.glob("id_block=4096/*"))
    archive.apply(
        create_df(
            spark, [make_feed_line(3, 2, delete={"status": {"id": 5}})], "raw_feed"
        )
    )
    archive.table.compact()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select("first.text")
    ) == [("kept",), (None,)]
    assert set(tmp_path.glob("id_block=4096/*")) == unaffected_paths != set()


def test_repost_batch_prunes_date_and_id_partitions(spark, tmp_path):
    matches = RepostMatches(spark, str(tmp_path))
    matches.apply(
        create_df(
            spark,
            [make_feed_line(day, day, id=day << 48, text="$A") for day in (1, 10, 20)],
            "raw_feed",
        )
    )
    corrupt_files(tmp_path.glob("posts/date=2024-01-10/*/*.parquet"))
    corrupt_files(tmp_path.glob("seen/id_block=10/*/*.parquet"))
    reposts = [
        make_feed_line(
            30 + n, 21, id=n << 48, text="", retweeted_status={"id": 20 << 48}
        )
        for n in (1, 21)
    ]
    matches.apply(create_df(spark, reposts, "raw_feed"))
    assert collect_sorted_rows(matches.read()) == [
        (21 << 48, 20 << 48, 86_400_000, ["A"])
    ]


def test_leaderboard_refresh_reflects_all_store_changes(spark, tmp_path):
    store = MentionStore(spark, f"{tmp_path}/store")
    leaderboard = LiveLeaderboard(store, f"{tmp_path}/boards")

    def refresh_and_get_counts() -> list[tuple]:
        leaderboard.refresh()
        assert_results_equal(leaderboard.read(), build_period_boards(store.read()))
        return collect_sorted_rows(leaderboard.read().select("ticker", "mention_count"))

    store.upsert(create_df(spark, [make_mention(1, "OLD")], "mentions"))
    assert refresh_and_get_counts() == [("OLD", 1)]
    store.upsert(create_df(spark, [make_mention(3, "NEW")], "mentions"))
    store.upsert(
        create_df(
            spark,
            [make_mention(2, "STALE"), make_mention(4, "NEW", words="more")],
            "mentions",
        )
    )
    assert refresh_and_get_counts() == [("NEW", 2)]
    store.upsert(create_df(spark, [make_mention(5, "LAST")], "mentions"))
    store.table.compact()
    assert refresh_and_get_counts() == [("LAST", 1), ("NEW", 1)]
    store.replace(create_df(spark, [], "mentions"))
    assert refresh_and_get_counts() == []


def test_late_mention_merges_adjacent_bursts(spark, tmp_path):
    bursts = Bursts(spark, str(tmp_path))

    def collect_bursts() -> list[tuple]:
        return collect_sorted_rows(
            bursts.read().select("mention_count", "first_time", "last_time")
        )

    bursts.apply(
        create_df(
            spark,
            [
                make_mention(1, "A"),
                make_mention(2, "A", 60),
                make_mention(3, "A", 90, 1),
            ],
            "mentions",
        )
    )
    assert len(collect_bursts()) == 3
    bursts.apply(create_df(spark, [make_mention(4, "A", 30)], "mentions"))
    isolated_time = datetime(2024, 1, 15, 9, 30, 1)
    assert collect_bursts() == [
        (1, isolated_time, isolated_time),
        (3, datetime(2024, 1, 15, 8), datetime(2024, 1, 15, 9)),
    ]


def test_ingest_publishes_replayed_batch_exactly_once(
    spark, awkward_dir, tmp_path, stream_of
):
    feed_df = stream_of("raw_feed", 2)
    topic = FolderTopic(f"{tmp_path}/topic")
    symbols = get_tracked_symbols(
        get_latest_listing(read_table(spark, awkward_dir, "listing_lines"))
    )
    for _ in range(2):
        start_ingest(
            feed_df, symbols, topic, f"{tmp_path}/checkpoint", DRAIN
        ).awaitTermination()
        # Delete the last commit log entry so that Spark replays the batch on restart.
        for name in ("1", ".1.crc"):
            (tmp_path / "checkpoint" / "commits" / name).unlink()
    published_df = decode_records(topic.read(spark)).select("seq", "created_at", "text")
    assert_results_equal(
        published_df, run_sql(streams_sql.INGEST_FEED_TO_TOPIC, awkward_dir)
    )


def test_enricher_supports_streaming_input(spark, awkward_dir, tmp_path):
    records_df = stream_table(spark, awkward_dir, "topic_messages").dropDuplicates(
        ["seq"]
    )
    mentions_df = (
        Enricher.load(spark, awkward_dir)
        .mentions(decode_records(records_df))
        .drop("event_date")
    )
    writer = mentions_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.start(f"{tmp_path}/mentions", format="parquet").awaitTermination()
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/mentions"),
        run_sql(posts_sql.ENRICH_MESSAGES, awkward_dir),
    )


def test_enrichment_can_start_on_empty_topic(spark, awkward_dir, tmp_path):
    application = Application(spark, str(tmp_path), DRAIN)
    application.start_enrichment(Enricher.load(spark, awkward_dir)).awaitTermination()
    assert application.store.read().count() == 0


def test_live_application_processes_feed_incrementally(spark, awkward_dir, tmp_path):
    application = Application(
        spark, f"{tmp_path}/home", Schedule("200 milliseconds", compact_after=2)
    )
    symbols = get_tracked_symbols(
        get_latest_listing(read_table(spark, awkward_dir, "listing_lines"))
    )
    feed_df = read_stream(
        spark,
        append_stream_file(tmp_path / "feed", [], "raw_feed"),
        SCHEMAS["raw_feed"],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            application.run, feed_df, symbols, Enricher.load(spark, awkward_dir)
        )
        try:
            while len(spark.streams.active) < 2 and not future.done():
                wait([future], timeout=0.1)
            for rows in batches(awkward_dir, "raw_feed", 3):
                append_stream_file(tmp_path / "feed", rows, "raw_feed")
                # Make two passes so that the topic's consumer runs after its producer.
                for query in spark.streams.active * 2:
                    query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        future.result()
    assert spark.streams.active == [] and any(
        "write=" in path for path in application.store.table.tidy()
    )
    assert_results_equal(
        application.leaderboard.read(),
        run_sql(streams_sql.FEED_TO_DASHBOARD, awkward_dir),
    )
