"""End-to-end tests that chain CLI commands as an operator would. All posts here are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable

import pytest

from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)
from tickermood import cli
from tickermood.sources.store import MentionStore
from tickermood.streaming.leaderboard import LiveLeaderboard


@pytest.fixture
def run(spark, awkward_dir, tmp_path) -> Callable[[str], None]:
    """Return a CLI runner that expands ``{data}`` to the data directory and ``{tmp}`` to the test's temp directory."""
    return lambda command: cli.main(
        [arg.format(data=awkward_dir, tmp=tmp_path) for arg in command.split()]
    )


@pytest.fixture
def expected(awkward_dir):
    return lambda query_name: run_sql(get_reference_sql(query_name), awkward_dir)


def test_pipeline_from_raw_files_to_dashboard(run, tmp_path, capsys):
    def make_post_json(second: int, text: str) -> str:
        return json.dumps(
            {"created_at": f"Mon Jan 15 08:50:{second:02d} +0000 2024", "text": text}
        )

    (tmp_path / "listing.csv").write_text("Symbol,Market Cap\nUP,9\nDOWN,8\nTINY,1\n")
    (tmp_path / "feed").mkdir()
    run("dictionaries --output {tmp}/words")
    batches = [
        [make_post_json(1, "$UP good"), "{cut", make_post_json(2, "$TINY good")],
        [make_post_json(3, "$up good"), make_post_json(4, "$DOWN bad")],
    ]
    for batch_index, lines in enumerate(batches):
        (tmp_path / "feed" / f"{batch_index}.json").write_text("\n".join(lines))
        run(
            "run --listing {tmp}/listing.csv --size 2 --feed {tmp}/feed --json-lines"
            " --dictionaries {tmp}/words --home {tmp} --drain"
        )
    run("dashboard --store {tmp}/store --as-of 2024-01-22 --output {tmp}/chart")
    [payload_path] = tmp_path.glob("chart/*/*.json")
    run("payload --leaderboard {tmp}/leaderboard --as-of 2024-01-22")
    assert json.loads(capsys.readouterr().out) == json.loads(payload_path.read_text())
    run("payload --leaderboard {tmp}/leaderboard")
    assert json.loads(capsys.readouterr().out)["ticker"] == []
    assert json.loads(payload_path.read_text()) == {
        "ticker": ["UP", "DOWN"],
        "sentiment_score": [0.459, -0.459],
        "count": [2, 1],
        "border_colour": ["rgba(0, 255, 0, 1)", "rgba(255, 0, 0, 1)"],
        "background_colour": ["rgba(0, 255, 0, 0.2)", "rgba(255, 0, 0, 0.2)"],
    }


def test_topic_replay_matches_backfill(spark, run, expected, tmp_path):
    run("replay --posts {data}/posts.parquet --topic {tmp}/topic")
    run(
        "enrich --topic {tmp}/topic --dictionaries {data} --store {tmp}/a --by-date --checkpoint {tmp}/done --drain"
    )
    run(
        "backfill --posts {data}/posts.parquet --dictionaries {data} --store {tmp}/b --by-date"
    )
    for store in "ab":
        assert_results_equal(
            MentionStore.by_date(spark, f"{tmp_path}/{store}").read(),
            expected("backfill_posts_to_store"),
        )


def test_store_load_query_upsert_and_compact_commands(
    spark, run, expected, tmp_path, capsys
):
    store = MentionStore(spark, f"{tmp_path}/store")
    run(
        "load-store --source {data}/mentions.parquet --store {tmp}/store --leaderboard {tmp}/boards"
    )
    run("partition --store {tmp}/store --as-of 2024-01-15 --output {tmp}/rows")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/rows"), expected("partition_newest_first")
    )
    run("leaderboard --store {tmp}/store --as-of 2024-01-15 --output {tmp}/board")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/board"), expected("leaderboard_today")
    )

    run(
        "stream-writes --writes {data}/mention_writes.parquet --store {tmp}/store --checkpoint {tmp}/done --drain"
    )
    run(
        "upsert --writes {data}/mention_writes.parquet --store {tmp}/store --leaderboard {tmp}/boards"
    )
    run("compact --store {tmp}/store --leaderboard {tmp}/boards")
    assert (
        f"{tmp_path}/store/mentions/year=2024/month=1/day=1/write=000000001-"
        in capsys.readouterr().out
    )
    assert_results_equal(store.read(), expected("store_upsert"))
    assert_results_equal(
        LiveLeaderboard(store, f"{tmp_path}/boards").read(),
        expected("stream_live_leaderboard"),
    )


def test_view_follow_compact_and_show_commands(spark, run, expected, tmp_path):
    run(
        "follow archive --source {data}/raw_feed.parquet --output {tmp}/view --checkpoint {tmp}/done --drain"
    )
    run("compact-view archive --source {tmp}/view")
    run("show archive --source {tmp}/view --output {tmp}/rows")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/rows"), expected("stream_feed_archive")
    )


def test_train_and_classify_commands(spark, run, tmp_path):
    run(
        "train --posts {data}/posts.parquet --labels {data}/post_labels.parquet --model {tmp}/model"
    )
    run("classify --posts {data}/posts.parquet --model {tmp}/model --output {tmp}/rows")
    predictions_df = (
        spark.read.parquet(f"{tmp_path}/rows").select("predicted").distinct()
    )
    assert collect_sorted_rows(predictions_df) == [
        ("negative",),
        ("neutral",),
        ("positive",),
    ]


def test_lexicon_file_replaces_default_lexicon(spark, run, tmp_path):
    (tmp_path / "lexicon.txt").write_text(
        'moon\t2.0\t0.4\t[2, 2]\n":)\t1.5\nmoon\t3.0\nheading\n'
    )
    run("dictionaries --lexicon {tmp}/lexicon.txt --output {tmp}/words")
    assert dict(spark.read.parquet(f"{tmp_path}/words/lexicon.parquet").collect()) == {
        "moon": 2.5,
        '":)': 1.5,
    }


def test_query_command_accepts_only_supported_options(run, capsys):
    run("query leaderboard_today --data {data} --as-of 2024-01-15")
    assert "|1   |HOT" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no zone"):
        run("query leaderboard_today --data {data} --zone UTC")
