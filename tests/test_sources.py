"""Tests for messages, feed lines, topics and listings. All data, including malformed input, is synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime, timedelta

import pytest

from tests import awkward
from tests.support import (
    evaluate_column_function,
    create_df,
    read_rows,
    collect_sorted_rows,
)
from tickermood.functions.messages import (
    MESSAGE_SCHEMA,
    parse_json_object,
    decode_message_text,
)
from tickermood.plans.posts import message_encode
from tickermood.sources import feed
from tickermood.sources.datasets import read_table
from tickermood.sources.listing import get_latest_listing, read_listing_csv
from tickermood.sources.topic import (
    RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    create_topic,
)

NOON = datetime(2024, 1, 15, 12, tzinfo=UTC)


def decode_message(value):
    return parse_json_object(decode_message_text(value), MESSAGE_SCHEMA)


def test_decoding_extracts_top_level_fields(spark):
    cases = {
        b'{"text":"hi","created_at":"x","id":1}': ("x", "hi"),
        b' \n{"text":"hi"}\r\n': (None, "hi"),
        b"{}": (None, None),
        b'{"Text":"a","user":{"text":"b"}}': (None, None),
        b'{"text":"a","text":"b","created_at":"x","created_at":null}': (None, "b"),
        b'{"text":5,"created_at":{"a": [1, true]}}': ('{"a":[1,true]}', "5"),
        json.dumps({"text": '🚀é\n"'}).encode("ascii"): (None, '🚀é\n"'),
        b'{"text":"caf\xe9 ok"}': (None, "caf\N{REPLACEMENT CHARACTER} ok"),
        b'{"text":"a","_end":"b","_error":1}': (None, "a"),
    }
    assert list(
        map(tuple, evaluate_column_function(spark, decode_message, cases, "binary"))
    ) == list(cases.values())


def test_decoding_returns_null_unless_input_is_one_valid_json_object(spark):
    lines = [line for line in awkward.MALFORMED_LINES if line is not None]
    lines += [
        '{"text":"a"}}',
        '{"text":"a",}',
        '{"text":NaN}',
        '{"a":01}',
        '{"text":"a\nb"}',
        "{},{}",
        '{"a":{"b":1}',
    ]
    lines += [
        '{"text":"a"},{"_end":true}',
        '{"text":"a"},{"_end":true}]}',
        "{} ]}",
        "null ",
        '"text" ',
        "[{}] ",
    ]
    assert evaluate_column_function(
        spark, decode_message, [*map(str.encode, lines), None], "binary"
    ) == [None] * (len(lines) + 1)


def test_type_mismatch_nulls_only_affected_field(spark):
    lines = [
        '{"id":"7","user":[1],"text":"a"}',
        '{"id":1.5,"user":{"id":{"x":1},"screen_name":"sam"},"text":"b"}',
        '{"id":9223372036854775808,"user":{"id":9223372036854775807},"text":"c"}',
    ]
    feed_df = create_df(
        spark, [(seq, NOON, line) for seq, line in enumerate(lines)], "raw_feed"
    )
    events_df = feed.parse_events(
        feed_df, "text", "post_id", "author_id", "screen_name"
    ).drop("seq", "received_at")
    assert collect_sorted_rows(events_df) == [
        ("a", None, None, None),
        ("b", None, None, "sam"),
        ("c", None, 2**63 - 1, None),
    ]


def test_post_encoding_round_trips(spark, data_dir):
    messages = dict(message_encode(spark, data_dir).collect())
    posts = {post.pop("seq"): post for post in read_rows(data_dir, "posts")}
    assert messages.keys() == posts.keys()
    for seq, message in messages.items():
        assert not {"\n", "\r"} & set(message)
        assert json.loads(message) == {
            name: value for name, value in posts[seq].items() if value is not None
        }


def test_batch_publish_to_streaming_sink_directory_is_rejected(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="filled by a stream"):
        FolderTopic(str(tmp_path)).publish(
            create_df(spark, [(1, b"{}")], RECORD_SCHEMA)
        )


def test_create_topic_selects_implementation_by_uri():
    assert create_topic("kafka://a:9092,b:9092/posts", 500) == KafkaTopic(
        "a:9092,b:9092", "posts", 500
    )
    assert create_topic("hdfs:///topics/posts") == FolderTopic("hdfs:///topics/posts")


def test_kafka_round_trip_preserves_seq(spark):
    records = [(2**62, b"a"), (-1, None)]
    sent_df = KafkaTopic.to_kafka_rows(create_df(spark, records, RECORD_SCHEMA))
    received_df = sent_df.selectExpr(
        "*", "current_timestamp() AS timestamp", "7L AS offset", "0 AS partition"
    )
    assert collect_sorted_rows(KafkaTopic.from_kafka_rows(received_df)) == sorted(
        records
    )


def test_kafka_records_without_seq_are_ordered_by_arrival(spark):
    rows = [
        (b"a", None, NOON, 900, 0),
        (b"b", [], NOON, 900, 1),
        (b"c", [], NOON, 901, 0),
    ]
    rows += [(b"d", None, NOON + timedelta(milliseconds=1), 3, 0)]
    schema = "value binary, headers array<struct<key string, value binary>>, timestamp timestamp, offset bigint"
    records = (
        KafkaTopic.from_kafka_rows(
            create_df(spark, rows[::-1], f"{schema}, partition int")
        )
        .orderBy("seq")
        .collect()
    )
    assert [record.value for record in records] == [b"a", b"b", b"c", b"d"]
    assert len({record.seq for record in records}) == 4


def test_json_lines_get_increasing_seq_across_splits_and_files(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "70001")
    (tmp_path / "feed").mkdir()
    for file_index, numbers in enumerate([range(25_000), range(25_000, 25_010)]):
        path = tmp_path / "feed" / f"{9 - file_index}.json"
        path.write_text("\n".join(map(str, numbers)))
        os.utime(path, (0, NOON.timestamp() + file_index))
    runs = []
    for run in ("first", "replay"):
        writer = feed.stream_text_feed(spark, f"{tmp_path}/feed").writeStream.trigger(
            availableNow=True
        )
        writer.start(
            f"{tmp_path}/{run}", checkpointLocation=f"{tmp_path}/{run}-done"
        ).awaitTermination()
        runs.append(
            sorted(
                spark.read.parquet(f"{tmp_path}/{run}").select("seq", "value").collect()
            )
        )
    assert runs[0] == runs[1] and len(dict(runs[0])) == 25_010
    assert [int(value) for _, value in runs[0]] == list(range(25_010))
    assert len(list(tmp_path.glob("first/*.parquet"))) > 1


def test_listing_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "listing.csv"
    path.write_text(
        'Market Cap,Name,Symbol\n5e3,"A ""B"", Inc.",NA\n"1,200",C, cc\nNaN,D,NULL\n7,E,\n'
    )
    assert collect_sorted_rows(read_listing_csv(spark, str(path))) == [
        (" cc", None),
        ("NA", 5000.0),
        ("NULL", None),
    ]


def test_listing_csv_drops_malformed_lines(spark, tmp_path):
    path = tmp_path / "listing.csv"
    path.write_text(
        '\ufeffSymbol,Market Cap\r\nMANY,9,9\r\nFEW\r\nOPEN,"9\r\nGOOD,1\r\n'
    )
    assert collect_sorted_rows(read_listing_csv(spark, str(path))) == [("GOOD", 1.0)]


def test_listing_csv_matches_parsed_listing_lines(spark, data_dir, tmp_path):
    lines = sorted(
        (row["file_date"], row["line_no"], row["line_text"])
        for row in read_rows(data_dir, "listing_lines")
    )
    path = tmp_path / "listing.csv"
    path.write_text(
        "\n".join(
            text or "" for file_date, _, text in lines if file_date == lines[-1][0]
        )
    )
    expected_df = get_latest_listing(
        read_table(spark, data_dir, "listing_lines")
    ).select("symbol", "market_cap")
    assert (
        collect_sorted_rows(read_listing_csv(spark, str(path)))
        == collect_sorted_rows(expected_df)
        != []
    )
