"""Tests for reports on small inputs with hand-computed expected results. All posts are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest

from tests.support import create_df, collect_sorted_rows
from tickermood.functions.emoji import EmojiNames
from tickermood.functions.sentiment import SentimentRules
from tickermood.operators import audience, leaderboard, trends, watchlist
from tickermood.operators.enrich import Enricher
from tickermood.operators.returns import compute_signal_correlations


def mentions(spark, *rows: tuple[str, float | None, int]):
    """Create a mentions DataFrame from (ticker, score, day of January 2024) tuples."""
    full_rows = [
        (seq, 2024, 1, 1, 0, 0, 0, *fields, "", "", date(2024, 1, day))
        for seq, (*fields, day) in enumerate(rows)
    ]
    return create_df(spark, full_rows, "mentions")


def create_feed_df(spark, *posts: dict):
    payloads = [
        json.dumps({"id": post_id, **post}) for post_id, post in enumerate(posts, 100)
    ]
    rows = [
        (hour, datetime(2024, 1, 1, hour, tzinfo=UTC), payload)
        for hour, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, "raw_feed")


def test_confidence_depends_on_sample_size_for_identical_scores(spark):
    mentions_df = mentions(
        spark, *[("FEW", 0.9, 1)] * 2, *[("MANY", 0.9, 1)] * 1000, ("NONE", None, 1)
    )
    assert collect_sorted_rows(
        leaderboard.compute_board_confidence(mentions_df).select(
            "ticker", "margin", "settled"
        )
    ) == [
        ("FEW", pytest.approx(2.0933, abs=1e-4), False),
        ("MANY", pytest.approx(0.0237, abs=1e-4), True),
        ("NONE", None, False),
    ]


def test_change_point_is_first_date_after_sentiment_shift(spark):
    mentions_df = mentions(
        spark,
        ("A", 0.5, 1),
        ("A", 0.5, 2),
        ("A", -0.25, 5),
        ("A", -0.25, 6),
        ("B", 1.0, 1),
    )
    assert collect_sorted_rows(
        trends.detect_change_points(mentions_df, min_scores=1)
    ) == [("A", date(2024, 1, 5), 2, 0.5, 2, -0.25, 0.75)]


def test_balanced_sentiment_weights_authors_equally(spark):
    enricher = Enricher(
        EmojiNames({}), SentimentRules({"good": 1.0, "bad": -1.0}, {}, {}, {})
    )
    feed_df = create_feed_df(
        spark,
        *[{"text": "$A good", "user": {"id": 1}}] * 3,
        {"text": "$A bad", "user": {"id": 2}},
    )
    assert collect_sorted_rows(
        audience.compute_author_balanced_sentiment(feed_df, enricher)
    ) == [("A", 4, 2, 0.125, 0.0, 0, 0)]


def test_truncated_repost_uses_tickers_from_original_post(spark):
    repost = {"text": "RT $A …", "retweeted_status": {"id": 7, "text": "$A and $B"}}
    users = [
        {"id": 1, "followers_count": 10},
        {"id": 1, "followers_count": 30},
        {"id": 2, "followers_count": 5},
    ]
    feed_df = create_feed_df(spark, *({**repost, "user": user} for user in users))
    expected = [
        (7, ["A", "B"], 3, 2, 35, datetime(2024, 1, 1), datetime(2024, 1, 1, 2))
    ]
    assert collect_sorted_rows(audience.summarize_repost_cascades(feed_df)) == expected


def test_only_unlisted_tickers_at_edit_distance_one_are_mistyped(spark):
    listing_df = create_df(
        spark,
        [
            (symbol, None, cap, None, None)
            for symbol, cap in [("ABC", 9.0), ("ABD", 1.0)]
        ],
        "listing",
    )
    mentions_df = mentions(
        spark,
        *(
            (ticker, None, 1)
            for ticker in ("ABC", "ABD", "AB", "AB", "ABCC", "XBC", "BAC")
        ),
    )
    expected = [("AB", 2, ["ABC"]), ("ABCC", 1, ["ABC"]), ("XBC", 1, ["ABC"])]
    assert (
        collect_sorted_rows(
            watchlist.find_mistyped_tickers(mentions_df, listing_df, size=1)
        )
        == expected
    )


def test_tied_returns_get_same_rank(spark):
    history = {"A": (10, 11, 11), "B": (20, 22, 22), "C": (10, 15, 15)}
    quotes = [
        (date(2024, 1, 1 + 7 * week), symbol, price)
        for symbol in history
        for week, price in enumerate(history[symbol])
    ]
    prices_df = create_df(
        spark, quotes, "file_date date, symbol string, price decimal(18, 8)"
    )
    mentions_df = mentions(
        spark, ("A", 0.1, 1), ("B", 0.2, 3), ("C", 0.3, 7), ("A", 1.0, 8)
    )
    assert collect_sorted_rows(
        compute_signal_correlations(mentions_df, prices_df, prices_df)
    ) == [
        (date(2024, 1, 1), "sentiment", 0, 3, 0.866025),
        (date(2024, 1, 1), "sentiment", 1, 3, None),
    ]
