"""Tests that compare approximate queries with exact results."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import combinations, pairwise

import pytest

from tests.support import read_rows, collect_sorted_rows, run_sql, write_tables
from tickermood.plans import audience, common_sql, trends, wording
from tickermood.sources.datasets import read_table
from tickermood.streaming.reach import ReachSummaries


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic feed whose author cardinality exceeds the sketch capacity."""

    def make_feed_row(seq: int) -> tuple:
        text = " ".join(
            f"${ticker}"
            for ticker, step in (("ALL", 1), ("HALF", 2), ("THIRD", 3))
            if seq % step == 0
        )
        received_at = datetime(2024, 1, 1 + seq // 30_000, tzinfo=UTC)
        return (
            seq,
            received_at,
            json.dumps({"text": text, "user": {"id": seq % 80_000}}),
        )

    listing = [
        (symbol, None, 1.0, None, None) for symbol in ("ALL", "half", "THIRD", "NONE")
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        {"raw_feed": map(make_feed_row, range(120_000)), "listing": listing},
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowd_dir"])
def feed_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_audiences(data_dir: str) -> dict[tuple[str, str], set[int]]:
    query = f"""
        SELECT unnest({common_sql.TICKERS}), received_at::DATE::VARCHAR, author_id
        FROM ({common_sql.FEED_EVENTS}) WHERE author_id IS NOT NULL"""
    audiences = defaultdict(set)
    for ticker, day, author_id in zip(*run_sql(query, data_dir).to_pydict().values()):
        audiences[ticker, day].add(author_id)
        audiences[ticker, "all"].add(author_id)
    return audiences


def test_reach_approximates_distinct_author_count(spark, feed_dir):
    exact = {
        key: len(authors) for key, authors in compute_exact_audiences(feed_dir).items()
    }
    rows = audience.approx_ticker_reach(spark, feed_dir).collect()
    assert sorted((row.ticker, row.period) for row in rows) == sorted(exact)
    assert all(
        row.authors == pytest.approx(exact[row.ticker, row.period], rel=0.05)
        for row in rows
    )


def test_daily_sketches_merge_over_date_range(spark, crowd_dir, tmp_path):
    sketches = ReachSummaries(spark, str(tmp_path))
    feed_df = read_table(spark, crowd_dir, "raw_feed")
    sketches.apply(feed_df.where("seq >= 40000"))
    sketches.apply(feed_df.where("seq < 70000"))
    reach = dict(sketches.between(date(2024, 1, 2), date(2024, 1, 3)).collect())
    assert reach == pytest.approx(
        {"ALL": 60_000, "HALF": 30_000, "THIRD": 20_000}, rel=0.05
    )


def test_overlap_approximates_jaccard_index(spark, feed_dir):
    top_sql = "FROM listing WHERE symbol IS NOT NULL AND NOT isnan(market_cap) ORDER BY market_cap DESC, symbol LIMIT 250"
    tracked_symbols = {
        symbol
        for [symbol] in collect_sorted_rows(
            run_sql(f"SELECT upper(symbol) {top_sql}", feed_dir)
        )
    }
    authors = {
        ticker: ids
        for (ticker, period), ids in compute_exact_audiences(feed_dir).items()
        if period == "all"
    }
    pairs = combinations(sorted(tracked_symbols & authors.keys()), 2)
    exact = {
        (a, b): len(authors[a] & authors[b]) / len(authors[a] | authors[b])
        for a, b in pairs
    }
    rows = audience.approx_audience_overlap(spark, feed_dir).collect()
    assert len(rows) == len(exact) > 0
    assert {(row.ticker_a, row.ticker_b): row.overlap for row in rows} == pytest.approx(
        exact, abs=0.03
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    scores = defaultdict(list)
    for row in read_rows(data_dir, "mentions"):
        if None not in (row["ticker"], row["sentiment_score"]):
            scores[row["ticker"]].append(row["sentiment_score"])
    rows = trends.approx_score_quantiles(spark, data_dir).collect()
    assert sorted(row.ticker for row in rows) == sorted(scores)
    for ticker, count, *estimates in rows:
        sorted_scores = sorted(scores[ticker])
        tolerance = 0.01 * count + 1
        assert (
            count == len(sorted_scores)
            and estimates == sorted(estimates)
            and set(estimates) <= set(sorted_scores)
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                bisect_left(sorted_scores, estimate) + 1 - tolerance
                <= quantile * count
                <= bisect_right(sorted_scores, estimate) + tolerance
            )


def count_bigrams(data_dir: str) -> Counter:
    tokenized_texts = (
        row["cleaned_tweet"].lower().split() for row in read_rows(data_dir, "mentions")
    )
    return Counter(
        " ".join(pair) for words in tokenized_texts for pair in pairwise(words)
    )


def test_exact_mode_finds_all_frequent_phrases(spark, data_dir):
    exact = count_bigrams(data_dir)
    total = exact.total()
    expected = [
        (phrase, count) for phrase, count in exact.items() if count * 1000 >= total
    ]
    assert (
        sorted(wording.approx_top_phrases(spark, data_dir, exact=True).collect())
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_estimated_phrase_counts_are_within_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = count_bigrams(data_dir)
    estimated = dict(wording.approx_top_phrases(spark, data_dir).collect())
    threshold = exact.total() / 1000
    assert (
        set()
        < {phrase for phrase, count in exact.items() if count >= threshold}
        <= estimated.keys()
    )
    for phrase, estimate in estimated.items():
        assert (
            max(exact[phrase], threshold) <= estimate <= exact[phrase] + threshold / 4
        )
