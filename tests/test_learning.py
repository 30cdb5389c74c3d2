"""Tests that validate the models against closed-form solutions, simple baselines and held-out data."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, pmod, xxhash64

from tests.support import (
    assert_results_equal,
    create_df,
    named_tickers,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from tickermood.functions.scores import CLASSES
from tickermood.learning import activity, classifiers, expansion, themes, valences
from tickermood.operators.watchlist import get_tracked_symbols
from tickermood.plans import models, posts_sql
from tickermood.sources.datasets import read_table
from tickermood.sources.dictionaries import read_emoji_names


def read_texts(data_dir: str) -> dict[int, str]:
    return {
        post["seq"]: post["text"]
        for post in read_rows(data_dir, "posts")
        if post["text"] is not None
    }


def read_labels(data_dir: str) -> dict[int, str]:
    texts = read_texts(data_dir)
    rows = read_rows(data_dir, "post_labels")
    return {
        row["seq"]: row["label"]
        for row in rows
        if row["label"] in CLASSES and row["seq"] in texts
    }


def compute_naive_bayes_accuracy(
    texts: dict[int, str], labels: dict[int, str]
) -> float:
    """Return the held-out accuracy of multinomial naive Bayes with add-one smoothing."""
    tokens = {
        seq: [word.lower() for word in re.findall("[A-Za-z]+", texts[seq])]
        for seq in labels
    }
    train_labels = {seq: label for seq, label in labels.items() if seq % 5}
    classes, class_counts = np.unique(list(train_labels.values()), return_counts=True)
    word_counts = defaultdict(lambda: np.ones(len(classes)))
    for seq, label in train_labels.items():
        for word in tokens[seq]:
            word_counts[word][classes.searchsorted(label)] += 1
    totals = sum(word_counts.values())

    def predict(seq: int) -> str:
        log_likelihood = sum(
            np.log(word_counts[word] / totals)
            for word in tokens[seq]
            if word in word_counts
        )
        return classes[(np.log(class_counts) + log_likelihood).argmax()]

    return fmean(
        predict(seq) == label
        for seq, label in labels.items()
        if seq not in train_labels
    )


def test_sentiment_classifier_accuracy_is_comparable_to_naive_bayes(spark, data_dir):
    texts = read_texts(data_dir)
    labels = read_labels(data_dir)
    rows = models.sentiment_classifier(spark, data_dir).collect()
    splits = [
        (seq, "unlabelled" if seq not in labels else "train" if seq % 5 else "test")
        for seq in texts
    ]
    assert sorted(row[:2] for row in rows) == sorted(splits)
    assert all(
        row.predicted in CLASSES and 1 / 3 <= row.confidence <= 1 for row in rows
    )
    assert len(
        {(texts[row.seq], row.predicted, row.confidence) for row in rows}
    ) == len(set(texts.values()))
    accuracy = fmean(
        row.predicted == labels[row.seq] for row in rows if row.split == "test"
    )
    assert accuracy >= compute_naive_bayes_accuracy(texts, labels) - 0.02


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    posts_df = read_table(spark, awkward_dir, "posts")
    labels_df = read_table(spark, awkward_dir, "post_labels")
    flipped_labels_df = labels_df.withColumn(
        "label", expr("if(seq % 5 = 0 AND label = 'positive', 'negative', label)")
    )
    expected_df = classifiers.train_and_classify(
        posts_df, labels_df, f"{tmp_path}/first"
    )
    assert_results_equal(
        classifiers.train_and_classify(
            posts_df.repartition(3), flipped_labels_df, f"{tmp_path}/second"
        ),
        expected_df,
    )


def test_predicts_neutral_when_training_set_is_empty(spark, tmp_path):
    posts_df = create_df(
        spark, [(5, None, "up"), (6, None, ""), (7, None, None)], "posts"
    )
    labels_df = create_df(
        spark, [(5, "positive"), (6, "unsure"), (7, "positive")], "post_labels"
    )
    predictions_df = classifiers.train_and_classify(
        posts_df, labels_df, f"{tmp_path}/model"
    )
    assert collect_sorted_rows(predictions_df) == [
        (5, "test", "neutral", 1 / 3),
        (6, "unlabelled", "neutral", 1 / 3),
    ]


def test_predicts_majority_class_when_vocabulary_is_empty(spark, tmp_path):
    posts_df = create_df(
        spark,
        [(1, None, "123"), (2, None, ""), (3, None, "🚀"), (4, None, "new words")],
        "posts",
    )
    labels_df = create_df(
        spark, [(1, "positive"), (2, "positive"), (3, "negative")], "post_labels"
    )
    predictions_df = classifiers.train_and_classify(
        posts_df, labels_df, f"{tmp_path}/model"
    )
    assert [row.predicted for row in predictions_df.collect()] == ["positive"] * 4


def test_ticker_suggestion_accuracy_is_comparable_to_naive_bayes(spark, data_dir):
    texts = read_texts(data_dir)
    tracked_symbols = get_tracked_symbols(read_table(spark, data_dir, "listing"))
    post_tickers = {seq: named_tickers(text) for seq, text in texts.items()}
    labels = {
        seq: tickers[0]
        for seq, tickers in post_tickers.items()
        if len(tickers) == 1 and tickers[0] in tracked_symbols
    }
    masked_texts = {
        seq: " ".join(token for token in text.split() if "$" not in token)
        for seq, text in texts.items()
    }
    expected = [
        (seq, labels.get(seq))
        for seq in texts
        if not post_tickers[seq] or (seq in labels and seq % 5 == 0)
    ]
    rows = models.suggest_ticker(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert {row.suggested for row in rows} <= {
        ticker for seq, ticker in labels.items() if seq % 5
    }
    assert len({(masked_texts[row.seq], row.suggested) for row in rows}) == len(
        {masked_texts[row.seq] for row in rows}
    )
    accuracy = fmean(row.suggested == row.actual for row in rows if row.actual)
    assert accuracy >= compute_naive_bayes_accuracy(masked_texts, labels) - 0.03


def test_rare_words_predict_ticker_in_large_vocabulary(spark):
    def encode_as_letters(number: int) -> str:
        return str(number).translate(str.maketrans("0123456789", "abcdefghij"))

    symbols = [f"T{encode_as_letters(index).upper()}" for index in range(250)]
    texts = {}
    for index, symbol in enumerate(symbols):
        fillers = " ".join(
            f"filler{encode_as_letters(word_id)}"
            for word_id in range(index, 34_000, 250)
        )
        texts[5 * index + 1] = (
            f"${symbol} telling{encode_as_letters(index)} {fillers} {fillers}"
        )
        texts[5 * index] = f"${symbol} telling{encode_as_letters(index)}"
    posts_df = create_df(
        spark, [(seq, None, text) for seq, text in texts.items()], "posts"
    )
    suggestions = classifiers.suggest_tickers(posts_df, symbols).collect()
    assert sorted(row[1:] for row in suggestions) == sorted(zip(symbols, symbols))


def test_word_context_is_preserved_across_passage_boundaries(spark, awkward_dir):
    posts_df = create_df(
        spark,
        [
            (
                1,
                None,
                " ".join(["filler"] * (expansion.PASSAGE_WORDS - 1) + ["not", "good"]),
            )
        ],
        "posts",
    )
    lexicon_df = create_df(spark, [("good", 2.0)], "lexicon")
    passages_df = expansion._split_passages(
        posts_df, read_emoji_names(spark, awkward_dir), lexicon_df
    )
    context_df = (
        expansion._aggregate_context_stats(passages_df)
        .where("word != 'filler'")
        .select("word", "preceding", "before_rated")
    )
    assert collect_sorted_rows(context_df) == [
        ("good", "not", False),
        ("not", "filler", True),
    ]


def test_learned_valences_match_closed_form_ridge_solution(spark, data_dir):
    labels = read_labels(data_dir)
    cleaned_texts = dict(
        collect_sorted_rows(run_sql(posts_sql.CLEAN_POST_TEXT, data_dir))
    )
    token_sets = [
        {word for word in cleaned_texts[seq].lower().split() if len(word) > 1}
        for seq in labels
    ]
    post_counts = Counter(word for tokens in token_sets for word in tokens)
    vocabulary = sorted(word for word, count in post_counts.items() if count >= 5)
    features = np.array(
        [[word in tokens for word in vocabulary] for tokens in token_sets], float
    )
    features -= features.mean(axis=0)
    targets = np.array([CLASSES.index(label) - 1 for label in labels.values()])
    expected_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(vocabulary)), features.T @ targets
    )

    lexicon = {
        entry["token"]: entry["valence"] for entry in read_rows(data_dir, "lexicon")
    }
    rows = sorted(models.learned_valences(spark, data_dir).collect())
    word_stats = [(row.word, row.post_count, row.lexicon_valence) for row in rows]
    assert word_stats == [
        (word, post_counts[word], lexicon.get(word)) for word in vocabulary
    ]
    assert [row.weight for row in rows] == pytest.approx(expected_weights, abs=0.005)


def test_lexicon_expansion_recovers_held_out_valences(spark, large_dir):
    lexicon_df = read_table(spark, large_dir, "lexicon")
    posts_df = read_table(spark, large_dir, "posts")
    is_held_out = pmod(xxhash64("token"), 4) == 0
    rows = expansion.expand_lexicon(
        posts_df, read_emoji_names(spark, large_dir), lexicon_df.where(~is_held_out)
    ).collect()
    held_out = dict(lexicon_df.where(is_held_out).collect())
    seed_lexicon = dict(lexicon_df.where(~is_held_out).collect())
    assert not any(row.word in seed_lexicon for row in rows)
    valence_pairs = np.array(
        [(row.valence, held_out[row.word]) for row in rows if row.word in held_out]
    )
    assert len(valence_pairs) >= 20
    assert np.corrcoef(valence_pairs.T)[0, 1] > 0.7
    assert (valence_pairs.prod(axis=1) > 0).mean() > 0.85


def test_discovers_synthetic_themes(spark):
    rng = random.Random(4)
    theme_scores = {"oil": -0.5, "chip": 0.5, "bank": None, "ship": 0.0}
    posts = [
        (
            f"{theme.upper()}{suffix}",
            score,
            " ".join(
                ["the", *(f"{theme}{word_id}" for word_id in rng.sample(range(12), 4))]
            ),
        )
        for theme, score in theme_scores.items()
        for suffix in "AAB" * 100
    ]
    posts += [("OILB", 1.0, "pasted campaign text")] * 500 + [
        (None, 1.0, ""),
        ("CHIPA", 1.0, "the"),
    ]
    rows = [
        (seq, 2024, 1, 1, 0, 0, 0, *post, None, None) for seq, post in enumerate(posts)
    ]
    theme_rows = themes.discover_themes(create_df(spark, rows, "mentions")).collect()
    expected = [
        ([f"{theme.upper()}A", f"{theme.upper()}B"], 300, score)
        for theme, score in theme_scores.items()
    ]
    assert sorted(
        (row.tickers, row.mention_count, row.mean_score) for row in theme_rows
    ) == sorted(expected)
    for row in theme_rows:
        assert row.theme == row.words[0]
        assert [word.rstrip("0123456789") for word in row.words] == [
            row.tickers[0][:-1].lower()
        ] * 10


def test_unsupervised_themes_align_with_industries(spark, large_dir):
    industries = {
        row["symbol"]: (row["sector"], row["industry"])
        for row in read_rows(large_dir, "listing")
    }
    theme_rows = models.discussion_topics(spark, large_dir).collect()
    theme_industries = [
        [
            industries[ticker]
            for ticker in row.tickers
            if all(industries.get(ticker, [None]))
        ]
        for row in theme_rows
    ]
    assert len(theme_rows) > 10
    assert sum(
        max(Counter(labels).values(), default=0) for labels in theme_industries
    ) > 0.8 * sum(map(len, theme_industries))


def test_each_ticker_is_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in read_rows(data_dir, "mentions"):
        if row["ticker"] is not None and 0 <= row["hour"] <= 23:
            hourly_counts[row["ticker"]][row["hour"]] += 1
    rows = sorted(models.ticker_activity_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        (ticker, n.sum()) for ticker, n in hourly_counts.items() if n.sum() >= 10
    )
    profiles = np.array([hourly_counts[row.ticker] / row.mention_count for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    for expected in (distances[np.arange(len(rows)), clusters], distances.min(axis=1)):
        assert [row.distance for row in rows] == pytest.approx(expected, abs=0.005)
    assert (
        sorted(
            activity.cluster_by_hourly_profile(
                read_table(spark, data_dir, "mentions").repartition(5)
            ).collect()
        )
        == rows
    )


def test_forecasts_include_actual_counts_and_baseline(spark, data_dir):
    counts = Counter(
        (row["ticker"], row["event_date"]) for row in read_rows(data_dir, "mentions")
    )
    counts = {key: count for key, count in counts.items() if None not in key}
    dates = sorted(day for _, day in counts)
    test_week = [dates[-1] - timedelta(days) for days in range(7)]
    train_counts = Counter()
    for (ticker, day), count in counts.items():
        train_counts[ticker] += count if day not in test_week else 0
    expected = [
        (
            ticker,
            day,
            counts.get((ticker, day), 0),
            total / (test_week[-1] - dates[0]).days,
        )
        for ticker, total in (+train_counts).items()
        for day in test_week
    ]
    rows = sorted(models.mention_forecast(spark, data_dir).collect())
    assert [row[:4] for row in rows] == sorted(expected)
    assert all(0 <= row.forecast < float("inf") for row in rows)


def test_forecasts_beat_baseline_without_test_week_leakage(spark, large_dir):
    mentions_df = read_table(spark, large_dir, "mentions")
    backtest_df = activity.backtest_week(mentions_df)
    errors_df = backtest_df.selectExpr(
        "sum(pow(forecast - actual, 2))",
        "sum(pow(baseline - actual, 2))",
        "min(event_date)",
    )
    forecast_error, baseline_error, week_start = errors_df.first()
    assert forecast_error < baseline_error
    doubled_backtest_df = activity.backtest_week(
        mentions_df.union(mentions_df.where(col("event_date") >= week_start))
    )
    assert_results_equal(doubled_backtest_df.drop("actual"), backtest_df.drop("actual"))


def test_forecast_is_robust_to_single_day_spike(spark):
    dates = [date(2024, 1, 1) + timedelta(days) for days in range(35)] * 2 + [
        date(2024, 1, 10)
    ] * 1000
    rows = [
        (seq, 2024, 1, 1, 0, 0, 0, "ABC", None, "", None, day)
        for seq, day in enumerate(dates)
    ]
    forecasts = activity.backtest_week(create_df(spark, rows, "mentions")).collect()
    assert len(forecasts) == 7 and all(
        row.baseline > 30 and 2 <= row.forecast < 2.5 for row in forecasts
    )
