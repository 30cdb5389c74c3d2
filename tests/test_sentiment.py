from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col

from tests.support import (
    assert_results_equal,
    append_stream_file,
    evaluate_column_function,
    create_df,
    collect_sorted_rows,
)
from tickermood.functions.scores import classify_mean_score, mean_score, sentiment_class
from tickermood.functions.sentiment import SentimentRules
from tickermood.operators.large_lexicon import JoinedSentimentRules
from tickermood.sources import dictionaries
from tickermood.sources.datasets import read_table

# Hand-computed valence sum for each input text.
EXPECTED_VALENCE_SUMS = {
    "": 0,
    "flat day": 0,
    "good": 2,
    "very good": 2.293,
    "very a good": 2.293,
    "slightly bad": -1.707,
    "very much good": 2 + 0.293 * 0.95,
    "very much too good": 2 + 0.293 * 0.9,
    "very far from being good": 2,
    "VERY good": 2 + 0.293 + 0.733,
    "not good": -1.48,
    "not very good": 2.293 * -0.74,
    "never so good": 2.293 * 1.5,
    "never this much good": 2.5,
    "good not good": 0.52,
    "GOOD day": 2.733,
    "BAD day": -2.733,
    "GOOD DAY": 2,
    "good start but awful close but good": 1 - 4.5 + 3,
    "least good": -1.48,
    "at least good": 2,
    "kind words": 1,
    "kind of good": 2,
    "was sort of good": 1.707,
    "the bomb": -2.2,
    "this is the bomb": 3,
    "it was the kiss of death": -1.5 - 1.5,
    "awfully good": 2,
}


@pytest.fixture
def rules(spark) -> SentimentRules:
    return SentimentRules(
        {
            "good": 2,
            "bad": -2,
            "awful": -3,
            "awfully": -2,
            "kind": 1,
            "bomb": -2.2,
            "kiss": 1.8,
            "death": -2.9,
        },
        {
            "very": 0.293,
            "so": 0.293,
            "awfully": 0.293,
            "slightly": -0.293,
            "sort of": -0.293,
        },
        {"not": -0.74, "never": -0.74},
        {"the bomb": 3, "kiss of death": -1.5},
    )


def scores(spark, rules: SentimentRules, texts) -> dict:
    return dict(
        rules.with_score(
            create_df(spark, zip(texts), "text string"), col("text")
        ).collect()
    )


def test_scoring_rules_produce_expected_scores(spark, rules):
    expected = {
        text: round(total / math.sqrt(total**2 + 15), 4)
        for text, total in EXPECTED_VALENCE_SUMS.items()
    }
    assert scores(spark, rules, [*EXPECTED_VALENCE_SUMS, None]) == {
        **expected,
        None: None,
    }


def test_long_text_is_scored_without_truncation(spark, rules):
    text = "GOOD BAD " * 100_000 + "DAY DAY NOT GOOD"
    assert scores(spark, rules, [text])[text] == -0.357


def test_empty_dictionaries_score_zero(spark):
    assert scores(spark, SentimentRules({}, {}, {}, {}), ["not so good"]) == {
        "not so good": 0.0
    }


def test_repeated_words_get_context_specific_valences(spark, rules):
    valences_df = rules.word_valences(
        create_df(spark, [["a Good day not good"]], "text string"), col("text")
    )
    assert collect_sorted_rows(valences_df.drop("text")) == [
        (1, "good", 2.0),
        (4, "good", -1.48),
    ]


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_joined_lexicon_matches_in_memory_lexicon(
    spark, configure, awkward_dir, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    tables = [
        read_table(spark, awkward_dir, name) for name in ("lexicon", "modifier_words")
    ]
    in_memory_rules = dictionaries.build_sentiment_rules(*tables)
    joined_rules = dictionaries.build_sentiment_rules(*tables, joined=True)
    assert isinstance(joined_rules, JoinedSentimentRules) and not isinstance(
        in_memory_rules, JoinedSentimentRules
    )
    posts_df = read_table(spark, awkward_dir, "posts")
    text_col = col("text")
    assert_results_equal(
        joined_rules.with_score(posts_df, text_col),
        in_memory_rules.with_score(posts_df, text_col),
    )
    assert_results_equal(
        joined_rules.word_valences(posts_df, text_col),
        in_memory_rules.word_valences(posts_df, text_col),
    )


def test_large_lexicon_supports_streaming(spark, tmp_path):
    lexicon_df = spark.range(120_000).selectExpr(
        "concat('w', id) AS token", "1.0D AS valence"
    )
    rules = dictionaries.build_sentiment_rules(
        lexicon_df, create_df(spark, [], "modifier_words")
    )
    posts_df = spark.readStream.schema("text string").parquet(
        append_stream_file(tmp_path / "posts", [("w119999",)], "text string")
    )
    writer = rules.with_score(posts_df, col("text")).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/scored", checkpointLocation=f"{tmp_path}/done"
    ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/scored")) == [
        ("w119999", 0.25)
    ]


def test_oversized_emoji_table_is_rejected(spark):
    emoji_df = spark.range(dictionaries.MAX_ENTRIES + 1).selectExpr(
        "string(id) AS emoji", "'digits' AS name"
    )
    with pytest.raises(ValueError, match="at most"):
        dictionaries.build_emoji_names(emoji_df)


def test_mean_score_is_exact_and_rounds_half_to_even(spark):
    rng = random.Random(5)
    counts = [rng.choice([1, 2, 7, 10**12]) for _ in range(2000)]
    cases = [
        (count * 5 * rng.randrange(-2000, 2000) + rng.choice([-1, 0, 0, 1]), count)
        for count in counts
    ]
    means = evaluate_column_function(
        spark,
        lambda pair: mean_score(pair[0], pair[1]),
        [*cases, (0, 0)],
        "array<bigint>",
    )
    assert means == [
        *(
            round(Fraction(scaled_sum, count * 10)) / 1000
            for scaled_sum, count in cases
        ),
        None,
    ]


def test_mean_score_is_classified_after_rounding(spark):
    cases = [
        (sign * (2995 * count + offset), count)
        for sign in (1, -1)
        for count in (1, 3)
        for offset in range(-20, 20)
    ]

    def classify_with_both_methods(pair):
        return array(
            classify_mean_score(pair[0], pair[1]),
            sentiment_class(mean_score(pair[0], pair[1])),
        )

    classes = evaluate_column_function(
        spark, classify_with_both_methods, [*cases, (0, 0)], "array<bigint>"
    )
    assert set(map(tuple, classes)) == {
        ("positive",) * 2,
        ("neutral",) * 2,
        ("negative",) * 2,
    }


def test_class_thresholds_are_inclusive(spark):
    classes = evaluate_column_function(
        spark, sentiment_class, [0.3, 0.2999, None, -0.2999, -0.3], "double"
    )
    assert classes == ["positive", "neutral", "neutral", "neutral", "negative"]
