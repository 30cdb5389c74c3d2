"""Naive Bayes text classifiers that predict a post's sentiment or ticker."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    greatest,
    lit,
    size,
    when,
)

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.scores import CLASSES
from tickermood.functions.tags import tickers
from tickermood.functions.text import tokens
from tickermood.learning.bayes import NaiveBayes
from tickermood.learning.features import is_held_out, with_labels
from tickermood.workspace import materialize, create_scratch_folder


def classify_sentiment(posts: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add the ``predicted`` class and its ``confidence``. Defaults to neutral if the training set was empty."""
    predicted = coalesce("predicted", lit("neutral")).alias("predicted")
    confidence = greatest("probability", lit(1 / len(CLASSES))).alias("confidence")
    return model.classify(posts).select(*posts.columns, predicted, confidence)


def train_and_classify(
    posts: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on the labelled posts that are not held out, save the model, and classify all posts with it."""
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    model = NaiveBayes.fit(with_labels(posts, labels).where(~is_held_out()), model_path)
    classified = classify_sentiment(posts.dropna(subset="text"), model)
    return with_labels(classified, labels, "left").select(
        "seq", split.alias("split"), "predicted", "confidence"
    )


def suggest_tickers(posts: DataFrame, symbols: Collection[str]) -> DataFrame:
    """Predict one of ``symbols`` for each post without a cashtag and for each held-out example.

    Labelled examples are posts that mention exactly one ticker, which must be in ``symbols``. Tokens
    containing ``$`` are removed from the model's input to prevent label leakage.
    """
    masked_text = array_join(
        F.filter(tokens(col("text")), lambda token: ~token.contains("$")), " "
    )
    with_tickers = posts.dropna(subset="text").select(
        "seq", "text", evaluate_once(tickers(col("text"))).alias("tickers")
    )
    label = get("tickers", 0)
    eligible_posts = with_tickers.where(
        (size("tickers") == 0) | (size("tickers") == 1) & label.isin(list(symbols))
    )
    examples = materialize(
        eligible_posts.select("seq", label.alias("label"), masked_text.alias("text"))
    )

    is_training = col("label").isNotNull() & ~is_held_out()
    model = NaiveBayes.fit(
        examples.where(is_training), create_scratch_folder(posts.sparkSession, "model")
    )
    predictions = model.classify(examples.where(~is_training))
    return predictions.select(
        "seq", col("label").alias("actual"), col("predicted").alias("suggested")
    )
