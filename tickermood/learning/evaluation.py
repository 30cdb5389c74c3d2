"""Evaluation of lexicon sentiment scores against human labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, try_divide, when

from tickermood.functions.scores import CLASSES, sentiment_class


def sweep_thresholds(
    scored_posts: DataFrame, thresholds_pct: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute accuracy and macro F1 for ``(label, sentiment_score)`` rows at each threshold, given in percent.

    Thresholds are evaluated on a score histogram to avoid replicating every post for each threshold.
    """
    histogram = scored_posts.groupBy("label", "sentiment_score").agg(
        count("*").alias("posts")
    )
    with_thresholds = histogram.withColumn(
        "threshold_pct", explode(lit(list(thresholds_pct)))
    )
    label = col("label")
    predicted = sentiment_class("sentiment_score", col("threshold_pct") / 100)

    def count_posts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("posts")).otherwise(0))

    def compute_f1(class_name: str) -> Column:
        true_positives = count_posts_where(
            (predicted == class_name) & (label == class_name)
        )
        denominator = count_posts_where(predicted == class_name) + count_posts_where(
            label == class_name
        )
        return coalesce(try_divide(2 * true_positives, denominator), lit(0.0))

    return with_thresholds.groupBy("threshold_pct").agg(
        F.sum("posts").alias("post_count"),
        (count_posts_where(predicted == label) / F.sum("posts")).alias("accuracy"),
        (sum(map(compute_f1, CLASSES)) / len(CLASSES)).alias("macro_f1"),
    )
