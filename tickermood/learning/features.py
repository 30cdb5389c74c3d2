"""Label joins and the train/test split shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickermood.functions.scores import CLASSES

HOLDOUT_MODULUS = 5


def with_labels(posts: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join posts with non-null text to their human ``label``, ignoring labels that are not sentiment classes."""
    return posts.dropna(subset="text").join(
        labels.where(col("label").isin(*CLASSES)), "seq", how
    )


def is_held_out() -> Column:
    """Return a predicate for posts in the holdout test set."""
    return col("seq") % HOLDOUT_MODULUS == 0
