"""Exact averaging and classification of sentiment scores.

Scores have four decimal places, so they are summed as integer ten-thousandths. Integer sums do not depend
on row order, so means are deterministic across partitionings and partial aggregates can be merged later.
*Totals* refers to the three columns in :data:`TOTALS_COLUMNS`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    rint,
    when,
)

SCORE_SCALE = 10_000
CLASS_THRESHOLD = 0.3
CLASSES = ("negative", "neutral", "positive")
TOTALS_COLUMNS = ("mention_count", "scored_count", "score_sum")
TOTALS_SCHEMA = "mention_count bigint, scored_count bigint, score_sum bigint"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_score_units(score: Column | str = "sentiment_score") -> Column:
    """Convert a score to integer ten-thousandths."""
    return rint(_to_column(score) * SCORE_SCALE).cast("bigint")


def aggregate_totals(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions that compute totals over ``sentiment_score``, weighting each row by ``weight``."""
    row_values = (
        lit(1),
        col("sentiment_score").isNotNull().cast("int"),
        to_score_units(),
    )
    return [
        coalesce(F.sum(value * weight), lit(0)).alias(name)
        for name, value in zip(TOTALS_COLUMNS, row_values)
    ]


def merge_totals() -> list[Column]:
    """Return aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def mean_thousandths(
    score_sum: Column | str = "score_sum", count: Column | str = "scored_count"
) -> Column:
    """Return the mean score in thousandths, rounded half to even, or null if ``count`` is zero."""
    score_sum = _to_column(score_sum)
    count = _to_column(count)
    divisor = when(count != 0, count * 10)
    # Round down to an even quotient, then add 0, 1 or 2 based on the remainder modulo twice the divisor.
    remainder = pmod(score_sum, divisor * 2)
    even_quotient = call_function("div", score_sum - remainder, divisor)
    return even_quotient + when(remainder * 2 <= divisor, 0).when(
        remainder * 2 < divisor * 3, 1
    ).otherwise(2)


def mean_score(
    score_sum: Column | str = "score_sum", count: Column | str = "scored_count"
) -> Column:
    """Return the exact mean score rounded to three decimal places, aliased as ``mean_score``."""
    return (mean_thousandths(score_sum, count) / 1000).alias("mean_score")


def sentiment_class(
    score: Column | str, threshold: Column | float = CLASS_THRESHOLD
) -> Column:
    """Classify a score as ``positive`` (>= threshold), ``negative`` (<= -threshold) or otherwise ``neutral``."""
    score = _to_column(score)
    return (
        when(score >= threshold, "positive")
        .when(score <= -threshold, "negative")
        .otherwise("neutral")
    )


def classify_mean_score(score_sum: Column, count: Column) -> Column:
    """Classify :func:`mean_score` without division, for callers that need the class on every row."""
    # The threshold is an even number of thousandths, so half a thousandth less still rounds up to it.
    threshold_units = round(CLASS_THRESHOLD * SCORE_SCALE) - 5
    return sentiment_class(score_sum, greatest(count, lit(1)) * threshold_units)
