"""Time series analysis of mention volume and sentiment.

Mentions are pre-aggregated per ticker and hour or date. Downstream windows therefore have at most one
row per time bucket, regardless of ticker skew.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    first,
    lead,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from tickermood.functions.scores import (
    SCORE_SCALE,
    TOTALS_COLUMNS,
    mean_score,
    mean_thousandths,
    aggregate_totals,
    sentiment_class,
)
from tickermood.functions.times import (
    HOUR_SECONDS,
    WEEKDAYS,
    get_mention_timestamp,
    to_time_bucket,
)
from tickermood.operators.leaderboard import aggregate_ticker_totals
from tickermood.operators.pairs import explode_pairs
from tickermood.operators.ranking import get_first_per_key
from tickermood.workspace import materialize

WEEK_HOURS = 7 * 24


def _aggregate_hourly_totals(mentions: DataFrame) -> DataFrame:
    bucketed = mentions.withColumn(
        "hour_number", to_time_bucket(get_mention_timestamp(), HOUR_SECONDS)
    )
    totals = aggregate_ticker_totals(bucketed, ["hour_number"])
    return totals.withColumn(
        "hour_start", timestamp_seconds(col("hour_number") * HOUR_SECONDS)
    )


def compute_rolling_24h(mentions: DataFrame) -> DataFrame:
    """Compute each ticker's count and mean score per hour and over the 24-hour window ending with that hour."""
    rolling_window = (
        Window.partitionBy("ticker").orderBy("hour_number").rangeBetween(-23, 0)
    )
    rolling_totals = _aggregate_hourly_totals(mentions).withColumns(
        {f"{name}_24h": F.sum(name).over(rolling_window) for name in TOTALS_COLUMNS}
    )
    return rolling_totals.select(
        "ticker",
        "hour_start",
        "mention_count",
        mean_score(),
        col("mention_count_24h").alias("count_24h"),
        mean_score("score_sum_24h", "scored_count_24h").alias("mean_24h"),
    )


def detect_spikes(
    mentions: DataFrame, baseline_hours: int = WEEK_HOURS, threshold: float = 3.0
) -> DataFrame:
    """Find hours in which a ticker's count is at least ``threshold`` standard deviations above its trailing mean.

    Hours without mentions count as zero, and one is added to the variance so that a low-volume ticker does not
    spike on a single post. Hours without a full baseline window are excluded.
    """
    hourly = materialize(_aggregate_hourly_totals(mentions))
    ticker_window = Window.partitionBy("ticker").orderBy("hour_number")

    def baseline_sum(value: Column) -> Column:
        """Sum over the baseline by subtracting two running sums: O(1) per row, versus O(n) for a sliding frame."""
        sum_to_end, sum_before_start = (
            F.sum(value).over(
                ticker_window.rangeBetween(Window.unboundedPreceding, -lag_hours)
            )
            for lag_hours in (1, baseline_hours + 1)
        )
        return (coalesce(sum_to_end, lit(0)) - coalesce(sum_before_start, lit(0))).cast(
            "double"
        )

    count = col("mention_count")
    decimal_count = count.cast("decimal(18, 0)")
    with_baseline = hourly.withColumns(
        {
            "total": baseline_sum(count),
            "squares": baseline_sum(decimal_count * decimal_count),
        }
    )
    # The numerator and denominator are scaled to integer terms, so a score right at the threshold is exact.
    total = col("total")
    sum_squares = col("squares")
    scaled_stddev = sqrt(
        sum_squares * baseline_hours - total * total + baseline_hours**2
    )
    first_eligible_hour = hourly.agg(F.min("hour_number") + baseline_hours).scalar()
    scored = with_baseline.where(col("hour_number") >= first_eligible_hour).select(
        "ticker",
        "hour_start",
        "mention_count",
        (total / baseline_hours).alias("baseline_mean"),
        ((count * baseline_hours - total) / scaled_stddev).alias("spike_score"),
        mean_score(),
    )
    return scored.where(col("spike_score") >= threshold)


def find_sentiment_streaks(mentions: DataFrame) -> DataFrame:
    """Find each ticker's streaks of consecutive dates with the same sentiment class, and the class that followed."""
    daily = aggregate_ticker_totals(
        mentions.dropna(subset="sentiment_score"), ["event_date"]
    )
    classified = daily.withColumn("sentiment_class", sentiment_class(mean_score()))
    ticker_window = Window.partitionBy("ticker").orderBy("event_date")

    def get_class_at_offset(days: int) -> Column:
        is_consecutive = (
            datediff(lead("event_date", days).over(ticker_window), "event_date") == days
        )
        return when(is_consecutive, lead("sentiment_class", days).over(ticker_window))

    with_adjacent = classified.withColumns(
        {
            "previous_class": get_class_at_offset(-1),
            "next_class": get_class_at_offset(1),
        }
    )
    is_streak_start = ~col("sentiment_class").eqNullSafe(col("previous_class"))
    streaks = with_adjacent.withColumn(
        "run", count_if(is_streak_start).over(ticker_window)
    ).groupBy("ticker", "run")
    return streaks.agg(
        F.min("event_date").alias("start_date"),
        F.max("event_date").alias("end_date"),
        first("sentiment_class").alias("sentiment_class"),
        F.count("*").cast("int").alias("day_count"),
        F.sum("mention_count").alias("mention_count"),
        max_by("next_class", "event_date").alias("next_class"),
    ).drop("run")


def detect_change_points(mentions: DataFrame, min_scores: int = 20) -> DataFrame:
    """Find the date of the strongest change point in each ticker's mean score.

    ``strength`` is the mean shift, weighted by the sizes of both segments as in a two-sample test.
    Each segment needs at least ``min_scores`` scores. Ties are broken by earliest date.
    """
    daily = aggregate_ticker_totals(
        mentions.dropna(subset="sentiment_score"), ["event_date"]
    )
    ticker_window = Window.partitionBy("ticker")
    prior_window = ticker_window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_totals = {}
    for name, total in {
        "count": F.sum("scored_count"),
        "sum": F.sum("score_sum"),
    }.items():
        segment_totals |= {
            f"{name}_before": total.over(prior_window),
            f"{name}_after": total.over(ticker_window) - total.over(prior_window),
        }
    count_before = col("count_before")
    count_after = col("count_after")
    mean_shift = (
        col("sum_after") / count_after - col("sum_before") / count_before
    ) / SCORE_SCALE
    splits = daily.withColumns(segment_totals).where(
        (count_before >= min_scores) & (count_after >= min_scores)
    )
    candidates = splits.select(
        "ticker",
        col("event_date").alias("turning_date"),
        count_before,
        mean_score("sum_before", count_before).alias("mean_before"),
        count_after,
        mean_score("sum_after", count_after).alias("mean_after"),
        F.round(F.abs(mean_shift) / sqrt(1 / count_before + 1 / count_after), 6).alias(
            "strength"
        ),
    )
    return get_first_per_key(candidates, ["ticker"], [desc("strength"), "turning_date"])


def build_weekly_profile(mentions: DataFrame) -> DataFrame:
    """Count each ticker's mentions per hour of the day, with one column per weekday."""
    is_valid = (
        col("ticker").isNotNull()
        & col("hour").between(0, 23)
        & col("day").between(1, 7)
    )
    weekday_cols = [name.lower() for name in WEEKDAYS]
    weekday_counts = (
        count_if(col("day") == day).alias(name)
        for day, name in enumerate(weekday_cols, start=1)
    )
    totals = (
        mentions.where(is_valid)
        .groupBy("ticker", "hour")
        .agg(*weekday_counts, *aggregate_totals())
    )
    return totals.select("ticker", "hour", *weekday_cols, "mention_count", mean_score())


def compute_daily_correlation(
    mentions: DataFrame, symbols: Collection[str], min_days: int = 7
) -> DataFrame:
    """Compute the Pearson correlation of daily mean scores for symbol pairs sharing at least ``min_days`` dates.

    Only the given symbols are paired, so each date's group is bounded by the watchlist size. The moments use
    integer arithmetic to distinguish a constant series, whose correlation is null, from a nearly constant one.
    """
    watchlist_mentions = mentions.where(col("ticker").isin(list(symbols))).dropna(
        subset="sentiment_score"
    )
    ticker_mean = struct("ticker", mean_thousandths().alias("mean"))
    by_date = aggregate_ticker_totals(watchlist_mentions, ["event_date"]).groupBy(
        "event_date"
    )
    pairs = explode_pairs(
        by_date.agg(sort_array(collect_list(ticker_mean)).alias("values")),
        "values",
        "a",
        "b",
    )
    x, y = col("a.mean"), col("b.mean")
    day_count = F.count("*")

    def co_moment(left: Column, right: Column) -> Column:
        return (day_count * F.sum(left * right) - F.sum(left) * F.sum(right)).cast(
            "double"
        )

    correlation = try_divide(co_moment(x, y), sqrt(co_moment(x, x) * co_moment(y, y)))
    return (
        pairs.groupBy(
            col("a.ticker").alias("ticker_a"), col("b.ticker").alias("ticker_b")
        )
        .agg(
            day_count.cast("int").alias("shared_days"),
            F.round(correlation, 6).alias("correlation"),
        )
        .where(col("shared_days") >= min_days)
    )
