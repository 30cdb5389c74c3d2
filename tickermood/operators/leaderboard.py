"""Leaderboards of the most mentioned tickers and their sentiment. Sentiment never affects a rank.

Every leaderboard aggregates mentions per ticker first, so ranking never runs on individual mentions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    first,
    format_string,
    lead,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.scores import (
    TOTALS_COLUMNS,
    mean_score,
    aggregate_totals,
    sentiment_class,
)
from tickermood.functions.tags import tickers
from tickermood.functions.times import parse_created_at, local_date, get_period
from tickermood.operators.keys import PERIOD_COLUMNS
from tickermood.operators.ranking import get_global_top_k, get_top_k_per_group
from tickermood.workspace import materialize

BOARD_SIZE = 10

# RGB bar colour for each sentiment class, and the opacity of the bar's border and fill.
CLASS_COLOURS = {
    "positive": "0, 255, 0",
    "negative": "255, 0, 0",
    "neutral": "202, 179, 136",
}
BORDER_OPACITY = "1"
BACKGROUND_OPACITY = "0.2"


def _count_desc_order(count_col: str = "mention_count") -> list[Column]:
    return [-col(count_col), col("ticker")]


def _board_entry_columns() -> list[Column | str]:
    """Return the leaderboard columns derived from a ticker's totals."""
    return [
        "ticker",
        "mention_count",
        mean_score(),
        sentiment_class(mean_score()).alias("sentiment_class"),
    ]


def aggregate_ticker_totals(
    mentions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate totals by ``group_cols`` and ticker, dropping rows with a null in any of them."""
    return (
        mentions.dropna(subset=[*group_cols, "ticker"])
        .groupBy(*group_cols, "ticker")
        .agg(*aggregate_totals())
    )


def leaderboard(mentions: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Return the most mentioned tickers across all rows, breaking ties by ticker."""
    return get_global_top_k(
        aggregate_ticker_totals(mentions), _count_desc_order(), size
    ).select("rank", *_board_entry_columns())


def build_boards_from_totals(totals: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Build a leaderboard for each period from totals per period and ticker."""
    return get_top_k_per_group(
        totals, PERIOD_COLUMNS, _count_desc_order(), size
    ).select(*PERIOD_COLUMNS, "rank", *_board_entry_columns())


def build_period_boards(mentions: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Build a leaderboard for each period in the store."""
    return build_boards_from_totals(
        aggregate_ticker_totals(mentions, PERIOD_COLUMNS), size
    )


def build_chart_payload(board: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Convert a leaderboard to bar chart data: one row per group, with five parallel arrays in rank order."""
    rgb_map = create_map(
        *(lit(part) for entry in CLASS_COLOURS.items() for part in entry)
    )

    def build_colours(opacity: str) -> Column:
        return transform(
            "bars.sentiment_class",
            lambda name: format_string(f"rgba(%s, {opacity})", rgb_map[name]),
        )

    bar = struct("rank", "ticker", "mean_score", "mention_count", "sentiment_class")
    bars = sort_array(collect_list(when(col("rank").isNotNull(), bar))).alias("bars")
    return (
        board.groupBy(*group_cols)
        .agg(bars)
        .select(
            *group_cols,
            col("bars.ticker").alias("ticker"),
            col("bars.mean_score").alias("sentiment_score"),
            col("bars.mention_count").alias("count"),
            build_colours(BORDER_OPACITY).alias("border_colour"),
            build_colours(BACKGROUND_OPACITY).alias("background_colour"),
        )
    )


def count_sentiment_classes(mentions: DataFrame) -> DataFrame:
    """Return metrics per period and ticker, including the number of scores in each sentiment class."""
    score_class = when(
        col("sentiment_score").isNotNull(), sentiment_class("sentiment_score")
    )
    counts = {
        f"{name}_count": count_if(score_class == name)
        for name in ("positive", "negative", "neutral")
    }
    grouped = mentions.dropna(subset="ticker").groupBy(*PERIOD_COLUMNS, "ticker")
    totals = grouped.agg(
        *aggregate_totals(), *(count.alias(name) for name, count in counts.items())
    )
    return totals.select(*PERIOD_COLUMNS, *_board_entry_columns(), *counts)


def compute_board_confidence(
    mentions: DataFrame, confidence: float = 0.95, size: int = BOARD_SIZE
) -> DataFrame:
    """Build each period's leaderboard with a ``margin`` of error for each mean, assuming independent scores.

    The margin is valid for any sample size and any distribution of scores in [-1, 1]. It is the smaller of
    Hoeffding's bound and the empirical Bernstein bound of Maurer and Pontil (2009), each at half the
    significance level. A class is ``settled`` if it is the same across the whole confidence interval.
    """
    count = nullif(F.count("sentiment_score"), lit(0))
    alpha = (1 - confidence) / 2
    hoeffding = sqrt(2 * math.log(2 / alpha) / count)
    variance_term = sqrt(2 * math.log(4 / alpha) * var_samp("sentiment_score") / count)
    bernstein = variance_term + try_divide(lit(14 / 3 * math.log(4 / alpha)), count - 1)
    margin = least(hoeffding, bernstein).alias("margin")
    totals = (
        mentions.dropna(subset="ticker")
        .groupBy(*PERIOD_COLUMNS, "ticker")
        .agg(*aggregate_totals(), margin)
    )
    boards = get_top_k_per_group(
        totals, PERIOD_COLUMNS, _count_desc_order(), size
    ).select(*PERIOD_COLUMNS, "rank", *_board_entry_columns(), "margin")
    lower = col("mean_score") - col("margin")
    upper = col("mean_score") + col("margin")
    return boards.withColumn(
        "settled",
        lower.isNotNull() & (sentiment_class(lower) == sentiment_class(upper)),
    )


def _rank_by_date(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank all tickers within each date. Each window has one row per ticker, regardless of mention volume."""
    return counts.withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy("event_date").orderBy(_count_desc_order(count_col))
        ),
    )


def build_daily_boards(mentions: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Build a leaderboard per date with each ticker's previous-day rank, even if outside the top ``size``."""
    ranked = _rank_by_date(
        aggregate_ticker_totals(mentions, ["event_date"]), "mention_count", "rank"
    )
    previous_day_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    with_previous = ranked.withColumn(
        "previous_rank", first("rank").over(previous_day_window)
    )
    return with_previous.where(col("rank") <= size).select(
        "event_date", "rank", *_board_entry_columns(), "previous_rank"
    )


def build_hourly_snapshots(mentions: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Build a cumulative snapshot of each date's leaderboard at the end of every hour."""
    hourly = aggregate_ticker_totals(
        mentions.where(col("hour").between(0, 23)), ["event_date", "hour"]
    )
    intraday_window = Window.partitionBy("event_date", "ticker").orderBy("hour")
    running_totals = hourly.withColumns(
        {
            **{name: F.sum(name).over(intraday_window) for name in TOTALS_COLUMNS},
            "holds_until": lead("hour", default=24).over(intraday_window) - 1,
        }
    )
    forward_filled = running_totals.withColumn(
        "hour", explode(sequence("hour", "holds_until"))
    )
    boards = get_top_k_per_group(
        forward_filled, ["event_date", "hour"], _count_desc_order(), size
    )
    return boards.select(
        "event_date", "hour", "rank", "ticker", "mention_count", mean_score()
    )


def build_local_day_boards(
    posts: DataFrame, timezone: str, size: int = BOARD_SIZE
) -> DataFrame:
    """Return the top tickers by post count for each local date in ``timezone``."""
    post_date = local_date(parse_created_at(col("created_at")), timezone)
    dated_posts = posts.select(
        evaluate_once(post_date).alias("local_date"), "text"
    ).dropna(subset="local_date")
    mentions = dated_posts.select(
        "local_date", explode(tickers(col("text"))).alias("ticker")
    )
    counts = mentions.groupBy("local_date", "ticker").agg(
        F.count("*").alias("post_count")
    )
    boards = get_top_k_per_group(
        counts, ["local_date"], _count_desc_order("post_count"), size
    )
    return boards.select("local_date", "rank", "ticker", "post_count")


def compare_pooled_and_daily_boards(
    mentions: DataFrame, size: int = BOARD_SIZE
) -> DataFrame:
    """Compare the period-to-date leaderboard shown at the end of each date with that date's own ranking."""
    valid_mentions = mentions.dropna(subset=["ticker", "event_date"])
    counts = materialize(
        valid_mentions.groupBy(*PERIOD_COLUMNS, "event_date", "ticker").count()
    )
    daily_counts = counts.groupBy("event_date", "ticker").agg(
        F.sum("count").alias("own_count")
    )
    dates = (
        counts.select("event_date")
        .distinct()
        .withColumns(get_period(col("event_date")))
    )
    # A period has at most five dates, which bounds the fan-out of this join.
    pooled_counts = (
        counts.withColumnRenamed("event_date", "posted_on")
        .join(dates, list(PERIOD_COLUMNS))
        .where(col("posted_on") <= col("event_date"))
        .groupBy("event_date", "ticker")
        .agg(F.sum("count").alias("shown_count"))
    )
    pooled_boards = get_top_k_per_group(
        pooled_counts,
        ["event_date"],
        _count_desc_order("shown_count"),
        size,
        name="shown_rank",
    )
    joined = pooled_boards.join(
        _rank_by_date(daily_counts, "own_count", "own_rank"),
        ["event_date", "ticker"],
        "left",
    )
    own_count = coalesce("own_count", lit(0)).alias("own_count")
    return joined.select(
        "event_date", "shown_rank", "ticker", "shown_count", own_count, "own_rank"
    )
