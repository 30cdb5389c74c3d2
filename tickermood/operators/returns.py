"""Lead-lag analysis: whether sentiment and mention volume lead stock returns or only coincide with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_set,
    count,
    covar_pop,
    explode,
    first,
    get,
    lit,
    posexplode,
    rank,
    sequence,
    sort_array,
    stddev_pop,
    try_divide,
)

from tickermood.functions.scores import mean_score, merge_totals
from tickermood.operators.leaderboard import aggregate_ticker_totals

_SERIES_KEY = ("period_start", "signal", "periods_ahead")


def compute_signal_correlations(
    mentions: DataFrame, prices: DataFrame, file_dates: DataFrame
) -> DataFrame:
    """Compute the Spearman correlation of sentiment and attention with same-period and next-period returns.

    A period runs from one of the ``file_dates`` to the next, and ``prices`` has ``(file_date, symbol, price)``.
    Mentions are pre-aggregated per date, and each ranking window has at most one row per listed symbol.
    """
    dates = file_dates.agg(sort_array(collect_set("file_date")).alias("dates"))
    periods = dates.select("dates", posexplode("dates").alias("period", "period_start"))
    next_start = get("dates", col("period") + 1)
    days = periods.select(
        "period",
        "period_start",
        explode(sequence("period_start", next_start - 1)).alias("date"),
    )

    def get_value_at_offset(column: str, offset: int) -> Column:
        return first(column).over(
            Window.partitionBy("ticker").orderBy("period").rangeBetween(offset, offset)
        )

    period_prices = prices.toDF("period_start", "ticker", "price").join(
        periods.drop("dates"), "period_start"
    )
    period_return = bround(
        (get_value_at_offset("price", 1) - col("price")) / col("price"), 6
    )
    returns = period_prices.select(
        "ticker", col("period").alias("later"), period_return.alias("return")
    ).dropna()

    daily = aggregate_ticker_totals(mentions, ["event_date"]).join(
        days, col("event_date") == col("date")
    )
    totals = daily.groupBy("period", "period_start", "ticker").agg(*merge_totals())
    attention = col("mention_count") / get_value_at_offset("mention_count", -1)
    totals = totals.withColumns({"sentiment": mean_score(), "attention": attention})
    signals = totals.unpivot(
        ["period", "period_start", "ticker"],
        ["sentiment", "attention"],
        "signal",
        "value",
    ).dropna()
    with_horizons = signals.withColumn("periods_ahead", explode(lit([0, 1])))
    joined = with_horizons.withColumn(
        "later", col("period") + col("periods_ahead")
    ).join(returns, ["ticker", "later"])

    def doubled_rank(column: str) -> Column:
        """Return twice the rank, averaging ties. Doubling keeps the average an integer."""
        rank_window = Window.partitionBy(*_SERIES_KEY).orderBy(column)
        return (rank().over(rank_window) + count("*").over(rank_window)).alias(column)

    ranked = joined.select(
        *_SERIES_KEY, doubled_rank("value"), doubled_rank("return")
    ).groupBy(*_SERIES_KEY)
    correlation = try_divide(
        covar_pop("value", "return"), stddev_pop("value") * stddev_pop("return")
    )
    correlations = ranked.agg(
        count("*").alias("symbol_count"), F.round(correlation, 6).alias("correlation")
    )
    return correlations.where(col("symbol_count") >= 3)
