"""Ticker activity models: hourly profile clustering and week-ahead mention forecasts."""

from __future__ import annotations

from statistics import fmean

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    lead,
    lit,
    median,
    row_number,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from tickermood.functions.expressions import json_literal
from tickermood.workspace import cached, materialize_measured

_PROFILES_PER_TASK = 20_000
_SEEDS = range(20)
_MAX_ITERATIONS = 1000
_DAYS_PER_WEEK = 7
# Cap a ticker's highest daily count at this multiple of its second highest (taken as 1 if there is none).
_SPIKE_FACTOR = 3


def _fit_centroids(
    profiles: DataFrame, profile_count: int, num_clusters: int
) -> list[list[float]]:
    """Fit k-means to convergence and return the centroids, retrying with a new seed if a cluster is empty."""
    weighted_profiles = profiles.groupBy("profile").agg(count("*").alias("tickers"))
    # K-means initialization samples each partition, so partitioning must depend only on the data.
    partitioned = weighted_profiles.repartition(
        profile_count // _PROFILES_PER_TASK + 2, "profile"
    ).sortWithinPartitions("profile")
    with cached(
        partitioned.withColumn("features", array_to_vector("profile"))
    ) as points:
        first_rows = points.select("profile").take(num_clusters + 1)
        if len(first_rows) <= num_clusters:
            return sorted(row.profile for row in first_rows)
        for seed in _SEEDS:
            kmeans = KMeans(
                k=num_clusters,
                weightCol="tickers",
                initSteps=5,
                maxIter=_MAX_ITERATIONS,
                tol=0.0,
                seed=seed,
            )
            model = kmeans.fit(points)
            if model.summary.numIter >= _MAX_ITERATIONS:
                raise RuntimeError(
                    f"k-means did not come to rest in {_MAX_ITERATIONS} steps"
                )
            if all(model.summary.clusterSizes):
                return sorted(
                    centroid.round(9).tolist() for centroid in model.clusterCenters()
                )
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty with every seed"
    )


def cluster_by_hourly_profile(
    mentions: DataFrame, num_clusters: int = 4, min_mentions: int = 10
) -> DataFrame:
    """Cluster tickers by *profile*: the distribution of their mentions over the 24 hours of the day."""
    valid_mentions = mentions.where(
        col("ticker").isNotNull() & col("hour").between(0, 23)
    )
    hourly_shares = array(
        *(count_if(col("hour") == hour) / count("*") for hour in range(24))
    )
    ticker_stats = valid_mentions.groupBy("ticker").agg(
        count("*").alias("mention_count"), hourly_shares.alias("profile")
    )
    profiles, metrics = materialize_measured(
        ticker_stats.where(col("mention_count") >= min_mentions), size=count("*")
    )

    def compute_cluster_distance(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    centroids = json_literal(
        _fit_centroids(profiles, metrics["size"], num_clusters), "array<array<double>>"
    )
    assignments = profiles.withColumn(
        "nearest", array_min(transform(centroids, compute_cluster_distance))
    )
    return assignments.select(
        "ticker", "mention_count", "nearest.cluster", "nearest.distance"
    )


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Compute market-wide day-of-week seasonality factors relative to an average day, starting with Monday.

    Uses each weekday's median daily count so that a one-off spike is not mistaken for seasonality.
    """
    daily_totals = history.groupBy("event_date").agg(F.sum("count").alias("count"))
    weekday_medians = dict(
        daily_totals.groupBy(F.weekday("event_date")).agg(median("count")).collect()
    )
    mean_level = fmean(weekday_medians.values()) if weekday_medians else 1.0
    return [
        weekday_medians.get(weekday, mean_level) / mean_level
        for weekday in range(_DAYS_PER_WEEK)
    ]


def _compute_spike_excess() -> Column:
    """Return the amount by which a ticker's peak daily count exceeds the spike cap, or zero for other rows."""
    count_desc_window = Window.partitionBy("ticker").orderBy(
        desc("count"), "event_date"
    )
    excess = col("count") - _SPIKE_FACTOR * lead("count", default=1).over(
        count_desc_window
    )
    return when(
        (row_number().over(count_desc_window) == 1) & (excess > 0), excess
    ).otherwise(0)


def backtest_week(mentions: DataFrame) -> DataFrame:
    """Forecast each ticker's daily mentions for the last seven days of data from the preceding history.

    ``baseline`` is the ticker's mean daily count. ``forecast`` caps a one-off spike if there is more than a
    week of history and applies market-wide weekly seasonality, since most tickers are too sparse to
    estimate their own.
    """
    counts = (
        mentions.dropna(subset=["ticker", "event_date"])
        .groupBy("ticker", "event_date")
        .count()
    )
    epoch_day = unix_date("event_date")
    daily_counts, date_range = materialize_measured(
        counts, first=F.min(epoch_day), last=F.max(epoch_day)
    )
    first_day = date_range["first"] or 0
    week_start = (date_range["last"] or 0) - _DAYS_PER_WEEK + 1

    history = daily_counts.where(epoch_day < week_start)
    history_days = max(week_start - first_day, 1)
    capped = history.withColumn(
        "ordinary",
        col("count")
        - (_compute_spike_excess() if history_days > _DAYS_PER_WEEK else 0),
    )
    levels = capped.groupBy("ticker").agg(
        (F.sum("count") / history_days).alias("baseline"),
        (F.sum("ordinary") / history_days).alias("level"),
    )
    forecast_dates = array(
        *(
            date_from_unix_date(lit(week_start + offset))
            for offset in range(_DAYS_PER_WEEK)
        )
    )
    weekday_factor = json_literal(_compute_weekday_factors(history), "array<double>")[
        F.weekday("event_date")
    ]
    return (
        levels.withColumn("event_date", explode(forecast_dates))
        .join(
            daily_counts.where(epoch_day >= week_start),
            ["ticker", "event_date"],
            "left",
        )
        .select(
            "ticker",
            "event_date",
            coalesce("count", lit(0)).alias("actual"),
            "baseline",
            (col("level") * weekday_factor).alias("forecast"),
        )
    )
