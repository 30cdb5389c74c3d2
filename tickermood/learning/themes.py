"""Topic discovery for stored posts.

Individual posts are too short for topic modelling, so word counts are aggregated by ticker. These form a
bipartite ticker-word graph, in which a *theme* is a community: words shared by the same tickers. The number
of themes is inferred. Posts are scanned twice regardless of iteration count, and the vocabulary is never
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    log2,
    lower,
    mode,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tickermood.functions.scores import (
    TOTALS_COLUMNS,
    mean_score,
    aggregate_totals,
    sentiment_class,
    merge_totals,
)
from tickermood.functions.text import words
from tickermood.graphs.communities import detect_communities
from tickermood.operators.joins import lookup_join
from tickermood.operators.ranking import get_top_k_per_group
from tickermood.workspace import materialize, materialize_measured

# A word is distinctive if two occurrences share a ticker at least this many times as often as by chance.
MIN_CONCENTRATION = 2.0
# Pseudo-count added to each ticker's word total to downweight chance matches in small samples.
_PRIOR_POOL_SIZE = 200


def _select_distinctive_words(
    ticker_word_counts: DataFrame, total_count: int, min_texts: int
) -> DataFrame:
    """Return ticker-specific words and their ``count``, excluding evenly spread stop words and sentiment words."""
    ticker_totals = ticker_word_counts.groupBy("ticker").agg(
        (F.sum("count") + _PRIOR_POOL_SIZE).alias("size")
    )
    count = col("count").cast("double")
    weighted_pair_count = F.sum(count * (count - 1) * total_count / col("size")).alias(
        "coincidences"
    )
    word_stats = (
        lookup_join(ticker_word_counts, ticker_totals, ["ticker"])
        .groupBy("word")
        .agg(F.sum("count").alias("count"), weighted_pair_count)
    )
    distinctive_words = word_stats.where(
        (count >= min_texts)
        & (col("coincidences") >= MIN_CONCENTRATION * count * (count - 1))
    )
    symbols = ticker_totals.select(lower("ticker").alias("word"))
    return materialize(
        distinctive_words.join(symbols, "word", "left_anti").select("word", "count")
    )


def _assign_word_communities(
    ticker_word_counts: DataFrame, distinctive_words: DataFrame
) -> DataFrame:
    """Add each distinctive word's ``community``. Edge weights are log-scaled so no ticker dominates a theme."""
    # Words never contain spaces, so prefixing tickers with one prevents node ID collisions.
    edges = lookup_join(
        ticker_word_counts, distinctive_words.select("word"), ["word"], "left_semi"
    ).select(concat(lit(" "), "ticker"), "word", ceil(log2(col("count") + 1)))
    return materialize(
        distinctive_words.join(
            detect_communities(edges).select(col("node").alias("word"), "community"),
            "word",
        )
    )


def _get_top_items(
    counts: DataFrame, item_col: str, count_col: str, top_k: int
) -> DataFrame:
    """Return an array of the ``top_k`` items per community, ordered by descending count."""
    ranked = get_top_k_per_group(
        counts.dropna(subset=item_col),
        ["community"],
        [desc(count_col), item_col],
        top_k,
    )
    return ranked.groupBy("community").agg(
        sort_array(collect_list(struct("rank", item_col)))[item_col].alias(
            f"{item_col}s"
        )
    )


def discover_themes(
    mentions: DataFrame, top_k: int = 10, min_texts: int = 5
) -> DataFrame:
    """Return one row per theme, named after its most frequent word, with top words, top tickers and post metrics.

    Texts are deduplicated for training so that spam cannot dominate a theme, but duplicates still count in
    the metrics. Each post gets the most common theme among its distinctive words, or none if it has none.
    """
    text_totals = mentions.groupBy("ticker", "cleaned_tweet").agg(*aggregate_totals())
    unique_words = array_distinct(words(col("cleaned_tweet")))
    texts = materialize(
        text_totals.select(
            monotonically_increasing_id().alias("id"),
            "ticker",
            *TOTALS_COLUMNS,
            unique_words.alias("bag"),
        )
    )
    occurrences = texts.withColumn("word", explode("bag")).drop("bag")

    counts = occurrences.dropna(subset="ticker").groupBy("ticker", "word").count()
    ticker_word_counts, metrics = materialize_measured(counts, uses=F.sum("count"))
    word_communities = _assign_word_communities(
        ticker_word_counts,
        _select_distinctive_words(ticker_word_counts, metrics["uses"] or 0, min_texts),
    )

    by_text = lookup_join(
        occurrences, word_communities.drop("count"), ["word"]
    ).groupBy("id", "ticker", *TOTALS_COLUMNS)
    assignments = by_text.agg(mode("community", deterministic=True).alias("community"))
    totals = materialize(
        assignments.groupBy("community", "ticker").agg(*merge_totals())
    )
    return (
        totals.groupBy("community")
        .agg(*merge_totals())
        .join(_get_top_items(word_communities, "word", "count", top_k), "community")
        .join(
            _get_top_items(totals, "ticker", "mention_count", top_k),
            "community",
            "left",
        )
        .select(
            col("words")[0].alias("theme"),
            "words",
            coalesce("tickers", array()).alias("tickers"),
            "mention_count",
            mean_score(),
            sentiment_class(mean_score()).alias("sentiment_class"),
        )
    )
