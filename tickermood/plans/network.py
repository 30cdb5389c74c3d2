"""Graph and association queries over ticker co-mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.graphs.centrality import page_rank
from tickermood.graphs.communities import detect_communities
from tickermood.graphs.components import find_connected_components
from tickermood.operators import pairs
from tickermood.sources.datasets import read_table


def _load_baskets(spark: SparkSession, data_dir: str) -> pairs.Baskets:
    return pairs.Baskets.of(read_table(spark, data_dir, "posts"))


def co_mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-mention count, Jaccard similarity and lift for each ticker pair."""
    return pairs.compute_co_mentions(_load_baskets(spark, data_dir)).drop("either")


def ticker_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form {A, B} -> C from the tickers in each post."""
    return pairs.mine_association_rules(_load_baskets(spark, data_dir))


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's PageRank in the co-mention graph."""
    return page_rank(_load_baskets(spark, data_dir).pair_counts()).withColumnRenamed(
        "node", "ticker"
    )


def ticker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly co-mentioned tickers, such as baskets promoted together."""
    return find_connected_components(
        pairs.find_strong_pairs(_load_baskets(spark, data_dir))
    ).withColumnRenamed("node", "ticker")


def ticker_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticker communities in the co-mention graph."""
    return detect_communities(
        _load_baskets(spark, data_dir).pair_counts()
    ).withColumnRenamed("node", "ticker")
