"""Ticker co-occurrence: pairs and association rules.

A *basket* is the set of tickers mentioned in one post. Pairs are generated within each basket, never by a
self-join of posts. Identical baskets are aggregated first, so duplicate posts are expanded only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from tickermood.functions.expressions import evaluate_once
from tickermood.functions.tags import tickers
from tickermood.operators.joins import lookup_join, get_shuffle_parallelism
from tickermood.workspace import materialize, materialize_measured

# Pair generation is distributed across tasks for baskets with more tickers than this.
WIDE_BASKET_THRESHOLD = 64


def _after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, col(index_col) + 2, size(array_col))


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str, spread: bool = False
) -> DataFrame:
    """Explode ``array_col`` into one row per pair of an element and a later element.

    With ``spread``, rows are repartitioned between the two explodes to distribute the work across tasks.
    """
    exploded = df.select("*", posexplode(array_col).alias("_index", first_col))
    exploded = exploded.withColumn(array_col, _after(array_col, "_index"))
    if spread:
        exploded = exploded.repartition(
            get_shuffle_parallelism(df.sparkSession), *exploded.columns
        )
    return exploded.withColumn(second_col, explode(array_col)).drop(array_col, "_index")


@dataclass(frozen=True)
class Baskets:
    """The distinct baskets in a set of posts, materialized as ``(basket_id, tickers, posts)``."""

    table: DataFrame
    post_count: int
    widest: int

    @classmethod
    def of(cls, posts: DataFrame) -> Baskets:
        """Extract, count and materialize the baskets from the ``text`` column of ``posts``."""
        post_tickers = posts.select(
            evaluate_once(tickers(col("text"))).alias("tickers")
        ).where(size("tickers") > 0)
        basket_counts = post_tickers.groupBy("tickers").agg(count("*").alias("posts"))
        table, metrics = materialize_measured(
            basket_counts.withColumn("basket_id", monotonically_increasing_id()),
            post_count=F.sum("posts"),
            widest=F.max(size("tickers")),
        )
        return cls(table, metrics["post_count"] or 0, metrics["widest"] or 0)

    def pair_up(self, df: DataFrame, first_col: str, second_col: str) -> DataFrame:
        """Apply :func:`explode_pairs` to a ``tickers`` column containing these baskets or subsets of them."""
        if self.widest <= WIDE_BASKET_THRESHOLD:
            return explode_pairs(df, "tickers", first_col, second_col)
        is_wide = size("tickers") > WIDE_BASKET_THRESHOLD
        wide_pairs = explode_pairs(
            df.where(is_wide), "tickers", first_col, second_col, spread=True
        )
        return explode_pairs(
            df.where(~is_wide), "tickers", first_col, second_col
        ).unionByName(wide_pairs)

    def pair_counts(self) -> DataFrame:
        """Return ``(ticker_a, ticker_b, pair_count)`` for co-mentioned tickers, where ``ticker_a < ticker_b``."""
        pairs = self.pair_up(
            self.table.select("tickers", "posts"), "ticker_a", "ticker_b"
        )
        return pairs.groupBy("ticker_a", "ticker_b").agg(
            F.sum("posts").alias("pair_count")
        )

    def with_post_count(
        self, df: DataFrame, ticker_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the number of posts that mention the ticker in ``ticker_col``."""
        exploded = self.table.select(explode("tickers").alias(ticker_col), "posts")
        return lookup_join(
            df,
            exploded.groupBy(ticker_col).agg(F.sum("posts").alias(output_col)),
            [ticker_col],
        )


def compute_co_mentions(baskets: Baskets) -> DataFrame:
    """Compute each pair's co-mention count, number of posts mentioning ``either`` ticker, Jaccard index and lift."""
    pairs = baskets.with_post_count(baskets.pair_counts(), "ticker_a", "posts_a")
    pairs = baskets.with_post_count(pairs, "ticker_b", "posts_b")
    pair_count = col("pair_count")
    count_a = col("posts_a")
    count_b = col("posts_b")
    return pairs.select(
        "ticker_a",
        "ticker_b",
        "pair_count",
        (count_a + count_b - pair_count).alias("either"),
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
        (
            pair_count * float(baskets.post_count) / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def find_strong_pairs(
    baskets: Baskets, min_posts: int = 2, min_percent: int = 2
) -> DataFrame:
    """Return pairs with at least ``min_posts`` co-mentions and a Jaccard index of at least ``min_percent`` percent."""
    pair_count = col("pair_count")
    is_strong = (pair_count >= min_posts) & (
        pair_count * 100 >= col("either") * min_percent
    )
    return compute_co_mentions(baskets).where(is_strong).select("ticker_a", "ticker_b")


def mine_association_rules(
    baskets: Baskets, min_posts: int = 2, support_divisor: int = 10_000
) -> DataFrame:
    """Mine association rules of the form ``{a, b} -> c``, three for each frequent triple.

    An itemset is frequent if it appears in at least ``min_posts`` posts and ``1 / support_divisor`` of the posts.
    A triple can only be frequent if its pairs are (the Apriori property), so pruning infrequent pairs is safe.
    """
    is_frequent = col("support") >= max(
        min_posts, -(-baskets.post_count // support_divisor)
    )
    frequent_pairs = materialize(
        baskets.pair_counts().toDF("ticker_a", "ticker_b", "support").where(is_frequent)
    )

    def explode_frequent_pairs(
        df: DataFrame, first_col: str, second_col: str
    ) -> DataFrame:
        pair_keys = frequent_pairs.drop("support").toDF(first_col, second_col)
        return lookup_join(
            baskets.pair_up(df, first_col, second_col),
            pair_keys,
            [first_col, second_col],
            "left_semi",
        )

    prefix_extensions = (
        explode_frequent_pairs(
            baskets.table.where(size("tickers") >= 3), "x", "partner"
        )
        .groupBy("basket_id", "posts", "x")
        .agg(sort_array(collect_list("partner")).alias("tickers"))
    )
    triples = (
        explode_frequent_pairs(prefix_extensions, "y", "z")
        .groupBy("x", "y", "z")
        .agg(F.sum("posts").alias("support"))
    )

    def build_rule(first_col: str, second_col: str, consequent_col: str) -> Column:
        fields = {
            "ticker_a": first_col,
            "ticker_b": second_col,
            "consequent": consequent_col,
        }
        return struct(*(col(column).alias(field) for field, column in fields.items()))

    rule_cols = inline(
        array(
            build_rule("y", "z", "x"),
            build_rule("x", "z", "y"),
            build_rule("x", "y", "z"),
        )
    )
    rules = triples.where(is_frequent).select(rule_cols, "support")
    rules = lookup_join(
        rules,
        frequent_pairs.withColumnRenamed("support", "given"),
        ["ticker_a", "ticker_b"],
    )
    confidence = col("support") / col("given")
    return baskets.with_post_count(rules, "consequent", "consequent_posts").select(
        "ticker_a",
        "ticker_b",
        "consequent",
        "support",
        confidence.alias("confidence"),
        (confidence * baskets.post_count / col("consequent_posts")).alias("lift"),
    )
