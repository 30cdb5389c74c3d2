"""Learn sentiment weights for words in market posts from reader-assigned labels."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    stddev_samp,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tickermood.functions.emoji import EmojiNames
from tickermood.functions.expressions import json_literal, build_lookup, evaluate_once
from tickermood.functions.scores import CLASSES
from tickermood.functions.text import words
from tickermood.learning.blocks import BlockPartitioner
from tickermood.operators.enrich import clean_text
from tickermood.workspace import cached, materialize, materialize_measured

_WEIGHT_TOLERANCE = 0.002
# A block's matrix needs only four bytes per word, and larger blocks duplicate less of the vocabulary.
_BLOCK_WORDS = 1 << 22
# The preconditioner uses co-occurrences of words with a count of at least ratio * penalty, capped to the most frequent.
_COMMON_RATIO, _MAX_COMMON_WORDS = 100, 1024


@contextmanager
def _build_gram_operator(
    documents: DataFrame, vocabulary: DataFrame, blocks: BlockPartitioner
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes ``change = X.T @ X @ direction`` for the binary post-word matrix ``X``.

    Each block of posts is cached as a sparse matrix. A call shuffles only one value in and one value out per
    distinct word in a block, so the posts are shuffled once regardless of the number of calls.
    """

    def encode_block(posts: pa.Table) -> pa.Table:
        word_lists = posts["words"].combine_chunks()
        encoded_words = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().fill_null(0)
        arrays = {
            "words": encoded_words.dictionary,
            "slots": encoded_words.indices,
            "lengths": lengths,
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table({"block": posts["block"][:1], **list_columns})

    def multiply_block(matrix: pa.Table, vector: pa.Table) -> pa.Table:
        slots, lengths = (
            pc.list_flatten(matrix[name]).to_numpy() for name in ("slots", "lengths")
        )
        post_indices = np.repeat(np.arange(len(lengths)), lengths)
        vector_slots = vector["slot"].to_numpy()
        directions = np.zeros(slots.max(initial=0) + 1)
        directions[vector_slots] = vector["direction"].to_numpy()
        changes = np.bincount(
            slots, np.bincount(post_indices, directions[slots])[post_indices]
        )
        return pa.table(
            {
                "word": vector["word"],
                "change": pa.array(changes[vector_slots], pa.float64()),
            }
        )

    def apply_gram_operator(state: DataFrame) -> DataFrame:
        vectors = blocks.deal(
            word_slots.join(state.select("word", "direction"), "word")
        )
        cogrouped = matrices.groupBy("block").cogroup(vectors.groupBy("block"))
        changes = cogrouped.applyInArrow(multiply_block, "word string, change double")
        return changes.groupBy("word").agg(F.sum("change").alias("change"))

    by_block = blocks.deal(documents.select(blocks.of("seq"), "words")).groupBy("block")
    schema = "block bigint, words array<string>, slots array<int>, lengths array<int>"
    encoded = materialize(by_block.applyInArrow(encode_block, schema))
    block_words = encoded.select("block", posexplode("words").alias("slot", "word"))
    word_slots = materialize(block_words.join(vocabulary, "word", "left_semi"))
    with cached(
        blocks.deal(encoded.drop("words")).sortWithinPartitions("block")
    ) as matrices:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        matrices.count()
        yield apply_gram_operator


def _build_preconditioner(
    documents: DataFrame, vocabulary: DataFrame, penalty: float, size: int
) -> tuple[Column, np.ndarray]:
    """Return each ``word``'s rank among the common words (null otherwise) and the inverse of their submatrix.

    Without this, common words that co-occur, as in a fixed phrase, need more iterations as the corpus grows.
    """
    common_words = vocabulary.where(col("count") >= _COMMON_RATIO * penalty).orderBy(
        desc("count"), "word"
    )
    ranks = {
        row.word: rank for rank, row in enumerate(common_words.take(_MAX_COMMON_WORDS))
    }
    get_rank = build_lookup(ranks, "int")
    cooccurrence = np.zeros((len(ranks), len(ranks)))
    ranks_df = documents.select(
        evaluate_once(array_compact(transform("words", get_rank))).alias("ranks")
    )
    pairs = ranks_df.select("ranks", explode("ranks").alias("one")).select(
        "one", explode("ranks").alias("other")
    )
    pair_counts = pairs.where("one <= other").groupBy("one", "other").count().toArrow()
    rows, cols, post_counts = (column.to_numpy() for column in pair_counts.columns)
    cooccurrence[rows, cols] = cooccurrence[cols, rows] = post_counts
    centred = (
        cooccurrence - np.outer(cooccurrence.diagonal(), cooccurrence.diagonal()) / size
    )
    # ``inv`` can deadlock in OpenBLAS once the process has forked, as it does to start Spark.
    return get_rank(col("word")), np.linalg.pinv(
        centred + penalty * np.eye(len(ranks)), hermitian=True
    )


def _fit_ridge(
    documents: DataFrame,
    start: DataFrame,
    product: Callable[[DataFrame], DataFrame],
    penalty: float,
    size: int,
) -> DataFrame:
    """Fit ridge regression by preconditioned conjugate gradient, with vectors in DataFrames to allow any vocabulary size.

    Centring eliminates the intercept. The penalty is a lower bound on the system's eigenvalues, so a
    residual norm of ``penalty`` times the tolerance bounds the error of every weight by the tolerance.
    """
    residual, direction, count, rank = map(
        col, ("residual", "direction", "count", "rank")
    )
    rank_expr, inverse = _build_preconditioner(documents, start, penalty, size)
    scaled_residual = when(
        rank.isNull(), residual / (count * (1 - count / size) + penalty)
    )

    def materialize_state(df: DataFrame) -> tuple[DataFrame, Column, float, float]:
        """Return the materialized state, preconditioned residual ``z``, energy ``r @ z`` and squared norm ``r @ r``."""
        materialized_df, metrics = materialize_measured(
            df,
            common=to_json(collect_list(when(rank.isNotNull(), array(rank, residual)))),
            energy=zeroifnull(F.sum(residual * scaled_residual)),
            error=F.sum(residual * residual),
        )
        common_residuals = np.array(
            [value for _, value in sorted(json.loads(metrics["common"]))]
        )
        solution = inverse @ common_residuals
        preconditioned = coalesce(
            scaled_residual, json_literal(solution.tolist(), "array<double>")[rank]
        )
        return (
            materialized_df,
            preconditioned,
            metrics["energy"] + float(common_residuals @ solution),
            metrics["error"],
        )

    state, descent, energy, error = materialize_state(
        start.withColumns({"rank": rank_expr, "weight": lit(0.0)})
    )
    state = state.withColumn("direction", descent)
    while error > (penalty * _WEIGHT_TOLERANCE) ** 2:
        product_df, sums = materialize_measured(
            state.join(product(state), "word"),
            mean_change=F.sum(count * direction) / size,
            curvature=F.sum(direction * (col("change") + penalty * direction)),
        )
        step_size = energy / (sums["curvature"] - size * sums["mean_change"] ** 2)
        hessian_product = (
            col("change") - count * sums["mean_change"] + penalty * direction
        )
        weight = col("weight") + step_size * direction
        updated_df = product_df.withColumns(
            {"weight": weight, "residual": residual - step_size * hessian_product}
        )
        previous_energy, (state, descent, energy, error) = energy, materialize_state(
            updated_df.drop("change")
        )
        state = state.withColumn(
            "direction", descent + energy / previous_energy * direction
        )
    return state.select("word", "weight")


def fit_word_weights(
    labelled_df: DataFrame,
    emoji: EmojiNames,
    lexicon: DataFrame,
    min_posts: int = 5,
    penalty: float = 10.0,
) -> DataFrame:
    """Return the fitted weight and lexicon valence of each word found in at least ``min_posts`` labelled posts.

    The weights come from a ridge regression of the labels, encoded as -1, 0 and 1, on binary bag-of-words features.
    """
    target = array_position(lit(list(CLASSES)), col("label")) - 2.0
    cleaned_df = labelled_df.withColumn(
        "text", evaluate_once(clean_text(col("text"), emoji))
    )
    distinct_words = array_distinct(words(col("text")))
    documents, post_stats = materialize_measured(
        cleaned_df.select("seq", target.alias("target"), distinct_words.alias("words")),
        size=F.count("*"),
        words=F.sum(array_size("words")),
        mean=zeroifnull(avg("target")),
        deviation=stddev_samp("target"),
    )
    by_word = documents.select("target", explode("words").alias("word")).groupBy("word")
    counts = by_word.agg(
        F.count("*").alias("count"),
        F.sum(col("target") - post_stats["mean"]).alias("residual"),
    )
    frequent_words = counts.where(col("count") >= min_posts)
    initial_state, vocabulary_stats = materialize_measured(
        frequent_words, size=F.count("*")
    )
    vocabulary = initial_state.drop("residual")
    if not vocabulary_stats["size"] or not post_stats["deviation"]:
        weights = vocabulary.select("word", lit(0.0).alias("weight"))
    else:
        blocks = BlockPartitioner.holding(
            labelled_df.sparkSession,
            post_stats["words"] + post_stats["size"],
            _BLOCK_WORDS,
        )
        with _build_gram_operator(documents, vocabulary, blocks) as gram_operator:
            weights = _fit_ridge(
                documents, initial_state, gram_operator, penalty, post_stats["size"]
            )
    valences = lexicon.select(
        col("token").alias("word"), col("valence").alias("lexicon_valence")
    )
    return (
        vocabulary.withColumnRenamed("count", "post_count")
        .join(weights, "word")
        .join(valences, "word", "left")
    )
