"""Multinomial naive Bayes with counts stored in tables, so the vocabulary never needs truncating."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
)

from tickermood.functions.expressions import build_lookup
from tickermood.learning.blocks import WORDS_PER_BLOCK, BlockPartitioner
from tickermood.operators.joins import lookup_join
from tickermood.workspace import materialize, materialize_measured

# The class list is embedded in a Spark expression. Exceeding this limit raises an error.
MAX_CLASSES = 100_000

# Log counts are summed in fixed point with this unit, so summation order cannot change a prediction.
_FIXED_POINT_UNIT = 2.0**-30
# Limits on the number of (word, class) pairs per block and per scoring batch.
_PAIRS_PER_BLOCK = 1 << 28
_PAIRS_AT_ONCE = 1 << 18
_COUNT_SCHEMA = "word string, label string, uses bigint"
_CLASS_SCHEMA = "label string, examples bigint, words bigint"
_PREDICTION_SCHEMA = "_text binary, predicted string, probability double"


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def _build_scorer(
    labels: list[str], log_priors: np.ndarray, log_denominators: np.ndarray
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that classifies a block of texts from the sparse per-class log counts of its words."""
    batch_size = _PAIRS_AT_ONCE // len(labels)

    def score_block(texts: pa.Table, model: pa.Table) -> pa.Table:
        class_indices, weights = (
            pc.list_flatten(model[name]).to_numpy() for name in ("indexes", "weights")
        )
        classes_per_word = pc.list_value_length(model["indexes"]).to_numpy()
        word_lists = texts["words"].combine_chunks()
        end_offsets = classes_per_word.cumsum()
        word_indices = pc.index_in(word_lists.flatten(), model["word"].combine_chunks())
        row_indices = (
            word_lists.value_parent_indices().filter(word_indices.is_valid()).to_numpy()
        )
        word_indices = word_indices.drop_null().to_numpy()
        row_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))

        best_classes = np.zeros(len(texts), np.int64)
        normalizers = np.zeros(len(texts))
        for row_start in range(0, len(texts), batch_size):
            row_end = min(row_start + batch_size, len(texts))
            log_count_sums = np.zeros((row_end - row_start, len(labels)), np.int64)
            for word_start in range(
                row_offsets[row_start], row_offsets[row_end], batch_size
            ):
                batch = slice(
                    word_start, min(word_start + batch_size, row_offsets[row_end])
                )
                lengths = classes_per_word[word_indices[batch]]
                entry_indices = (
                    end_offsets[word_indices[batch]] - lengths.cumsum()
                ).repeat(lengths) + np.arange(lengths.sum())
                flat_indices = ((row_indices[batch] - row_start) * len(labels)).repeat(
                    lengths
                ) + class_indices[entry_indices]
                np.add.at(log_count_sums.ravel(), flat_indices, weights[entry_indices])
            logits = (
                log_priors
                + log_count_sums * _FIXED_POINT_UNIT
                - np.outer(
                    np.diff(row_offsets[row_start : row_end + 1]), log_denominators
                )
            )
            best_classes[row_start:row_end] = logits.argmax(axis=1)
            normalizers[row_start:row_end] = np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).cumsum(axis=1)[:, -1]
        return pa.table(
            {
                "_text": texts["_text"],
                "predicted": pa.array(labels).take(best_classes),
                "probability": 1 / normalizers,
            }
        )

    return score_block


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes model with add-one smoothing, stored in ``<path>/counts`` and ``<path>/classes``."""

    spark: SparkSession
    path: str

    @classmethod
    def fit(cls, examples: DataFrame, path: str) -> NaiveBayes:
        """Train on ``(label, text)`` examples and write the word and class counts to a new directory."""
        tokenized = materialize(
            examples.select("label", _words(col("text")).alias("words"))
        )
        by_word_and_label = tokenized.select(
            explode("words").alias("word"), "label"
        ).groupBy("word", "label")
        by_word_and_label.agg(count("*").alias("uses")).write.parquet(f"{path}/counts")
        class_stats = tokenized.groupBy("label").agg(
            count("*").alias("examples"), F.sum(size("words")).alias("words")
        )
        class_stats.write.parquet(f"{path}/classes")
        return cls(examples.sparkSession, path)

    def classify(self, posts: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and ``probability`` for each ``text``, or nulls if the training set was empty.

        Each distinct text is scored once, and ties go to the first label in alphabetical order.
        """
        classes = sorted(
            self.spark.read.schema(_CLASS_SCHEMA)
            .parquet(f"{self.path}/classes")
            .take(MAX_CLASSES + 1)
        )
        if len(classes) > MAX_CLASSES:
            raise ValueError(f"a model may have at most {MAX_CLASSES} classes")
        if not classes:
            return posts.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS probability"
            )
        counts = self.spark.read.schema(_COUNT_SCHEMA).parquet(f"{self.path}/counts")
        vocab_size = max(counts.select("word").distinct().count(), 1)
        log_priors = np.array([math.log(row.examples) for row in classes])
        log_denominators = np.array(
            [math.log(row.words + vocab_size) for row in classes]
        )
        labels = [row.label for row in classes]

        hashed_posts = posts.withColumn("_text", unhex(sha2("text", 256)))
        distinct_texts = hashed_posts.select("_text", "text").dropna().distinct()
        texts, metrics = materialize_measured(
            distinct_texts.select("_text", _words(col("text")).alias("words")),
            words=F.sum(size("words") + 1),
        )
        partitioner = BlockPartitioner.holding(
            self.spark,
            metrics["words"] or 0,
            min(WORDS_PER_BLOCK, _PAIRS_PER_BLOCK // len(labels)),
        )
        block_words = texts.select(
            partitioner.of("_text"), explode("words").alias("word")
        ).distinct()
        block_weights = partitioner.deal(
            block_words.join(self._weights(counts, labels), "word")
        ).groupBy("block")
        cogrouped = (
            partitioner.deal(texts.select(partitioner.of("_text"), "_text", "words"))
            .groupBy("block")
            .cogroup(block_weights)
        )
        predictions = materialize(
            cogrouped.applyInArrow(
                _build_scorer(labels, log_priors, log_denominators), _PREDICTION_SCHEMA
            )
        )
        return lookup_join(hashed_posts, predictions, ["_text"]).select(
            *posts.columns, "predicted", "probability"
        )

    @staticmethod
    def _weights(counts: DataFrame, labels: list[str]) -> DataFrame:
        """Return a sparse vector per word: class ``indexes`` and their fixed-point log counts as ``weights``."""
        class_index = build_lookup(
            {label: index for index, label in enumerate(labels)}, "int"
        )(col("label")).alias("index")
        weight = F.round(log1p("uses") / _FIXED_POINT_UNIT).cast("long").alias("weight")
        word_weights = counts.groupBy("word").agg(
            collect_list(struct(class_index, weight)).alias("seen")
        )
        return word_weights.select(
            "word",
            col("seen.index").alias("indexes"),
            col("seen.weight").alias("weights"),
        )
