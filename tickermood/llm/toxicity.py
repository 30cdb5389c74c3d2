"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Training first learns a lexicon from the labels, so the model adapts to the language of the corpus. Training
features are computed out of fold: each text uses a lexicon learned from the other folds. This prevents target
leakage, so the trees see how the lexicon performs on unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    length,
    pmod,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickermood.llm.arrays import matrix_to_list_array
from tickermood.llm.frames import select_texts, text_or_empty
from tickermood.llm.tasks import Columns, map_partitions, ship_library, slice_batches
from tickermood.llm.toxicity_features import (
    INSULTS,
    Lexicon,
    extract_terms,
    extract_text_features,
    deobfuscate,
)
from tickermood.llm.words import count_pairs, split_words
from tickermood.workspace import staged

MAX_EXAMPLES = 30_000
NUM_FOLDS = 5
# Minimum lower confidence bound on P(toxic | term) for a term to enter the lexicon.
MIN_TERM_WEIGHT = 0.4
# Training fails above this limit to avoid shipping an oversized lexicon to the executors.
MAX_TERMS = 1_000_000

_CALIBRATION_FOLD = 0
_MIN_EXAMPLES_PER_LEAF = 5
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, a GBT classifier and a calibrator that maps raw scores to probabilities."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per row, with scores in [0, 1]. Null and empty texts score as having no words."""
        return self._scored(documents.select("doc_id", "text")).select(
            "document.doc_id", "score"
        )

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return (
            self._scored(documents).where(col("score") < threshold).select("document.*")
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        rows = [
            (tier, *entry)
            for tier, weights in self.lexicon._asdict().items()
            for entry in weights.items()
        ]
        terms = SparkSession.active().createDataFrame(
            rows, "tier string, term string, weight double"
        )
        terms.coalesce(1).write.parquet(f"{path}/lexicon")
        self.trees.save(f"{path}/trees")
        self.calibration.save(f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        terms = spark.read.parquet(f"{path}/lexicon").collect()
        return cls(
            Lexicon(
                *(
                    {row.term: row.weight for row in terms if row.tier == tier}
                    for tier in Lexicon._fields
                )
            ),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def _scored(self, documents: DataFrame) -> DataFrame:
        ship_library(documents.sparkSession)
        lexicon = self.lexicon

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return matrix_to_list_array(
                np.concatenate(
                    [extract_text_features(batch["text"], lexicon) for batch in batches]
                )
            )

        features_df = documents.select(
            struct("*").alias("document"),
            extract_features(text_or_empty()).alias("features"),
        )
        return self.calibration.transform(_with_raw_score(self.trees, features_df))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 15,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model from ``labels`` with columns ``(doc_id, toxic)``.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. Null labels and labels
    without a document are ignored, and a document with several labels is toxic if any of them is. Two seed
    examples, an empty text and a string of insults, ensure that training succeeds even without labels.
    """
    spark = documents.sparkSession
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") != 0).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = select_texts(documents).join(broadcast(sampled_labels), "doc_id")
    # Deduplicate so that each text counts once and cannot appear in two folds.
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with_folds = deduplicated.withColumn(
        "fold", pmod(xxhash64("text"), NUM_FOLDS).cast("int")
    )

    with staged(with_folds.sortWithinPartitions("fold", "text")) as examples:
        lexicons = _learn_lexicons(examples)

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for fold, batch in _split_by_fold(batches):
                yield [
                    batch["fold"],
                    batch["toxic"],
                    matrix_to_list_array(
                        extract_text_features(batch["text"], lexicons[fold])
                    ),
                ]

        schema = "fold int, label double, features array<double>"
        seed_features = extract_text_features(
            pa.array(["", " ".join(INSULTS)]), Lexicon({}, {})
        ).tolist()
        seed_rows = [
            {"fold": NUM_FOLDS, "label": label, "features": row}
            for label, row in enumerate(seed_features)
        ]
        seed_df = spark.createDataFrame(
            pa.Table.from_pylist(seed_rows * _MIN_EXAMPLES_PER_LEAF), schema
        )
        with staged(
            map_partitions(examples, featurize, schema).union(seed_df.coalesce(1))
        ) as features_df:
            features_df = features_df.coalesce(-(-max_examples // _EXAMPLES_PER_TASK))
            is_holdout = col("fold") == _CALIBRATION_FOLD
            classifier = GBTClassifier(
                maxIter=trees,
                maxDepth=max_depth,
                stepSize=0.2,
                maxBins=128,
                minInstancesPerNode=_MIN_EXAMPLES_PER_LEAF,
                seed=0,
            )
            model = classifier.fit(
                features_df.where(~is_holdout).withColumn(
                    "features", array_to_vector("features")
                )
            )
            return ToxicityModel(
                lexicons[NUM_FOLDS],
                model,
                _fit_calibrator(_with_raw_score(model, features_df.where(is_holdout))),
            )


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    predictions = trees.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("vote", vector_to_array("probability")[1])


def _fit_calibrator(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from raw scores to labels, anchoring both ends to handle single-class data."""
    anchors = predictions.sparkSession.range(2, numPartitions=1).select(
        *[col("id").cast("double")] * 2
    )
    return IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        predictions.select("vote", "label").union(anchors)
    )


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in batch["fold"].unique().to_pylist():
            yield fold, batch.filter(pc.equal(batch["fold"], fold))


def _terms(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(vocabulary, row indices, term codes, term frequencies)`` for each term length."""
    words = split_words(texts)
    for terms in extract_terms(deobfuscate(words)[0]):
        encoded = terms.dictionary_encode()
        yield encoded.dictionary, *count_pairs(
            words.rows, encoded.indices.to_numpy()[words.codes]
        )


def _wilson_lower_bound(positives: Column, total: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for ``positives / total``."""
    margin = z * sqrt(try_divide(positives * (total - positives), total) + z * z / 4)
    return (positives + z * z / 2 - margin) / (total + z * z)


def _learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all folds.

    The most predictive term of each toxic text goes into the ``leading`` tier. Neutral words in a heavily
    duplicated toxic text also correlate with the label but stay in ``lesser``, so the trees can discount them.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for fold, batch in _split_by_fold(batches):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for terms, rows, codes, _ in _terms(batch["text"]):
                counts = (
                    np.bincount(subset, minlength=len(terms))
                    for subset in (codes, codes[is_toxic[rows]])
                )
                yield [terms, np.full(len(terms), fold), *counts]

    def count_term_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for terms, rows, codes, counts in _terms(batch["text"]):
                yield [
                    batch["example"].take(rows),
                    batch["fold"].take(rows),
                    terms.take(codes),
                    counts,
                ]

    def out_of_fold_weight(fold: int) -> Column:
        return _wilson_lower_bound(
            *(
                F.sum(when(col("fold") != fold, col(name)))
                for name in ("toxic", "texts")
            )
        )

    counts = map_partitions(
        examples,
        count_document_frequencies,
        "term string, fold int, texts long, toxic long",
    )
    weights = counts.groupBy("term").agg(
        array(*map(out_of_fold_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    toxic_texts = examples.where("toxic").withColumn("example", xxhash64("text"))
    term_frequencies = map_partitions(
        toxic_texts,
        count_term_frequencies,
        "example long, fold int, term string, uses long",
    )
    with staged(
        weights.where(array_max("weights") >= MIN_TERM_WEIGHT)
    ) as predictive_terms:
        if predictive_terms.count() > MAX_TERMS:
            raise ValueError(
                f"the examples give more than {MAX_TERMS} telling terms; use fewer of them"
            )
        matched_terms = term_frequencies.join(broadcast(predictive_terms), "term")
        candidates = matched_terms.select(
            "*", posexplode("weights").alias("left_out", "weight")
        )
        top_term = F.max(struct("weight", "uses", length("term"), "term"))[
            "term"
        ].alias("term")
        top_terms = (
            candidates.where(col("left_out") != col("fold"))
            .groupBy("left_out", "example")
            .agg(top_term)
        )
        leading_terms = set(top_terms.select("left_out", "term").distinct().collect())
        terms = sorted(predictive_terms.collect())

    lexicons = [Lexicon({}, {}) for _ in range(NUM_FOLDS + 1)]
    for term, term_weights in terms:
        for holdout_fold, (lexicon, weight) in enumerate(zip(lexicons, term_weights)):
            if (weight or 0) >= MIN_TERM_WEIGHT:
                (
                    lexicon.leading
                    if (holdout_fold, term) in leading_terms
                    else lexicon.lesser
                )[term] = weight
    return lexicons
