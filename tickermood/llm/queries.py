"""Queries that run each operator on the full tables of a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tickermood.llm.byte_bpe import ByteBpe
from tickermood.llm.exact_dedup import ExactDeduplicator
from tickermood.llm.licenses import scan_licenses
from tickermood.llm.near_dedup import NearDeduplicator
from tickermood.llm.neighbours import find_nearest_neighbours
from tickermood.llm.packing import pack_documents
from tickermood.llm.repeats import remove_repeats
from tickermood.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tickermood.llm.token_files import read_token_files, write_token_files
from tickermood.llm.tokenizing import TextEncoder, vocabulary_path
from tickermood.llm.toxicity import ToxicityModel, fit_toxicity
from tickermood.sources.datasets import repartition_if_small, table_path
from tickermood.workspace import create_scratch_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use every core."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids held out from training for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return fit_toxicity(read_documents(spark, data_dir), labels.where(~is_held_out()))


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens and return the pieces with their ids and checksums.

    The end-of-document token id is 0.
    """
    path = vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(
        documents, TextEncoder(documents.sparkSession, path, end_id=0, by_word=True)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as entropy-coded token ids, then read it back and summarize each document.

    The end-of-document token id is 1.
    """
    encoder = TextEncoder(
        spark,
        vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )
    output_dir = create_scratch_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its byte-level BPE ids and decoded bytes."""
    codec = ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication on the corpus and report which copy of each document is retained."""
    deduplicator = ExactDeduplicator(
        spark,
        table_path(data_dir, "documents"),
        create_scratch_folder(spark, "exact-dedup"),
    )
    return (
        deduplicator.catch_up()
        .decisions()
        .drop("place")
        .withColumnRenamed("digest", "text_sha256")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their most restrictive category and the rules that matched."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "category",
        size("matches").cast("long").alias("n_matches"),
        array_join("matches.rule", ",").alias("rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the retained bytes."""
    return remove_repeats(read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose three-word shingle sets are at least 85% similar."""
    return NearDeduplicator(shingle_words=3, threshold=0.85).groups(
        read_documents(spark, data_dir)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secret findings, plus the spans of all findings."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda f: f["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter("findings", lambda f: size(f["encodings"]) == 0)
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
