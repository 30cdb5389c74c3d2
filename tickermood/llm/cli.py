"""Command-line interface for the training-data operators.

Each command reads Parquet from ``source`` and writes to a new directory at ``output``, never overwriting an
existing one. A command's options are derived from its function signature.
"""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickermood.llm import licenses, packing, repeats, secret_scan, token_files
from tickermood.llm.byte_bpe import ByteBpe
from tickermood.llm.exact_dedup import ExactDeduplicator
from tickermood.llm.near_dedup import NearDeduplicator
from tickermood.llm.neighbours import TARGET_RECALL, find_nearest_neighbours
from tickermood.llm.tokenizing import TextEncoder
from tickermood.llm.toxicity import MAX_EXAMPLES, ToxicityModel, fit_toxicity
from tickermood.session import build_session
from tickermood.sources.datasets import repartition_if_small, write_result


def _read_parquet(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(source))


def train_toxicity(
    spark: SparkSession,
    source: str,
    labels: str,
    output: str,
    examples: int = MAX_EXAMPLES,
) -> None:
    """Train a toxicity model on (doc_id, toxic) labels and save it."""
    fit_toxicity(
        _read_parquet(spark, source), spark.read.parquet(labels), examples
    ).save(output)


def drop_toxic(
    spark: SparkSession, source: str, model: str, output: str, threshold: float = 0.5
) -> None:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    write_result(
        ToxicityModel.load(spark, model).keep_clean(
            _read_parquet(spark, source), threshold
        ),
        output,
    )


def drop_copies(spark: SparkSession, source: str, state: str, output: str) -> None:
    """Deduplicate documents by exact text. Given state from a previous run, only new files are compared."""
    write_result(ExactDeduplicator(spark, source, state).catch_up().survivors(), output)


def drop_near_copies(
    spark: SparkSession,
    source: str,
    output: str,
    words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Remove near-duplicates, keeping one row per cluster of documents with similar word shingles."""
    write_result(
        NearDeduplicator(words, threshold).survivors(_read_parquet(spark, source)),
        output,
    )


def remove_repeats(
    spark: SparkSession,
    source: str,
    output: str,
    min_bytes: int = repeats.MIN_REPEAT_BYTES,
) -> None:
    """Remove every passage that occurs more than once."""
    write_result(
        repeats.remove_repeats(_read_parquet(spark, source), min_bytes), output
    )


def scan_licenses(spark: SparkSession, source: str, output: str) -> None:
    """List the licences declared in each document."""
    write_result(licenses.scan_licenses(_read_parquet(spark, source)), output)


def scan_secrets(spark: SparkSession, source: str, output: str) -> None:
    """List the type, span and encoding of the secrets in each document."""
    write_result(secret_scan.scan_secrets(_read_parquet(spark, source)), output)


def redact_secrets(
    spark: SparkSession, source: str, output: str, mask: str = secret_scan.MASK
) -> None:
    """Mask secrets without dropping any documents."""
    write_result(secret_scan.redact_secrets(_read_parquet(spark, source), mask), output)


def encode(spark: SparkSession, source: str, ranks: str, output: str) -> None:
    """Encode texts as byte-level BPE token ids using a rank file."""
    write_result(ByteBpe(spark, ranks).encode(_read_parquet(spark, source)), output)


def decode(spark: SparkSession, source: str, ranks: str, output: str) -> None:
    """Decode byte-level BPE token ids to raw bytes."""
    data = ByteBpe(spark, ranks).decode(col("ids")).alias("data")
    write_result(_read_parquet(spark, source).select("doc_id", data), output)


def write_tokens(
    spark: SparkSession, source: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Tokenize the documents into entropy-coded files."""
    token_files.write_token_files(
        _read_parquet(spark, source), output, TextEncoder(spark, tokenizer, end_id)
    )


def read_tokens(spark: SparkSession, source: str, output: str) -> None:
    """Validate entropy-coded files and decode them into each document's token ids."""
    write_result(token_files.read_token_files(spark, source), output)


def pack(
    spark: SparkSession,
    source: str,
    tokenizer: str,
    end_id: int,
    output: str,
    tokens: int = packing.SEQUENCE_TOKENS,
) -> None:
    """Pack related documents into training sequences, padded with the end id."""
    pieces = packing.pack_documents(
        _read_parquet(spark, source), TextEncoder(spark, tokenizer, end_id), tokens
    )
    write_result(packing.assemble_sequences(pieces, end_id, tokens), output)


def search(
    spark: SparkSession,
    source: str,
    queries: str,
    output: str,
    nearest: int = 10,
    recall: float = TARGET_RECALL,
) -> None:
    """Find the nearest neighbours of each query vector. Both tables have columns (vec_id, embedding)."""
    vectors_df = spark.read.parquet(source)
    queries_df = spark.read.parquet(queries)
    write_result(
        find_nearest_neighbours(vectors_df, queries_df, nearest, target_recall=recall),
        output,
    )


COMMANDS = (
    train_toxicity,
    drop_toxic,
    drop_copies,
    drop_near_copies,
    remove_repeats,
    scan_licenses,
    scan_secrets,
    redact_secrets,
    encode,
    decode,
    write_tokens,
    read_tokens,
    pack,
    search,
)


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per function in :data:`COMMANDS`."""
    parser = ArgumentParser(
        prog="python -m tickermood.llm",
        description="Training data for language models on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=function)
        _, *params = inspect.signature(function, eval_str=True).parameters.values()
        for param in params:
            optional_kwargs = {"default": param.default, "help": "default: %(default)s"}
            kwargs = (
                {"required": True} if param.default is param.empty else optional_kwargs
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", type=param.annotation, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, which defaults to the process arguments, and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    command(build_session(), **options)
