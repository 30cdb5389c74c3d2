"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df, read_rows
from tickermood.llm.tokenizing import vocabulary_path

Row = tuple[int | None, str | None]

# Column names the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "ids",
    "score",
    "features",
    "label",
    "kept",
    "place",
    "digest",
    "node",
    "shard",
    "start",
    "document",
    "masked",
    "weight",
    "hash",
    "matches",
    "findings",
    "data",
    "count",
    "_metadata",
    "with.dot",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "ghiklmnoré")
    words = (
        f"{rng.randrange(vocabulary):x}".translate(digit_to_letter)
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (None, generate_text(1, 80)),
    (None, generate_text(2, 80)),
    (None, None),
    (5, generate_text(3, 120)),
    (5, generate_text(3, 120)),
    (5, generate_text(4, 90)),
    (6, generate_text(3, 120)),
    (
        -7,
        "It's  ΟΔΟΣ İstanbul   x\r\n\n 東京 🙂🙂 é ́ <|endoftext|> 1234 \x00\x1c \x85 they're ",
    ),
    (2**62, generate_text(5, 30_000)),
    (8, "a" * 70_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for column name collisions."""
    extra_columns = [
        lit(None if index % 2 else "extra").cast("string").alias(name)
        for index, name in enumerate(CONFLICTING_COLUMNS)
    ]
    return (
        create_df(spark, rows, "doc_id long, text string")
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )


def read_document_rows(data_dir: str) -> list[Row]:
    """Read a data directory's documents table as ``(doc_id, text)`` tuples."""
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_reference(name: str, text: str | None, end_id: int) -> bytes:
    """Encode the full text with the reference tokenizer, append ``end_id`` and pack as little-endian uint32."""
    return np.array(
        [
            *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            end_id,
        ],
        "<u4",
    ).tobytes()
