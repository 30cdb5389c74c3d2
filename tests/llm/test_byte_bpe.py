"""Tests comparing chunked byte-level BPE encoding with tiktoken on full texts."""

from __future__ import annotations

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_document_rows, sort_rows
from tests.support import evaluate_column_function
from tickermood.llm import queries
from tickermood.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tickermood.llm.tokenizing import vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"


def compute_expected_ids(rows, vocab_name=VOCABULARY) -> list[tuple]:
    lines = map(
        bytes.split, Path(vocabulary_path(vocab_name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        (doc_id, np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes())
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_round_trip(spark, name):
    codec = ByteBpe(spark, vocabulary_path(name))
    actual = (
        codec.encode(documents(spark, EDGE_CASE_ROWS))
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    )
    expected = [
        (*row, (text or "").encode())
        for row, (_, text) in zip(
            compute_expected_ids(EDGE_CASE_ROWS, name), EDGE_CASE_ROWS
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert codec.encode(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(7, 7), (16, 9), (31, 2)])
def test_chunking_preserves_token_boundaries(spark, chunk_chars, overlap_chars):
    rng = random.Random(chunk_chars)
    parts = [
        " ",
        "  ",
        "\n",
        "'",
        "'re",
        "'s",
        "'ll",
        "!",
        "l",
        "re",
        "12",
        "é🙂",
        " ",
        "x" * 40,
        " " * 40,
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(60)))) for n in range(400)]
    rows += [rows[-1], (None, rows[-2][1]), (0, rows[-3][1])]
    encoded_df = ByteBpe(spark, vocabulary_path(VOCABULARY)).encode(
        documents(spark, rows), chunk_chars, overlap_chars
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(compute_expected_ids(rows))


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark):
    codec, [(_, ids)] = ByteBpe(
        spark, vocabulary_path(VOCABULARY)
    ), compute_expected_ids([(0, "東")])
    first, rest, decoded_null = evaluate_column_function(
        spark, codec.decode, [ids[:4], ids[4:], None], "binary"
    )
    assert (first + rest, len(first) < 3, decoded_null) == ("東".encode(), True, b"")
    with pytest.raises(Exception, match="out of bounds"):
        evaluate_column_function(
            spark, codec.decode, [(10**6).to_bytes(4, "little")], "binary"
        )


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir):
    rows = read_document_rows(sample_dir)
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, ids), (_, text) in zip(compute_expected_ids(rows), rows)
    ]
    assert sorted(queries.byte_bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
