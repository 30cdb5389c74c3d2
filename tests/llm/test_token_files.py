"""Tests for entropy coding and lossless token file round trips."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference,
    read_document_rows,
    sort_rows,
)
from tickermood.llm import queries
from tickermood.llm.rans import (
    SCALE_BITS,
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from tickermood.llm.token_files import read_token_files, write_token_files
from tickermood.llm.tokenizing import TextEncoder, vocabulary_path

VOCABULARY = "word_bpe_49k.json"
SKEWED_IDS = np.minimum(np.random.default_rng(0).zipf(1.3, 300_000), 70_000)


@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=200),
    st.integers(1, 5),
    st.integers(1, 9),
    st.data(),
)
@settings(deadline=None)
def test_decodes_full_block_and_arbitrary_range(ids, lanes, stride, data):
    table = FrequencyTable.of_counts(np.bincount(ids))
    block = encode_block(np.array(ids), table, lanes, stride)
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    assert decode_block(block, table).tolist() == ids
    assert decode_block(block, table, start, end).tolist() == ids[start:end]


def test_encoded_block_size_is_close_to_entropy_bound():
    counts = np.bincount(SKEWED_IDS)
    entropy_bytes = -np.log2(counts[SKEWED_IDS] / len(SKEWED_IDS)).sum() / 8
    assert (
        len(encode_block(SKEWED_IDS, FrequencyTable.of_counts(counts)))
        < 1.03 * entropy_bytes
    )


def test_rare_id_keeps_nonzero_frequency_under_extreme_skew():
    table = FrequencyTable.of_counts(np.array([10**13, 0, 1]))
    assert table.frequencies.tolist() == [(1 << SCALE_BITS) - 1, 0, 1]


def test_rejects_corrupt_blocks_and_mismatched_frequency_tables():
    table = FrequencyTable.of_counts(np.bincount(SKEWED_IDS))
    block = encode_block(SKEWED_IDS[:5000], table)
    # These blocks are corrupted on purpose.
    for corrupt_block in (
        b"",
        block[:-9],
        block[:100] + bytes([block[100] ^ 1]) + block[101:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlockError):
        decode_block(block, FrequencyTable.of_counts(np.bincount(SKEWED_IDS[:5000])))
    with pytest.raises(ValueError, match="missing"):
        encode_block(np.array([0]), table)


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_encoding_by_word_matches_reference_tokenizer(spark, name):
    encoders = [
        TextEncoder(spark, vocabulary_path(name), 1, by_word)
        for by_word in (True, False)
    ]

    @given(
        st.lists(
            st.text(" \n\t  \x85\x1c'sa1.,Σé́…", max_size=12) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    @example(["ends in white space\n\n", "the next text"])
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        for encoder in encoders:
            ids, offsets = encoder.encode(pa.array(texts))
            actual = [
                token_ids.astype("<u4").tobytes()
                for token_ids in np.split(ids, offsets[1:-1])
            ]
            assert actual == [encode_with_reference(name, text, 1) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_files_round_trip_all_rows_in_doc_id_order(spark, tmp_path, rows):
    encoder = TextEncoder(spark, vocabulary_path(VOCABULARY), end_id=1, by_word=True)
    write_token_files(documents(spark, rows), str(tmp_path), encoder, block_ids=300)
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, encode_with_reference(VOCABULARY, text, 1)) for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (i for i, _ in rows), key=lambda i: (i is not None, i or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) // 4 for row in actual), initial=0)
    )[:-1]


def test_start_offsets_are_contiguous_across_shards(spark, sample_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, start = [], 0
    for doc_id, text in sorted(read_document_rows(sample_dir)):
        ids = encode_with_reference(VOCABULARY, text, 1)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(queries.token_files(spark, sample_dir).collect()) == expected
