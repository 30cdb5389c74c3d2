"""Tests for BM25 scoring against the reference formula and for lossless sequence packing."""

from __future__ import annotations

import math
import pickle
import re
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference,
    generate_text,
    read_document_rows,
)
from tests.support import create_df
from tickermood.llm import bm25, packing, queries, retrieval, tokenizing
from tickermood.llm.arrays import to_binary_array, offsets_to_row_indices
from tickermood.llm.bm25 import (
    TERM_COUNT,
    CorpusStatistics,
    InvertedIndex,
    QueryBlock,
    hash_terms,
)
from tickermood.llm.packing import assemble_sequences, pack_documents
from tickermood.llm.tokenizing import TextEncoder, vocabulary_path
from tickermood.llm.words import count_pairs

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark) -> TextEncoder:
    return TextEncoder(spark, vocabulary_path(VOCABULARY), end_id=0, by_word=True)


def group_and_validate_sequences(segments, max_length: int) -> list[list]:
    """Group segments by sequence, asserting that they are contiguous and fit within ``max_length``."""
    ordered = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    sequences = [
        list(group)
        for _, group in groupby(ordered, lambda segment: segment.sequence_id)
    ]
    for sequence in sequences:
        ends = [segment.offset + segment.length for segment in sequence]
        assert [segment.offset for segment in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= max_length
    return sequences


def test_scores_match_bm25_formula():
    edge_case_texts = ["", "Élan, élan! extraordinarily", "extraordinarily"]
    texts = [
        generate_text(n, 5 + n, vocabulary=300) for n in range(100)
    ] + edge_case_texts
    bags = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freq = Counter(word for bag in bags for word in bag)
    avg_length = np.mean([bag.total() for bag in bags])

    def reference_score(query: Counter, bag: Counter) -> float:
        idf = {
            word: math.log(
                1 + (len(bags) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in query
        }
        return sum(
            idf[w]
            * bag[w]
            * 2.2
            / (bag[w] + 1.2 * (0.25 + 0.75 * bag.total() / avg_length))
            for w in query
        )

    terms, offsets = hash_terms(pa.array(texts))
    postings = count_pairs(offsets_to_row_indices(offsets), terms)
    stats = CorpusStatistics.of_counts(
        np.bincount(postings[1], minlength=TERM_COUNT), len(texts), len(terms)
    )
    index = InvertedIndex(*postings, len(texts), stats)
    for row in (0, 57, 100, 101):
        assert index.scores(row) == pytest.approx(
            [reference_score(bags[row], bag) for bag in bags], rel=1e-5
        )
    block = QueryBlock(
        postings[1], np.searchsorted(postings[0], np.arange(len(texts) + 1))
    )
    for row, scores in enumerate(
        block.scores(*postings[:2], stats.weights(*postings), len(texts))
    ):
        assert scores == pytest.approx(index.scores(row), rel=1e-5)


def test_scoring_memory_does_not_grow_with_query_block_size():
    terms = np.arange(2000)

    def measure_peak_bytes(num_queries: int) -> int:
        query_terms = np.tile(terms, num_queries).astype("<i4")
        offsets = np.arange(num_queries + 1) * len(terms)
        tracemalloc.start()
        try:
            results = QueryBlock(query_terms, offsets).scores(
                terms // 10, terms, np.ones(len(terms), np.float32), 200
            )
            assert sum((scores == 10).all() for scores in results) == num_queries
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(2000) < 1.1 * measure_peak_bytes(200)


def test_terms_and_unused_hits_are_not_collected_to_driver(spark, encoder, monkeypatch):
    docs_df = documents(
        spark, [(n, generate_text(n, 150, vocabulary=200)) for n in range(200)]
    )
    collect = type(docs_df).collect
    to_arrow = type(docs_df).toArrow
    result_sizes = []

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            result_sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    monkeypatch.setattr(type(docs_df), "collect", track_result_size(collect))
    monkeypatch.setattr(type(docs_df), "toArrow", track_result_size(to_arrow))
    segments_df = pack_documents(docs_df, encoder, 64, shard_bytes=70_000)
    assert max(result_sizes) < 8000
    assert {segment.doc_id for segment in collect(segments_df)} == set(range(200))


def test_worker_releases_tokenizer_for_search(spark, encoder, monkeypatch):
    map_partitions = retrieval.map_partitions
    search_calls = []

    def map_partitions_after_encoding(df, search, schema):
        def checked_search(batches):
            encoder.encode(pa.array(["a word to remember"]))
            for columns in search(batches):
                if tokenizing._load_tokenizer.cache_info().currsize:
                    raise AssertionError("the tokenizer is still loaded")
                yield columns

        search_calls.append(schema)
        return map_partitions(df, checked_search, schema)

    monkeypatch.setattr(retrieval, "map_partitions", map_partitions_after_encoding)
    segments_df = pack_documents(
        documents(spark, [(n, generate_text(n, 20)) for n in range(6)]),
        encoder,
        64,
        shard_bytes=900,
    )
    assert search_calls and {
        segment.doc_id for segment in segments_df.collect()
    } == set(range(6))


def test_release_tokenizer_returns_freed_memory_to_os():
    # Run in a separate process. Every tenth allocation stays alive, which keeps the heap from shrinking on its own.
    script = """
import resource
from tickermood.llm.tokenizing import release_tokenizer
def resident():
    return int(open("/proc/self/statm").read().split()[1]) * resource.getpagesize()
pieces = [b"x" * size for size in [50_000] * 2000]
before, pieces = resident(), pieces[9::10]
release_tokenizer()
print(before - resident())
"""
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
            )
        )
        > 60e6
    )


def test_index_build_memory_is_bounded_by_postings_size():
    positions = np.arange(2_000_000, dtype=np.int32)
    rows = positions // 500
    terms = positions % 100_000
    weights = np.ones(len(positions), np.float32)
    block = QueryBlock(terms[:100_000], np.arange(0, 100_001, 1000))
    tracemalloc.start()
    try:
        totals = sum(block.scores(rows, terms, weights, 4000))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert totals.tolist() == [500] * 4000
    assert peak_bytes < 3 * (rows.nbytes + terms.nbytes + weights.nbytes)


def test_query_block_is_replicated_to_every_partition_in_small_chunks(spark):
    df = spark.range(600, numPartitions=3).select(
        col("id").alias("number"), lit(b"term").alias("terms")
    )
    for partition in retrieval._prepend_query_block(df, df).rdd.glom().collect():
        blocks = [row.block for row in partition if row.block]
        assert sorted(query.number for block in blocks for query in block) == list(
            range(600)
        )
        assert max(map(len, blocks)) < 60
        assert sum(row.terms is not None for row in partition) == 200


def test_token_ids_use_narrowest_dtype_for_vocabulary(spark, encoder):
    text = generate_text(0, 500)
    encoded = packing._encode_documents(
        create_df(spark, [(1, text)], "doc_id long, text string"), encoder
    ).first()
    assert np.frombuffer(encoded.ids, "<u2").astype(
        "<u4"
    ).tobytes() == encode_with_reference(VOCABULARY, text, 0)


@pytest.mark.parametrize("size", [255, 256, 257, 65_537])
def test_scores_include_last_document_of_large_index(size):
    rows = np.array([0, size - 1, size - 1])
    terms = np.array([5, 6, 7])
    weights = np.array([1, 2, 4], np.float32)
    (scores,) = QueryBlock(terms, np.array([0, 3])).scores(rows, terms, weights, size)
    assert scores.tolist() == [1, *[0] * (size - 2), 6]


@pytest.mark.parametrize("levels", [1, 30, 1 << 40])
def test_top_k_hits_are_sorted_only_once(levels, monkeypatch):
    rng = np.random.default_rng(0)
    candidates = np.zeros(6000, retrieval._HIT)
    candidates["number"], scores = rng.permutation(6000), rng.integers(
        levels, size=6000
    ).astype(float)
    expected = candidates["number"][np.lexsort((candidates["number"], -scores))[:50]]
    lexsort, sort_sizes = np.lexsort, []
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_sizes.append(len(keys[0])) or lexsort(keys)
    )
    collectors = [retrieval._TopKCollector(50) for _ in range(3)]
    for shard, rows in enumerate(np.array_split(np.arange(6000), 12)):
        collectors[shard % 3].offer(candidates[rows], scores[rows])
    top_hits = retrieval._get_sorted_top_hits(
        b"".join(collector.pop() for collector in collectors), 50
    )
    assert top_hits["number"].tolist() == expected.tolist()
    assert sort_sizes == [50]


def build_search_corpus(
    texts: list[str],
) -> tuple[pa.RecordBatch, CorpusStatistics, np.ndarray]:
    """Return numbered documents, corpus statistics and brute-force rankings using each document as a query."""
    words, offsets = hash_terms(pa.array(texts))
    rows, terms, counts = count_pairs(offsets_to_row_indices(offsets), words)
    stats = CorpusStatistics.of_counts(
        np.bincount(terms, minlength=TERM_COUNT), len(texts), len(words)
    )
    distinct_terms, columns = np.unique(terms, return_inverse=True)
    weights = np.zeros((len(texts), len(distinct_terms)))
    weights[rows, columns] = stats.weights(rows, terms, counts)
    posting_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    ones = np.ones(len(texts), np.int64)
    postings = [
        to_binary_array(values.astype("<i4"), posting_offsets)
        for values in (terms, counts)
    ]
    column_names = ["number", "tokens", "weight", "terms", "counts"]
    docs = pa.record_batch([np.arange(len(texts)), ones, ones, *postings], column_names)
    return docs, stats, np.argsort(-((weights > 0) @ weights.T), kind="stable")


def test_task_indexes_once_and_visits_each_query_once_regardless_of_shard_count(
    spark, monkeypatch
):
    docs, stats, rankings = build_search_corpus(
        [generate_text(n, 10 + n % 90, vocabulary=2000) for n in range(400)]
    )
    docs_df = spark.createDataFrame(pa.table(docs)).coalesce(1)
    captured_args = []
    call_counts = Counter()
    map_partitions = retrieval.map_partitions
    offer = retrieval._TopKCollector.offer
    in_strips = bm25._in_strips
    monkeypatch.setattr(
        retrieval,
        "map_partitions",
        lambda *args: captured_args.append(args) or map_partitions(*args),
    )
    depths = {query: 3 + query for query in range(30)}
    broadcast_stats = spark.sparkContext.broadcast(stats)
    results = retrieval.find_nearest_neighbours(
        docs_df,
        np.array([7]),
        docs_df.where("number < 30"),
        depths,
        broadcast_stats,
        10,
    ).collect()
    assert {
        query: np.frombuffer(hits, retrieval.NEIGHBOUR)["number"].tolist()
        for query, hits in results
    } == {
        query: rankings[query][rankings[query] != 7][:depth].tolist()
        for query, depth in depths.items()
    }

    ((input_df, search, _),) = captured_args
    monkeypatch.setattr(
        retrieval._TopKCollector,
        "offer",
        lambda *args: call_counts.update(["offers"]) or offer(*args),
    )
    monkeypatch.setattr(
        bm25,
        "_in_strips",
        lambda *args: call_counts.update(["indexes of documents"]) or in_strips(*args),
    )
    list(search(iter(input_df.toArrow().to_batches(20))))
    assert call_counts == {"offers": 30}


@pytest.mark.parametrize("limit", [90, 1000])
@pytest.mark.parametrize("asking", [1, 247, 248, 256])
def test_duplicate_and_empty_text_ranking_is_independent_of_indexed_side(
    asking, limit, monkeypatch
):
    texts = [
        (
            generate_text(n, 5 + n % 60, vocabulary=3000)
            if n % 3
            else generate_text(0, 30) * (n % 2)
        )
        for n in range(600)
    ]
    docs, stats, rankings = build_search_corpus(texts)
    monkeypatch.setattr(retrieval, "_HITS_PER_BATCH", 100)
    monkeypatch.setattr(bm25, "_TILE_CELLS", 1000)
    monkeypatch.setattr(bm25, "_ASKED_CELLS", 2000)
    depths = [700 if query == 5 else 1 + query % 9 for query in range(asking)]
    batches = map(
        docs.take, np.array_split(np.random.default_rng(0).permutation(600), 20)
    )
    collectors = retrieval._search_batches(
        docs["terms"][:asking], depths, batches, stats, limit
    )
    for query, (collector, depth) in enumerate(zip(collectors, depths, strict=True)):
        assert (
            retrieval._get_sorted_top_hits(collector.pop(), depth)["number"].tolist()
            == rankings[query, :depth].tolist()
        )


def test_related_documents_share_sequences(spark, encoder):
    rows = [
        (
            n,
            " ".join(
                f"{word}x{n % 10}"
                for word in re.findall(r"\w+", generate_text(n, 15, 30))
            ),
        )
        for n in range(300)
    ]
    sequences = group_and_validate_sequences(
        pack_documents(documents(spark, rows), encoder, 128).collect(), 128
    )
    assert len(sequences) > 100
    assert (
        sum(
            len({segment.doc_id % 10 for segment in sequence}) > 1
            for sequence in sequences
        )
        <= 9
    )


def test_seed_finds_nearest_neighbour_across_shards(spark, encoder):
    # Only paired documents share a word, and each pair fills one sequence exactly.
    def make_paired_text(doc_id: int) -> str:
        text = f"pair{doc_id % 60} own{doc_id}"
        return text + " ." * (16 - len(encode_with_reference(VOCABULARY, text, 0)) // 4)

    rows = [(doc_id, make_paired_text(doc_id)) for doc_id in range(120)]
    sequences = group_and_validate_sequences(
        pack_documents(documents(spark, rows), encoder, 32, shard_bytes=8000).collect(),
        32,
    )
    assert sorted(
        sorted(segment.doc_id for segment in sequence) for sequence in sequences
    ) == [[n, n + 60] for n in range(60)]


def test_search_depth_increases_when_seeds_share_neighbours(spark, encoder):
    rows = [(n, "red" if n % 2 else "blue") for n in range(6400)]
    sequences = group_and_validate_sequences(
        pack_documents(
            documents(spark, rows), encoder, 200, shard_bytes=800_000
        ).collect(),
        200,
    )
    assert sorted(
        segment.doc_id for sequence in sequences for segment in sequence
    ) == list(range(6400))
    assert [
        len({segment.doc_id % 2 for segment in sequence}) for sequence in sequences
    ] == [1] * 64


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, encoder):
    segments_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS), encoder, 64, shard_bytes=1500
    )
    segments = segments_df.collect()
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.frombuffer(encode_with_reference(VOCABULARY, text, 0), "<u4")
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    packed = (
        (segment.doc_id, segment.doc_tokens, pos, token)
        for segment in segments
        for pos, token in enumerate(np.frombuffer(segment.ids, "<u4"), segment.start)
    )
    assert Counter(packed) == expected

    unpadded = [
        b"".join(segment.ids for segment in sequence)
        for sequence in group_and_validate_sequences(segments, 64)
    ]
    padded = [
        ids if len(ids).bit_count() == 1 else ids + b"\7\0\0\0" * (64 - len(ids) // 4)
        for ids in unpadded
    ]
    assert (
        [row.ids for row in sorted(assemble_sequences(segments_df, 7, 64).collect())]
        == padded
        != unpadded
    )
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_packed_sequences_query_packs_sample_into_fewest_sequences(spark, sample_dir):
    ids_by_doc = {
        doc_id: encode_with_reference(VOCABULARY, text, 0)
        for doc_id, text in read_document_rows(sample_dir)
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    packed_counts = Counter()
    for segment in sorted(segments):
        ids = ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids) // 4,
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids[4 * segment.start : 4 * (segment.start + segment.length)]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(ids) // 4 for doc_id, ids in ids_by_doc.items()
    }
    assert len(group_and_validate_sequences(segments, 1024)) == math.ceil(
        packed_counts.total() / 1024
    )
