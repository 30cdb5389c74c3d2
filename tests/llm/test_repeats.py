"""Tests for the disk-backed priority queue, suffix sorting and repeat removal against brute-force references."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_rows,
    sort_rows,
)
from tickermood.llm import queries
from tickermood.llm.disk_queue import DiskPriorityQueue, SpillManager
from tickermood.llm.induced_sort import sort_suffixes_descending
from tickermood.llm.repeats import remove_repeats


def find_repeats_brute_force(rows, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[pos : pos + window]
        for data in texts
        for pos in range(len(data) - window + 1)
    )
    expected = []
    for (doc_id, _), data in zip(rows, texts):
        keep_mask = bytearray([1]) * len(data)
        for pos in range(len(data) - window + 1):
            if window_counts[data[pos : pos + window]] > 1:
                keep_mask[pos : pos + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        expected.append((doc_id, len(data), spans, bytes(compress(data, keep_mask))))
    return sort_rows(expected)


def run_remove_repeats(spark, rows, *args, **kwargs) -> list[tuple]:
    results = remove_repeats(documents(spark, rows), *args, **kwargs).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in results
    )


def assert_sorted(data: bytes, max_lcp: int, spill: SpillManager) -> None:
    suffix_array = sorted(range(len(data)), key=lambda pos: data[pos:], reverse=True)
    pairs = zip([len(data), *suffix_array], suffix_array)
    common_prefix = os.path.commonprefix
    expected = [
        (
            pos,
            len(
                common_prefix([data[prev : prev + max_lcp], data[pos : pos + max_lcp]])
            ),
        )
        for prev, pos in pairs
    ]
    blocks = sort_suffixes_descending(np.frombuffer(data, np.uint8), max_lcp, spill)
    assert [
        pair
        for positions, lcps in blocks
        for pair in zip(positions.tolist(), lcps.tolist())
    ] == expected


def test_queue_order_is_stable_when_spilling():
    rng = np.random.default_rng(0)
    spill = SpillManager(memory_bytes=512)
    queue = DiskPriorityQueue(spill, front_size=8)
    expected = []

    def push(keys):
        tuples = np.column_stack([keys, rng.integers(0, 10**9, len(keys))])
        queue.push(tuples)
        expected[:] = sorted(expected + tuples.tolist(), key=lambda row: row[0])

    for _ in range(40):
        push(rng.integers(0, 30, 25))
    while len(front := queue.front()[:5]):
        assert front.tolist() == expected[: len(front)]
        queue.drop(len(front))
        del expected[: len(front)]
        push(front[-1, 0] + rng.integers(0, 4, len(front) // 2))
    assert not expected and spill.spilled_bytes > 10_000


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"cabbac", b"aaaaa"]),
        max_size=40,
    ).map(b"".join),
    st.sampled_from([1, 2, 5, 200]),
    st.sampled_from([64, 2048, 1 << 20]),
)
@settings(deadline=None, max_examples=150)
def test_suffix_order_and_lcp_lengths_match_brute_force(data, max_lcp, memory_bytes):
    assert_sorted(data, max_lcp, SpillManager(memory_bytes))


def test_suffix_sort_handles_deep_recursion_on_fibonacci_word():
    previous, word = b"a", b"ab"
    while len(word) < 3000:
        previous, word = word, word + previous
    assert_sorted(word + generate_text(0, 500).encode() * 2, 3000, SpillManager(8192))


@given(
    st.lists(
        st.text("ab\0\xff", max_size=12) | st.sampled_from(["aaaaaaaab", "aaaaaaaac"]),
        min_size=1,
        max_size=5,
    ),
    st.randoms(use_true_random=True),
    st.sampled_from([2048, 1 << 20]),
)
@settings(deadline=None, max_examples=30)
def test_suffix_sort_handles_small_vocabulary(words, rng, memory_bytes):
    assert_sorted(
        "".join(rng.choices(words, k=50)).encode("latin-1"),
        20,
        SpillManager(memory_bytes),
    )


def test_duplicate_substrings_are_ranked_without_sorting_each_copy(monkeypatch):
    text = np.frombuffer(generate_text(0, 20_000, vocabulary=200).encode(), np.uint8)
    push = DiskPriorityQueue.push
    push_sizes = []

    def counting_push(queue, tuples):
        push_sizes.append(len(tuples))
        push(queue, tuples)

    monkeypatch.setattr(DiskPriorityQueue, "push", counting_push)
    assert sum(
        len(positions)
        for positions, _ in sort_suffixes_descending(text, 200, SpillManager())
    ) == len(text)
    assert sum(push_sizes) < 3 * len(text)


def test_peak_memory_stays_well_below_suffix_array_size():
    text = np.frombuffer(generate_text(0, 150_000).encode(), np.uint8)
    spill = SpillManager(256 << 10)
    tracemalloc.start()
    suffix_count = sum(
        len(positions) for positions, _ in sort_suffixes_descending(text, 50, spill)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == len(text)
    assert (
        peak_bytes < 12 * spill.memory_bytes
        and spill.spilled_bytes > 100 * spill.memory_bytes
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_remove_repeats_handles_edge_case_rows(spark, rows):
    assert run_remove_repeats(spark, rows) == find_repeats_brute_force(rows, 200)


def test_repeat_span_boundaries(spark):
    passage = generate_text(7, 200).replace("é", "e")
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"({passage[300:499]})",
        f"{{{passage[300:499]}}}",
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "xw" * 101,
        "vu" * 100 + "v",
        passage[500:600],
        passage[600:700],
        passage[500:700],
    ]
    rows = list(enumerate(texts))
    actual = run_remove_repeats(spark, rows)
    assert actual == find_repeats_brute_force(rows, 200)
    removed_spans = {doc_id: spans for doc_id, _, spans, _ in actual if spans}
    assert removed_spans == {0: [(1, 201)], 1: [(1, 201)], 5: [(0, 201)], 6: [(0, 202)]}


@pytest.mark.parametrize(("window", "crowd"), [(14, 1000), (17, 3)])
def test_dense_repeats_with_skewed_anchors_and_low_memory(spark, window, crowd):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("abé", [5, 5, 1], k=rng.randrange(150))))
        for n in range(60)
    ]
    assert run_remove_repeats(
        spark, rows, window, crowd=crowd, memory_bytes=16 << 10
    ) == find_repeats_brute_force(rows, window)


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in find_repeats_brute_force(
            read_document_rows(sample_dir), 200
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
