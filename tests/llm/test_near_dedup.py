"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations, count, islice

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_rows,
    sort_rows,
)
from tests.support import create_df
from tickermood.llm import queries
from tickermood.llm.lsh_forest import LshForest
from tickermood.llm.near_dedup import NearDeduplicator

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_brute_force(rows, shingle_size: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[left]), len(shingle_sets[right])])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and groups[left] != groups[right]
        ):
            intersection_size = len(shingle_sets[left] & shingle_sets[right])
            if 100 * intersection_size >= threshold_pct * (
                min_size + max_size - intersection_size
            ):
                groups = [
                    groups[left] if group == groups[right] else group
                    for group in groups
                ]
    component_ids = {
        group: min(
            (
                i
                for (i, _), row_group in zip(rows, groups)
                if row_group == group and i is not None
            ),
            default=None,
        )
        for group in set(groups)
    }
    return sort_rows(
        (i, len(shingles), component_ids[g], component_ids[g] == i)
        for (i, _), shingles, g in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def collect_candidate_pairs(spark, paths: list[bytes]) -> list[tuple]:
    signatures_df = create_df(spark, enumerate(paths), "node long, signature binary")
    return sorted(
        LshForest(trees=1, depth=3, min_depth=1, region_size=3)
        .candidates(signatures_df)
        .collect()
    )


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(102)]
    rng = random.Random(0)
    chain = [generate_text(20, 200)]
    while len(chain) < 15:
        chain.append(apply_random_edits(chain[-1], 4, rng))
    other_words = [f"x{n}" for n in range(102)]
    texts = [
        " ".join(words),
        " ".join(words[:87]).upper(),
        " ".join(other_words),
        " ".join(other_words[:86]),
    ]
    texts += ["ONE", "two words", "Two\n\twords ", "É", "é", "a b", *chain]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    actual = sort_rows(
        NearDeduplicator(3, 0.85).groups(documents(spark, rows)).collect()
    )
    assert actual == deduplicate_brute_force(rows, 3, 85)
    assert {(101, 85, 100, False), (103, 84, 103, True), (124, 198, 110, False)} <= set(
        actual
    )


def test_cluster_spanning_many_blocks_matches_brute_force(spark):
    rng = random.Random(1)
    original = generate_text(30, 200)
    texts = [apply_random_edits(original, rng.randrange(1, 9), rng) for _ in range(200)]
    texts += [apply_random_edits(text, 2, rng) for text in texts[:60]] + [
        texts[0]
    ] * 100
    rows = list(enumerate(rng.sample(texts, len(texts))))
    actual = (
        NearDeduplicator(3, 0.85, block_shingles=30_000)
        .groups(documents(spark, rows))
        .collect()
    )
    assert sort_rows(actual) == deduplicate_brute_force(rows, 3, 85)
    assert 10 < sum(row.kept for row in actual) < 150


def test_merges_dense_clusters_at_similarity_threshold(spark):
    # Texts in a cluster differ only in the number of trailing "ha" tokens. Paired clusters share 81 of 101 shingles.
    base_texts = [
        " ".join(generate_text(seed, 100).split()[start:])
        for seed in range(60)
        for start in (0, 20)
    ]
    rows = list(
        enumerate(
            text + " ha" * num_repeats
            for text in base_texts
            for num_repeats in range(5, 25)
        )
    )
    actual = NearDeduplicator(5, 0.8).groups(documents(spark, rows)).collect()
    assert {
        row.doc_id // 40 for row in actual if row.component_id != row.doc_id // 40 * 40
    } == set()


def test_finds_short_near_duplicates_among_longer_supersets(spark):
    forest = LshForest()
    unique_words = (f"w{n}" for n in count())

    def compute_paths(words: list[str]) -> list[bytes]:
        hashes = np.array(
            [xxh3_64_intdigest(word.encode()) for word in words], np.uint64
        ).astype(np.uint32)
        return list(map(bytes, forest.signature(hashes).reshape(forest.trees, -1)))

    def pad_preserving_path(words: list[str], tree: int) -> list[str]:
        """Pad a text with many new words, preserving its path in one tree so it sorts next to the original."""
        path = compute_paths(words)[tree]
        while len(words) < 300:
            candidate = [*words, *islice(unique_words, 10)]
            words = candidate if compute_paths(candidate)[tree] == path else words
        return words

    passage = list(islice(unique_words, 100))
    pair = [[*passage, *islice(unique_words, 12)] for _ in range(2)]
    supersets = [
        pad_preserving_path(words, tree)
        for words in pair
        for tree in range(forest.trees)
        for _ in range(10)
    ]
    rows = list(enumerate(map(" ".join, pair + supersets)))
    actual = NearDeduplicator(1, 0.8).groups(documents(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {1: 0}


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (9, generate_text(3, 119)), (2, "")], []],
    ids=["odd", "empty"],
)
def test_keeps_one_row_per_group(spark, rows):
    input_df = documents(spark, rows)
    deduplicated_df = NearDeduplicator().survivors(input_df)
    expected = list(rows)
    for duplicate in (
        [
            (5, generate_text(3, 120)),
            (6, generate_text(3, 120)),
            (9, generate_text(3, 119)),
        ]
        if rows
        else []
    ):
        expected.remove(duplicate)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_dense_regions_require_longer_prefixes(spark):
    paths = [b"aaa", b"aab", b"aac", b"aba", b"abb", b"abc", b"cab", b"cba", b"ddd"]
    assert collect_candidate_pairs(spark, paths) == [
        (0, 1, 2),
        (1, 2, 2),
        (3, 4, 2),
        (4, 5, 2),
        (6, 7, 1),
    ]


def test_duplicate_paths_do_not_count_towards_region_size(spark):
    paths = [b"aaa", b"aaa", b"aaa", b"abb", b"abb", b"abb", b"cab", b"cba", b"ddd"]
    assert collect_candidate_pairs(spark, paths) == [
        (0, 1, 3),
        (1, 2, 3),
        (2, 3, 1),
        (3, 4, 3),
        (4, 5, 3),
        (6, 7, 1),
    ]


def test_query_matches_brute_force_across_range_partitions(
    spark, sample_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = deduplicate_brute_force(read_document_rows(sample_dir), 3, 85)
    assert sort_rows(queries.near_duplicates(spark, sample_dir).collect()) == expected
