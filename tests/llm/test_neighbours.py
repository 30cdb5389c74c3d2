"""Tests comparing multi-index hashing with brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import create_df, read_rows
from tickermood.llm import neighbours, queries
from tickermood.llm.neighbours import (
    BinaryCoder,
    MultiIndex,
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("radius", [0, 3, 7, 8, 21, 50, 128])
def test_search_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((2000, 128)) < rng.random((2000, 1)) / 2
    codes = np.packbits(bits ^ (rng.random(128) < 0.5), axis=1).view(np.uint64)
    index = MultiIndex(codes)
    query_id = bits.sum(axis=1).argmin()
    distances = (bits != bits[query_id]).sum(axis=1)
    assert (
        index.search(codes[query_id], min_radius=radius)[0].tolist()
        == np.flatnonzero(distances <= radius).tolist()
    )
    assert (
        index.search(codes[query_id], at_least=radius + 1)[1]
        == np.sort(distances)[radius]
    )


def test_fitted_rotation_reduces_quantization_error():
    sample = np.random.default_rng(0).standard_normal((500, 64)) * np.linspace(
        0.1, 3, 64
    )
    untrained, trained = (
        BinaryCoder.fit(sample, 64, num_iterations) for num_iterations in (0, 20)
    )
    assert np.allclose(trained.rotation @ trained.rotation.T, np.eye(64))
    assert (
        np.abs(sample @ trained.rotation).sum()
        > 1.03 * np.abs(sample @ untrained.rotation).sum()
    )


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (5, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
    ]
    rows += [
        (7, [-2.0, -3.0]),
        (None, [1.0, 1.0]),
        (8, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score", "3 AS asks"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
        (0, 4, 7, 5.0),
    ]
    assert (
        find_nearest_neighbours(
            create_df(spark, [], VECTOR_SCHEMA), create_df(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )


def test_high_recall_across_shards_and_blocks_with_skewed_vectors(spark):
    matrix = np.random.default_rng(1).standard_normal((6000, 32))
    matrix[::3] = matrix[0]
    vectors_df = create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, shortlist=50, shard_vectors=2500, block_queries=40
    )
    assert (
        compute_recall(neighbours_df, find_exact_neighbours(vectors_df, queries_df))
        >= 0.95
    )


def test_deduplicates_rows_before_grouped_map(spark, monkeypatch):
    map_groups, row_counts = neighbours.map_groups, []

    def map_groups_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(neighbours, "map_groups", map_groups_spy)
    vectors_df = create_df(spark, [(1, [1.0])] * 5000 + [(2, [3.0])], VECTOR_SCHEMA)
    assert sorted(find_nearest_neighbours(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
    assert row_counts[0] < 20


def test_query_has_exact_scores_and_high_recall(spark, large_dir):
    rows = sorted(read_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    distances = {
        query_id: np.linalg.norm(matrix - matrix[query_id], axis=1)
        for query_id in range(0, len(rows), 100)
    }
    exact_pairs = {
        (query_id, vec_id)
        for query_id, query_distances in distances.items()
        for vec_id in np.argsort(query_distances)[1:11]
    }
    actual = queries.embedding_neighbours(spark, large_dir).collect()
    assert len(actual) == len(exact_pairs)
    assert all(
        row.score == pytest.approx(distances[row.query_id][row.vec_id], rel=1e-14)
        for row in actual
    )
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(exact_pairs)


def test_high_recall_with_varying_vector_norms(spark):
    # Binary codes capture only a vector's direction, and these vectors differ mostly in magnitude.
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((6000, 96)) * rng.lognormal(0, 0.5, (6000, 1))
    vectors_df = create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.where("vec_id % 100 = 7")
    assert (
        compute_recall(
            find_nearest_neighbours(vectors_df, queries_df),
            find_exact_neighbours(vectors_df, queries_df),
        )
        >= 0.95
    )
