"""Tests that compare the graph algorithms with dense-matrix reference implementations."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    assert_results_equal,
    create_df,
    named_tickers,
    read_rows,
    collect_sorted_rows,
)
from tickermood.graphs.centrality import page_rank
from tickermood.graphs.communities import detect_communities
from tickermood.graphs.components import find_connected_components
from tickermood.plans.network import ticker_centrality, ticker_communities

EDGE_SCHEMA = "one string, other string, weight bigint"


def build_adjacency_matrix(data_dir: str) -> tuple[list[str], np.ndarray]:
    baskets = [
        basket
        for post in read_rows(data_dir, "posts")
        if len(basket := named_tickers(post["text"])) > 1
    ]
    tickers = sorted({ticker for basket in baskets for ticker in basket})
    weights = np.zeros((len(tickers), len(tickers)))
    for basket in baskets:
        indices = np.searchsorted(tickers, basket)
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    return tickers, weights


def build_modularity_matrix(weights: np.ndarray) -> np.ndarray:
    """Return the matrix whose sum over node pairs in the same community equals the modularity."""
    normalized_strengths = weights.sum(axis=0) / weights.sum()
    return weights / weights.sum() - np.outer(
        normalized_strengths, normalized_strengths
    )


def compute_greedy_modularity(weights: np.ndarray) -> float:
    gains = build_modularity_matrix(weights)
    modularity = gains.trace()
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        modularity += 2 * gains[target, source]
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
    return modularity


def test_centrality_matches_closed_form_page_rank(spark, data_dir):
    tickers, weights = build_adjacency_matrix(data_dir)
    num_nodes = len(tickers)
    strengths = weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / strengths,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    rows = sorted(ticker_centrality(spark, data_dir).collect())
    assert [row[:3] for row in rows] == list(
        zip(tickers, (weights > 0).sum(axis=0), strengths)
    )
    assert [row.centrality for row in rows] == pytest.approx(expected, rel=0.001)


def test_centrality_converges_on_disconnected_star_and_chain(spark):
    star = [("HUB", f"S{index:03d}", 1000) for index in range(200)]
    chain = [(*edge, 1) for edge in pairwise(f"C{index:02d}" for index in range(49))]
    ranks = {
        row.node: row.centrality
        for row in page_rank(create_df(spark, star + chain, EDGE_SCHEMA)).collect()
    }
    assert ranks["HUB"] == pytest.approx((1 + 0.85 * 200) / 1.85 / 250, rel=0.001)
    assert sum(
        rank for ticker, rank in ranks.items() if ticker[0] == "C"
    ) == pytest.approx(49 / 250, rel=0.001)


def test_community_modularity_is_close_to_greedy_baseline(spark, data_dir):
    tickers, weights = build_adjacency_matrix(data_dir)
    rows = sorted(ticker_communities(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(zip(tickers, weights.sum(axis=0)))
    labels = np.array([row.community for row in rows])
    same_community = labels[:, None] == labels
    assert [row[2:] for row in rows] == [
        (tickers[mask.argmax()], mask.sum()) for mask in same_community
    ]
    assert build_modularity_matrix(weights)[
        same_community
    ].sum() >= 0.85 * compute_greedy_modularity(weights)


def test_communities_do_not_depend_on_partitioning(spark, configure, awkward_dir):
    expected = ticker_communities(spark, awkward_dir).toArrow()
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    assert_results_equal(ticker_communities(spark, awkward_dir), expected)


def test_loosely_connected_cliques_form_separate_communities(spark):
    cliques = [[f"{letter}{index}" for index in range(5)] for letter in "ABCD"]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(first[-1], second[0], 1) for first, second in pairwise(cliques)]
    communities_df = detect_communities(create_df(spark, edges, EDGE_SCHEMA)).select(
        "node", "community"
    )
    assert collect_sorted_rows(communities_df) == [
        (ticker, clique[0]) for clique in cliques for ticker in clique
    ]


def test_long_permuted_chain_is_one_connected_component(spark):
    chain = [f"T{number:03d}" for number in np.random.default_rng(1).permutation(500)]
    edges = [(*sorted(edge), 1) for edge in [*pairwise(chain), ("X", "Y")]]
    components_df = find_connected_components(create_df(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_rows(components_df) == [
        *((ticker, "T000", 500) for ticker in sorted(chain)),
        ("X", "X", 2),
        ("Y", "X", 2),
    ]
