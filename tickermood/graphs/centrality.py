"""Node centrality using weighted PageRank."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tickermood.graphs.links import build_symmetric_edges, compute_node_degrees
from tickermood.operators.joins import fits_broadcast, lookup_join
from tickermood.workspace import materialize, materialize_measured

_ITERATIONS_PER_CHECK = 6
_MAX_CONVERGENCE_CHECKS = 50


def _iter_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev iteration weights for a matrix with spectral radius at most ``damping``."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - weight * damping**2 / 4)
        yield weight


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's weighted PageRank to within a relative ``tolerance`` of the exact value.

    Edges are undirected, so the transition matrix has real eigenvalues and Chebyshev acceleration applies.
    This takes fewer than a third of the steps of plain power iteration.
    """
    symmetric_edges = build_symmetric_edges(edges)
    nodes, node_count, volume = compute_node_degrees(symmetric_edges)
    if not node_count:
        return nodes.withColumn("centrality", lit(0.0))
    can_broadcast = fits_broadcast(nodes)
    teleport_prob = (1 - damping) / node_count

    # Zero-weight self-loops preserve each node's own values, so an iteration needs only one aggregation.
    outgoing = lookup_join(symmetric_edges, nodes, ["node"]).select(
        "node", "partner", expr("weight / strength AS share")
    )
    self_loops = nodes.withColumns({"partner": col("node"), "share": lit(0.0)})
    transitions = materialize(
        outgoing.unionByName(self_loops, allowMissingColumns=True)
    )

    def update_ranks(ranks: DataFrame, weight: float) -> DataFrame:
        is_self_loop = col("node") == col("partner")
        contributions = lookup_join(
            transitions,
            ranks.select("node", "centrality", "next"),
            ["node"],
            small=can_broadcast,
        )
        aggregated = contributions.groupBy("partner").agg(
            F.max("partner_count").alias("partner_count"),
            F.max("strength").alias("strength"),
            F.max(when(is_self_loop, col("centrality"))).alias("earlier"),
            F.max(when(is_self_loop, col("next"))).alias("centrality"),
            (teleport_prob + damping * F.sum(col("next") * col("share"))).alias(
                "walked"
            ),
        )
        extrapolated = col("earlier") + weight * (col("walked") - col("earlier"))
        return aggregated.withColumns({"node": col("partner"), "next": extrapolated})

    initial_rank = teleport_prob + damping * col("strength") / volume
    ranks = nodes.withColumns({"centrality": initial_rank, "next": initial_rank})
    weights = _iter_chebyshev_weights(damping)
    min_rank_ratio = 0.0
    for _ in range(_MAX_CONVERGENCE_CHECKS):
        for weight in islice(weights, _ITERATIONS_PER_CHECK):
            ranks = update_ranks(ranks, weight)
        # A residual of at most e times either term bounds each centrality's relative error by e.
        residual_scale = teleport_prob + (1 - damping) * min_rank_ratio * col(
            "strength"
        )
        ranks, metrics = materialize_measured(
            ranks,
            error=2 * F.max(F.abs(col("walked") - col("centrality")) / residual_scale),
            floor=F.min(col("centrality") / col("strength")),
        )
        if (
            metrics["error"] * max(min_rank_ratio, metrics["floor"])
            <= tolerance * metrics["floor"]
        ):
            return ranks.select("node", "partner_count", "strength", "centrality")
        min_rank_ratio = max(metrics["floor"], 0.0)
    raise RuntimeError(
        f"PageRank did not come within {tolerance} in {_MAX_CONVERGENCE_CHECKS * _ITERATIONS_PER_CHECK} steps"
    )
