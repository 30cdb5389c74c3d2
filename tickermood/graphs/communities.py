"""Community detection using Louvain modularity optimization."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct, when, xxhash64

from tickermood.graphs.links import (
    build_symmetric_edges,
    relabel_by_min_node,
    compute_node_degrees,
)
from tickermood.operators.joins import fits_broadcast, lookup_join
from tickermood.workspace import materialize, materialize_measured

# Cap the estimated remaining gain at this multiple of the last iteration's modularity improvement.
_MAX_STALLED_ITERATIONS = 10


class _LouvainOptimizer:
    """Steps of :func:`detect_communities`. *Assignments* are materialized ``(node, strength, label)`` rows."""

    def __init__(self, volume: int, small: bool, min_gain: float):
        self.volume = float(volume)
        self.small = small
        self.min_gain = min_gain
        self._sweep_numbers = count()

    def _labelled(
        self, df: DataFrame, assignments: DataFrame, column: str
    ) -> DataFrame:
        """Replace the node IDs in ``column`` with their community labels."""
        labels = assignments.select(
            col("node").alias(column), col("label").alias("_label")
        )
        joined = lookup_join(df, labels, [column], small=self.small)
        return joined.drop(column).withColumnRenamed("_label", column)

    def graph(self, edges: DataFrame, assignments: DataFrame) -> DataFrame:
        """Materialize the edges with node strengths, adding a zero-weight self-loop for every node."""
        self_loops = assignments.select(
            "node", col("node").alias("partner"), lit(0).alias("weight")
        )
        strengths = assignments.select("node", "strength")
        return materialize(
            lookup_join(
                edges.unionByName(self_loops), strengths, ["node"], small=self.small
            )
        )

    def settle(
        self, graph: DataFrame, assignments: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Run local moves to convergence. Return the assignments and whether a significant gain was available.

        The loop terminates because it continues only while modularity increases, and modularity is bounded.
        """
        modularity = float("-inf")
        for iteration in count(1):
            assignments, metrics = materialize_measured(
                self._sweep(graph, assignments),
                gain=F.sum("gain"),
                modularity=F.sum("modularity"),
            )
            prev_modularity = modularity
            modularity = metrics["modularity"]
            # Simultaneous moves can cancel out, so the potential gain may never be realized.
            expected_gain = min(
                metrics["gain"],
                _MAX_STALLED_ITERATIONS * (modularity - prev_modularity),
            )
            # Round so that floating-point summation order does not affect the convergence check.
            if round(expected_gain - self.min_gain * max(modularity, 0.0), 9) <= 0:
                break
        return assignments.select("node", "strength", "label"), iteration > 1

    def merge(self, graph: DataFrame, assignments: DataFrame) -> tuple[DataFrame, bool]:
        """Merge communities by contracting each into a supernode and running :meth:`settle` on the result."""
        relabelled = self._labelled(
            self._labelled(graph, assignments, "node"), assignments, "partner"
        )
        edges = relabelled.groupBy("node", "partner").agg(
            F.sum("weight").alias("weight")
        )
        supernodes = (
            assignments.groupBy("label")
            .agg(F.sum("strength").alias("strength"))
            .withColumn("node", col("label"))
        )
        merged, has_gain = self.settle(self.graph(edges, supernodes), supernodes)
        return materialize(self._labelled(assignments, merged, "label")), has_gain

    def _sweep(self, graph: DataFrame, assignments: DataFrame) -> DataFrame:
        """Run one local-move iteration, returning each node's new label, potential gain and pre-move modularity term."""
        community_strengths = assignments.groupBy("label").agg(
            F.sum("strength").alias("total")
        )
        node_communities = lookup_join(
            assignments, community_strengths, ["label"], small=self.small
        )
        neighbor_communities = node_communities.select(
            col("node").alias("partner"), "label", "total"
        )
        is_self_loop = col("node") == col("partner")
        node_community_weights = (
            lookup_join(graph, neighbor_communities, ["partner"], small=self.small)
            .groupBy("node", "strength", "label", "total")
            .agg(
                F.sum("weight").alias("weight"),
                F.sum(when(is_self_loop, col("weight"))).alias("loop"),
            )
        )

        def compute_modularity_term(weight: Column, total_strength: Column) -> Column:
            """Return the observed minus expected edge weight from a node to a node set, divided by graph volume."""
            return (
                weight - col("strength") / self.volume * total_strength
            ) / self.volume

        is_current_community = col("loop").isNotNull()
        score = compute_modularity_term(col("weight"), col("total"))
        size_key = struct("total", xxhash64("label").alias("hash"), "label").alias(
            "size"
        )
        candidates = node_community_weights.groupBy("node", "strength").agg(
            F.max(
                when(
                    is_current_community, struct(score.alias("pull"), size_key, "loop")
                )
            ).alias("home"),
            F.max(
                when(~is_current_community, struct(score.alias("pull"), size_key))
            ).alias("best"),
        )
        removal_cost = col("home.pull") - compute_modularity_term(
            col("home.loop"), col("strength")
        )
        gain = greatest(2 * (col("best.pull") - removal_cost), lit(0.0))
        # Simultaneous moves can oscillate forever. To prevent this, singletons only join larger
        # communities, and a different third of the remaining nodes is skipped in each iteration.
        is_active = pmod(xxhash64("node", lit(next(self._sweep_numbers))), 3) > 0
        is_singleton = col("home.size.total") == col("strength")
        should_move = (gain > 0) & when(
            is_singleton, col("best.size") > col("home.size")
        ).otherwise(is_active)
        label = when(should_move, col("best.size.label")).otherwise(
            col("home.size.label")
        )
        return candidates.select(
            "node",
            "strength",
            label.alias("label"),
            gain.alias("gain"),
            col("home.pull").alias("modularity"),
        )


def detect_communities(edges: DataFrame, min_gain: float = 0.15) -> DataFrame:
    """Assign nodes to high-modularity communities, each labelled with its minimum node ID.

    Uses the Louvain method of Blondel et al. (2008) with simultaneous moves: local node moves, then
    community merges, then a final node-level refinement. A phase ends when the total potential gain
    relative to the current modularity falls below ``min_gain``. The result is deterministic.
    """
    symmetric_edges = build_symmetric_edges(edges)
    nodes, node_count, volume = compute_node_degrees(symmetric_edges)
    assignments = nodes.select("node", "strength", col("node").alias("label"))
    if node_count:
        optimizer = _LouvainOptimizer(volume, fits_broadcast(nodes), min_gain)
        graph = optimizer.graph(symmetric_edges, assignments)
        assignments, should_merge = optimizer.settle(graph, assignments)
        while should_merge:
            assignments, should_merge = optimizer.merge(graph, assignments)
        assignments, _ = optimizer.settle(graph, assignments)
    return relabel_by_min_node(assignments, "label", "community", "community_size")
