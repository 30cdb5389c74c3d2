"""Edge, node and label helpers shared by the graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, stack

from tickermood.operators.joins import lookup_join
from tickermood.workspace import materialize, materialize_measured


def build_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Materialize weighted undirected edges as ``(node, partner, weight)`` rows in both directions."""
    endpoints = stack(lit(2), "one", "other", "other", "one").alias("node", "partner")
    return materialize(edges.toDF("one", "other", "weight").select(endpoints, "weight"))


def compute_node_degrees(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Return materialized ``(node, partner_count, strength)`` rows, the node count and the total strength."""
    degrees = edges.groupBy("node").agg(
        count("*").alias("partner_count"), F.sum("weight").alias("strength")
    )
    nodes, metrics = materialize_measured(
        degrees, size=count("*"), volume=F.sum("strength")
    )
    return nodes, metrics["size"], metrics["volume"] or 0


def relabel_by_min_node(
    assignments: DataFrame, label_col: str, output_col: str, size_col: str
) -> DataFrame:
    """Replace ``label_col`` with each group's minimum node ID (``output_col``) and node count (``size_col``)."""
    groups = assignments.groupBy(label_col).agg(
        F.min("node").alias(output_col), count("*").alias(size_col)
    )
    return lookup_join(assignments, groups, [label_col]).drop(label_col)
