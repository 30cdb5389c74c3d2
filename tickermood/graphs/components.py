"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tickermood.graphs.links import relabel_by_min_node
from tickermood.operators.joins import fits_broadcast, lookup_join
from tickermood.workspace import materialize, materialize_measured


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node to its connected component, labelled with the component's minimum node ID.

    Rewires edges until each component is a star around that node, using the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves long paths.
    """

    def get_min_neighbors(oriented_edges: DataFrame, join_key: str) -> DataFrame:
        return oriented_edges.groupBy(col("high").alias(join_key)).agg(
            F.min("low").alias("least")
        )

    endpoint_cols = edges.columns[:2]
    oriented_edges = materialize(
        edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
    )
    can_broadcast = fits_broadcast(oriented_edges)
    has_changes = True
    while has_changes:
        # Large-star: replace each edge's low endpoint with that endpoint's minimum lower neighbor, if any.
        large_star = lookup_join(
            oriented_edges,
            get_min_neighbors(oriented_edges, "low"),
            ["low"],
            "left",
            can_broadcast,
        ).select(
            "high",
            coalesce("least", "low").alias("low"),
            col("least").isNotNull().alias("moved"),
        )
        # Small-star: reconnect each node's other lower neighbors to its minimum neighbor.
        should_rewire = col("low") != col("least")
        small_star = lookup_join(
            large_star,
            get_min_neighbors(large_star, "high"),
            ["high"],
            small=can_broadcast,
        ).select(
            when(should_rewire, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | should_rewire).alias("moved"),
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        oriented_edges, metrics = materialize_measured(
            deduplicated, moved=count_if("moved")
        )
        has_changes = metrics["moved"] > 0
    assignments = oriented_edges.select(
        explode(array("high", "low")).alias("node"), "low"
    ).distinct()
    return relabel_by_min_node(assignments, "low", "group_name", "group_size")
