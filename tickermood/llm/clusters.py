"""Connected components of a graph given as edges between integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tickermood.graphs.components import find_connected_components
from tickermood.llm.tasks import Columns, map_partitions
from tickermood.workspace import materialize, materialize_measured

_EDGES_PER_TASK = 1_000_000


def find_min_reachable_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` rows for all connected nodes. The first two columns define each edge.

    Each partition is first contracted into star graphs, which saves most iterations of the distributed algorithm.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if endpoints := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = nodes[
                find_min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))
            ]
            yield [nodes[nodes != roots], roots[nodes != roots]]

    materialized_edges, metrics = materialize_measured(
        edges.select(edges.columns[:2]), size=count("*")
    )
    coalesced_edges = materialized_edges.coalesce(
        metrics["size"] // _EDGES_PER_TASK + 1
    )
    components_df = find_connected_components(
        map_partitions(coalesced_edges, contract_partition, "node long, root long")
    )
    return materialize(
        components_df.select("node", col("group_name").alias("component"))
    )
