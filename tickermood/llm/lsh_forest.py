"""Candidate pair generation for similar sets using an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree a set has a *path* of MinHash values, and the tree is represented by sorting the sets by path.
Two sets with Jaccard similarity ``s`` share a prefix of length ``d`` with probability ``s ** d``. A set's *region* is
the longest prefix that it shares with enough other paths, so dense parts of a tree require long prefixes and sparse
parts allow short ones. Only adjacent sets are paired, which connects a region of any size with one pair per set.

Sets with the same path count once. Otherwise a large cluster of near duplicates would fill a region by itself and
never be paired with a second cluster that is just above the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    unhex,
    when,
    zip_with,
)

from tickermood.llm.arrays import flatten_bytes
from tickermood.llm.tasks import Columns, map_partitions

_HASH_BATCH_SIZE = 256


@dataclass(frozen=True)
class LshForest:
    """MinHash LSH forest for finding candidate pairs of similar sets.

    A region has at least ``region_size`` distinct paths, unless its prefix would be shorter than ``min_depth``.
    With the defaults, two sets with similarity 0.8 share no such prefix in any tree with probability 3e-6.
    """

    trees: int = 32
    depth: int = 12
    min_depth: int = 5
    region_size: int = 16

    @cached_property
    def _factors(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                0, 1 << 32, self.trees * self.depth, np.uint32
            )
            | 1
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute a set's MinHash signature, one byte per value, from the 32-bit hashes of its elements."""
        min_hashes = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (hashes[start : start + _HASH_BATCH_SIZE, None] * self._factors).min(
                    axis=0
                ),
                out=min_hashes,
            )
        return (min_hashes ^ min_hashes >> 8 ^ min_hashes >> 16).astype(np.uint8)

    @staticmethod
    def sketch(signatures: np.ndarray) -> np.ndarray:
        """Reduce each signature to one bit per value, packed into 64-bit words."""
        bits = np.packbits(signatures >> 7, axis=1)
        return np.pad(bits, [(0, 0), (0, -bits.shape[1] % 8)]).view(np.int64)

    def estimated_similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two sketches."""
        differing_bits = zip_with(left, right, lambda a, b: bit_count(a.bitwiseXOR(b)))
        return 1 - 2 * aggregate(differing_bits, lit(0), lambda acc, x: acc + x) / (
            self.trees * self.depth
        )

    def candidates(self, signatures_df: DataFrame) -> DataFrame:
        """Return distinct ``(one, other, shared)`` pairs of ``(node, signature)`` rows adjacent in some region.

        ``shared`` is the sum of their common prefix lengths. The trees are range-partitioned, so a dense region
        is spread over many tasks. The two sets on either side of a partition boundary are always paired.
        """
        tree = col("tree")
        prefix = unhex(lpad(F.hex(tree), 4, "0"))
        path = concat(
            prefix, substring("signature", tree * self.depth + 1, self.depth)
        ).alias("path")
        leaves_df = signatures_df.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        ).select(path, "node")
        sorted_df = leaves_df.repartitionByRange("path", "node").sortWithinPartitions(
            "path", "node"
        )
        adjacent_df = map_partitions(
            sorted_df, self._adjoining, "cut int, one long, other long, shared long"
        )

        pair_keys = [
            when(col("cut").isNull(), col(endpoint)) for endpoint in ("one", "other")
        ]
        pairs_df = adjacent_df.groupBy("cut", *pair_keys).agg(
            F.max("one").alias("one"),
            F.max("other").alias("other"),
            F.sum("shared").alias("shared"),
        )
        return pairs_df.select("one", "other", "shared").dropna()

    def _adjoining(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Pair adjacent leaves. Region sizes are underestimated near batch boundaries, which only adds pairs."""
        partition_id = TaskContext.get().partitionId()
        last_row = None
        for batch in batches:
            if last_row is None:
                yield [[partition_id], [None], batch["node"][:1], [0]]
            batch = pa.concat_batches(
                [batch] if last_row is None else [last_row, batch]
            )
            last_row = batch[-1:]
            nodes = batch["node"].to_numpy()
            paths = flatten_bytes(batch["path"])[0].reshape(len(nodes), -1)
            prefix_lengths = (
                np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
                    axis=1, dtype=np.int16
                )
                - 2
            )

            # Find the common prefix length of each region-sized window, then the maximum over each path's windows.
            same_region = prefix_lengths == self.depth
            branch_depths = prefix_lengths[~same_region]
            window_depths = sliding_window_view(
                np.pad(branch_depths, self.region_size - 1), self.region_size - 1
            ).min(axis=1)
            region_depths = np.maximum(
                sliding_window_view(window_depths, self.region_size).max(axis=1),
                self.min_depth,
            )
            same_region[~same_region] = branch_depths >= np.minimum(
                region_depths[1:], region_depths[:-1]
            )
            left = nodes[:-1][same_region]
            right = nodes[1:][same_region]
            yield [
                pa.nulls(len(left), pa.int32()),
                np.minimum(left, right),
                np.maximum(left, right),
                prefix_lengths[same_region],
            ]
        if last_row is not None:
            yield [[partition_id + 1], last_row["node"], [None], [0]]
