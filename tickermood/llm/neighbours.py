"""Approximate nearest neighbour search by multi-index hashing of learned binary codes.

Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation, and the signs of a rotated vector form its code.
Each substring of the code has its own hash table. Two codes within a Hamming radius ``r`` differ by at most ``r // m``
bits in one of their ``m`` substrings, so probing that far in each table finds them all (Norouzi, Punjani and Fleet,
2012). The search radius grows until it covers a shortlist of codes, whose vectors are reranked by exact distance.

Vectors are partitioned into shards and queries into blocks, so memory per task is independent of input size. How well
codes approximate distances depends on the data, so each shard calibrates its shortlist size on its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tickermood.llm.arrays import lengths_to_offsets, ranges
from tickermood.llm.tasks import Columns, map_groups
from tickermood.operators.ranking import get_top_k_per_group

CODE_BITS = 256
TRAINING_VECTORS = 8192
SHORTLIST = 200
TARGET_RECALL = 0.98
TRIAL_VECTORS = 128
# Each vector is shuffled once per block and each query once per shard, so keep these sizes comparable.
SHARD_VECTORS = 32_768
BLOCK_QUERIES = 16_384

_SUBSTRING_BITS = 16

# Given a shard's vectors and a block of queries, yields each query's candidates as row indices into the shard.
CandidateFinder = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as sign bits after subtracting ``centre`` and applying ``rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, bits: int = CODE_BITS, iterations: int = 20
    ) -> BinaryCoder:
        """Fit by alternately binarising the sample and solving for the rotation that minimises quantisation error."""
        if bits % 64:
            raise ValueError("a code must be a multiple of 64 bits")

        def orthogonalise(matrix: np.ndarray) -> np.ndarray:
            left, _, right = np.linalg.svd(matrix, full_matrices=False)
            return left @ right

        centre = np.median(sample, axis=0)
        norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        unit_vectors = (sample - centre) / np.where(norms > 0, norms, 1)
        rotation = orthogonalise(
            np.random.default_rng(0).standard_normal((len(centre), bits))
        )
        for _ in range(iterations):
            # Adding the current rotation preserves it in directions that the sample does not span.
            rotation = orthogonalise(
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
            )
        return cls(centre, rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        n_dims = min(vectors.shape[1], len(self.centre))
        signs = (vectors[:, :n_dims] - self.centre[:n_dims]) @ self.rotation[
            :n_dims
        ] > 0
        return np.packbits(signs, axis=1).view(np.uint64)


@cache
def _build_flip_masks(flipped_bits: int) -> np.ndarray:
    return np.flatnonzero(
        np.bitwise_count(np.arange(1 << _SUBSTRING_BITS)) == flipped_bits
    )


class MultiIndex:
    """Index of one shard's binary codes, with a hash table for each 16-bit substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.words = np.ascontiguousarray(codes.T)
        substrings = codes.view(np.uint16).T
        self.rows = np.argsort(substrings, axis=1, kind="stable")
        self.sizes = [
            np.bincount(column, minlength=1 << _SUBSTRING_BITS) for column in substrings
        ]
        self.starts = [lengths_to_offsets(sizes) for sizes in self.sizes]
        self.occupied = [sizes > 0 for sizes in self.sizes]

    def search(
        self, code: np.ndarray, at_least: int = 0, min_radius: int = 0
    ) -> tuple[np.ndarray, int]:
        """Return ``(rows, radius)`` for the smallest Hamming radius >= ``min_radius`` covering ``at_least`` rows."""
        substrings = code.view(np.uint16)
        n_rows = self.words.shape[1]
        unseen_distance = len(substrings) * _SUBSTRING_BITS + 1
        distances = np.full(n_rows, unseen_distance, np.int16)
        for radius in range(unseen_distance):
            # Increasing the radius by one requires one more flipped bit in just one of the tables.
            flipped_bits, table = divmod(radius, len(substrings))
            keys = _build_flip_masks(flipped_bits) ^ substrings[table]
            keys = keys.compress(self.occupied[table].take(keys))
            rows = self.rows[table].take(
                ranges(self.starts[table].take(keys), self.sizes[table].take(keys))
            )
            rows = rows.compress(distances.take(rows) == unseen_distance)
            distances[rows] = np.bitwise_count(
                self.words.take(rows, axis=1) ^ code[:, None]
            ).sum(0, np.int16)
            if radius >= min_radius and np.count_nonzero(distances <= radius) >= min(
                at_least, n_rows
            ):
                break
        return np.flatnonzero(distances <= radius), radius


def estimate_shortlist_size(
    vectors: np.ndarray, codes: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate the shortlist size needed to reach ``target_recall`` at ``k``, using sampled vectors as queries."""
    if len(vectors) <= k + 1:
        return len(vectors)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    ranks = []
    for query_index in np.unique(
        np.linspace(0, len(vectors) - 1, TRIAL_VECTORS).astype(int)
    ):
        nearest = np.argpartition(
            squared_norms - 2 * (vectors @ vectors[query_index]), k
        )[: k + 1]
        hamming_distances = np.bitwise_count(codes ^ codes[query_index]).sum(
            axis=1, dtype=np.int64
        )
        rank_offsets = lengths_to_offsets(np.bincount(hamming_distances))
        ranks.append(
            rank_offsets[hamming_distances[nearest[nearest != query_index]]] + 1
        )
    return int(np.quantile(np.concatenate(ranks), target_recall, method="higher"))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shortlist: int = SHORTLIST,
    target_recall: float = TARGET_RECALL,
    bits: int = CODE_BITS,
    training_vectors: int = TRAINING_VECTORS,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` approximate nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. The score is the Euclidean distance in double precision, and
    ties go to the smaller ``vec_id``. A query is compared only with vectors of the same dimension and a different id.
    Rows with a null id, or whose vector is null, zero or has a null or non-finite component, are ignored.
    Duplicate rows count once.

    The rotation is learned from at most ``training_vectors`` rows, but every row is indexed. Each shard increases
    ``shortlist`` until :data:`TRIAL_VECTORS` of its own vectors would reach ``target_recall``. If the queries come
    from a different distribution than the vectors, measure the actual recall with :func:`compute_recall`.
    """
    vectors = _filter_valid_vectors(vectors)
    sample = (
        vectors.orderBy(xxhash64("vec_id", "embedding"))
        .limit(training_vectors)
        .toArrow()["embedding"]
    )
    rows = sample.to_numpy()
    padded = np.zeros((max(len(rows), 1), max(map(len, rows), default=1)))
    for target, row in zip(padded, rows):
        target[: len(row)] = row
    coder = BinaryCoder.fit(np.unique(padded, axis=0), bits)

    def find_candidates(shard: np.ndarray, block: np.ndarray) -> Iterator[np.ndarray]:
        codes = coder.encode(shard)
        index = MultiIndex(codes)
        min_candidates = max(
            shortlist, k + 1, estimate_shortlist_size(shard, codes, k, target_recall)
        )
        return (index.search(code, min_candidates)[0] for code in coder.encode(block))

    return _search(
        vectors,
        _filter_valid_vectors(queries),
        find_candidates,
        k,
        shard_vectors,
        block_queries,
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Find exact neighbours by brute force, with the same inputs and output as :func:`find_nearest_neighbours`."""

    def select_all_candidates(
        shard: np.ndarray, block: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (np.arange(len(shard)) for _ in block)

    return _search(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        select_all_candidates,
        k,
        SHARD_VECTORS,
        BLOCK_QUERIES,
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    joined_df = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so checking the maximum absolute value catches every non-finite value.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = array_contains("embedding", float("inf")).isNotNull()
    return typed_df.where(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _sort_vectors_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding vectors."""
    ids = table["vec_id"].to_numpy()
    matrix = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    sort_indices = np.lexsort([matrix.sum(axis=1), ids])
    return ids[sort_indices], matrix[sort_indices]


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    find_candidates: CandidateFinder,
    k: int,
    shard_vectors: int,
    block_queries: int,
) -> DataFrame:
    """Rank candidates for every pair of shard and query block, then merge the results into a top ``k`` per query."""

    def rank_candidates(tile: pa.Table) -> Columns:
        is_query = tile["asks"].to_numpy()
        if is_query.all() or not is_query.any():
            return []
        (ids, shard), (query_ids, block) = _sort_vectors_by_id(
            tile.filter(~is_query)
        ), _sort_vectors_by_id(tile.filter(is_query))
        results = []
        for query_id, query, candidates in zip(
            query_ids, block, find_candidates(shard, block)
        ):
            candidates = candidates[ids[candidates] != query_id]
            distances = np.linalg.norm(shard[candidates] - query, axis=1)
            top_k = np.argsort(distances, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
        return [np.concatenate(column) for column in zip(*results)]

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), n_buckets).cast("int")

    def replicate_to_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    n_shards = vectors.count() // shard_vectors + 1
    n_blocks = queries.count() // block_queries + 1
    # Duplicate rows would all hash to the same shard, so deduplicate first, starting map-side before the shuffle.
    sharded_vectors_df = vectors.distinct().select(
        "*",
        hash_to_bucket(n_shards).alias("shard"),
        replicate_to_buckets(n_blocks).alias("block"),
    )
    query_blocks_df = queries.distinct().select(
        "*",
        replicate_to_buckets(n_shards).alias("shard"),
        hash_to_bucket(n_blocks).alias("block"),
    )
    combined_df = sharded_vectors_df.withColumn("asks", lit(False)).union(
        query_blocks_df.withColumn("asks", lit(True))
    )
    tiles_df = combined_df.withColumn("length", size("embedding"))
    scored_df = map_groups(
        tiles_df,
        ["shard", "block", "length"],
        rank_candidates,
        "query_id long, vec_id long, score double",
    )
    return get_top_k_per_group(scored_df, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )
