"""Near-duplicate document clustering by the Jaccard similarity of word shingles.

1. Documents with the same words are collapsed into one *node*, so exact duplicates add no further cost.
2. An :class:`~tickermood.llm.lsh_forest.LshForest` generates candidate pairs of nodes. Pairs that are even loosely
   similar are merged into *neighbourhoods*. A rejected pair leaves a gap in its region's chain and may separate near
   duplicates, so neighbourhoods at such gaps are also merged wherever an exact bound allows an edge between them.
3. Within a neighbourhood, edges are verified on the full shingle sets. Each task processes a bounded *block* of
   members and emits only their connected components, never all pairs.

When a neighbourhood spans several blocks, its most central member, the *pivot*, is replicated to each of them. This
resolves a large cluster of near duplicates in linear time. Members that are not connected to the pivot in their own
block are then compared with every block, so that no edge is missed.

DataFrames are materialised before joins on potentially skewed keys, so adaptive query execution can split those keys.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tickermood.llm.arrays import matrix_to_list_array
from tickermood.llm.clusters import components, find_min_reachable_nodes
from tickermood.llm.frames import (
    SHUFFLE_CLEANUP_SETTINGS,
    row_key,
    settings,
    apply_bloom_filter,
    select_texts,
    without,
)
from tickermood.llm.lsh_forest import LshForest
from tickermood.llm.tasks import Columns, map_groups, map_slices
from tickermood.workspace import materialize, staged

# Reject candidate pairs whose estimated similarity is this far below the threshold (about eight standard errors).
ESTIMATE_MARGIN = 0.25

# Fixed overhead added to each member's shingle count, which bounds the number of members per block.
_MEMBER_WEIGHT = 1000
_SHINGLE_BATCH_SIZE = 4096


def _words(text: bytes) -> list[bytes]:
    """Tokenise into lower-case words. On bytes, only A to Z are lower-cased and only ASCII whitespace delimits."""
    return text.lower().split()


def _hash_shingles(shingles: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))


@dataclass(frozen=True)
class NearDeduplicator:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    A text with fewer words is a single shingle. A null, empty or blank text has no shingles and is never linked.
    ``block_shingles`` bounds memory per task and does not change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()
    block_shingles: int = 400_000

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

        ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it is the row's own id.
        It is null only if the component has no non-null id. Duplicate rows get the same result.
        """
        is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return self._grouped(documents).select(
            "doc_id", "n_shingles", "component_id", is_kept
        )

    def survivors(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping the row with the smallest id and all its columns."""
        key_stats_df = self._grouped(documents).where("n_shingles > 0").groupBy("key")
        key_stats_df = key_stats_df.agg(
            F.count("*").alias("rows"),
            F.max(col("key") == col("keeper")).alias("stays"),
        )
        duplicate_keys_df = materialize(
            key_stats_df.where("rows > 1 OR NOT stays").select("key", "stays")
        )
        keyed_df = documents.select(
            struct("*").alias("document"), row_key().alias("key")
        )
        retained_keys_df = duplicate_keys_df.where("stays")
        deduplicated_df = (
            apply_bloom_filter(keyed_df, retained_keys_df, ["key"])
            .join(retained_keys_df, "key", "semi")
            .dropDuplicates(["key"])
        )
        return (
            without(keyed_df, duplicate_keys_df, ["key"])
            .unionByName(deduplicated_df)
            .select("document.*")
        )

    def _grouped(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``key``, its ``component_id`` and the key of the component's canonical row, ``keeper``."""
        texts_df = select_texts(documents).select(
            "doc_id", row_key().alias("key"), col("text").cast("binary")
        )
        schema = "doc_id long, key binary, content binary, n_shingles long, signature binary, sketch array<long>"
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        with (
            settings(documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS),
            ExitStack() as stack,
        ):
            signatures_df = stack.enter_context(
                staged(map_slices(texts_df, self._sign, schema))
            )
            content_groups = signatures_df.where("n_shingles > 0").groupBy(
                "content", "n_shingles", "signature", "sketch"
            )
            numbered_df = content_groups.agg(F.min(sort_key).alias("first")).withColumn(
                "node", monotonically_increasing_id()
            )
            nodes_df = stack.enter_context(staged(numbered_df))
            members_df = stack.enter_context(
                staged(self._neighbourhoods(nodes_df, texts_df))
            )

            components_df = nodes_df.select("node", "content", "first").join(
                components(self._links(members_df)), "node", "left"
            )
            components_df = materialize(
                components_df.withColumn("component", coalesce("component", "node"))
            )
            canonical_df = materialize(
                components_df.groupBy("component").agg(F.min("first").alias("best"))
            )
            canonical_row = coalesce("best", sort_key)
            canonical_cols = canonical_row["doc_id"].alias(
                "component_id"
            ), canonical_row["key"].alias("keeper")
            labelled_df = signatures_df.join(
                components_df.join(canonical_df, "component"), "content", "left"
            )
            return materialize(
                labelled_df.select("doc_id", "key", "n_shingles", *canonical_cols)
            )

    def _shingles(self, words: list[bytes]) -> set[bytes]:
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[start:]
                        for start in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def _sign(self, batch: pa.RecordBatch) -> Columns:
        content_hashes, sizes, signatures = [], [], []
        for words in map(_words, batch["text"].to_pylist()):
            shingles = self._shingles(words)
            content_hashes.append(sha256(b" ".join(words)).digest())
            sizes.append(len(shingles))
            signatures.append(
                self.forest.signature(_hash_shingles(shingles).astype(np.uint32))
            )
        sketches = matrix_to_list_array(self.forest.sketch(np.stack(signatures)))
        return [
            batch["doc_id"],
            batch["key"],
            content_hashes,
            sizes,
            list(map(bytes, signatures)),
            sketches,
        ]

    def _blocks_needed(self) -> Column:
        return ceil(F.sum(col("n_shingles") + _MEMBER_WEIGHT) / self.block_shingles)

    def _neighbourhoods(self, nodes_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Return ``(node, neighbourhood, pivot, blocks, n_shingles, text)`` for each node that may have an edge."""
        pairs_df = self.forest.candidates(nodes_df.select("node", "signature"))
        for endpoint in ("one", "other"):
            pairs_df = pairs_df.join(
                nodes_df.select(
                    col("node").alias(endpoint),
                    col("sketch").alias(f"{endpoint}_sketch"),
                ),
                endpoint,
            )
        similarity = self.forest.estimated_similarity(
            col("one_sketch"), col("other_sketch")
        )
        is_similar = (similarity >= self.threshold - ESTIMATE_MARGIN).alias("alike")
        pairs_df = materialize(pairs_df.select("one", "other", "shared", is_similar))

        endpoints_df = pairs_df.where("alike").select(
            explode(array("one", "other")).alias("node"), "shared"
        )
        members_df = self._bridged(
            components(pairs_df.where("alike")),
            pairs_df.where("NOT alike"),
            nodes_df,
            texts_df,
        )
        members_df = members_df.withColumnRenamed("component", "neighbourhood")
        members_df = members_df.join(
            endpoints_df.groupBy("node").agg(F.sum("shared").alias("centrality")),
            "node",
            "left",
        )
        members_df = materialize(
            members_df.join(nodes_df.select("node", "n_shingles", "first.key"), "node")
        )
        pivot = F.max(struct("centrality", "node"))["node"].alias("pivot")
        block_plans_df = materialize(
            members_df.groupBy("neighbourhood").agg(
                pivot, self._blocks_needed().alias("blocks")
            )
        )
        member_texts_df = apply_bloom_filter(
            texts_df.drop("doc_id"), members_df, ["key"]
        ).dropDuplicates(["key"])
        return (
            members_df.join(block_plans_df, "neighbourhood")
            .join(member_texts_df, "key")
            .drop("key", "centrality")
        )

    def _bridged(
        self,
        components_df: DataFrame,
        rejected_pairs_df: DataFrame,
        nodes_df: DataFrame,
        texts_df: DataFrame,
    ) -> DataFrame:
        """Return ``(node, component)``, merging components at rejected pairs wherever they may share an edge."""
        labelled_df = nodes_df.select("node", "first.key").join(
            components_df, "node", "left"
        )
        labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
        for endpoint in ("one", "other"):
            rejected_pairs_df = rejected_pairs_df.join(
                components_df.toDF(endpoint, f"{endpoint}_chain"), endpoint, "left"
            )
        left = coalesce("one_chain", "one")
        right = coalesce("other_chain", "other")
        split_components_df = (
            rejected_pairs_df.where(left != right)
            .select(explode(array(left, right)).alias("component"))
            .distinct()
        )
        candidates_df = materialize(labelled_df.join(split_components_df, "component"))
        if candidates_df.isEmpty():
            return components_df
        candidate_texts_df = apply_bloom_filter(
            texts_df.drop("doc_id"), candidates_df, ["key"]
        ).dropDuplicates(["key"])
        rare_shingles_df = self._rare_shingles(
            candidates_df.join(candidate_texts_df, "key")
        )
        min_components_df = rare_shingles_df.groupBy("shingle").agg(
            F.min("component").alias("first")
        )
        merge_edges_df = (
            rare_shingles_df.join(min_components_df, "shingle")
            .where("component != first")
            .select("component", "first")
        )
        merge_edges_df = materialize(merge_edges_df.distinct())
        return (
            components_df
            if merge_edges_df.isEmpty()
            else components(components_df.union(merge_edges_df))
        )

    def _rare_shingles(self, members_df: DataFrame) -> DataFrame:
        """Return materialised ``(shingle, component)`` blocking keys, such that any two similar members share one.

        This is prefix filtering. An edge requires sharing at least ``threshold`` of a member's shingles, so with those
        ranked by descending document frequency, a linked pair's rarest common shingle ranks at least that far down
        in both. A member with too many unique shingles has no shared one in that range and produces no keys.
        """

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            shingle_hashes = [
                _hash_shingles(self._shingles(_words(text)))
                for text in batch["text"].to_pylist()
            ]
            sizes = np.array(list(map(len, shingle_hashes)))
            member_cols = batch["node"].to_numpy(), batch["component"].to_numpy(), sizes
            return [
                np.concatenate(shingle_hashes).view(np.int64),
                *(column.repeat(sizes) for column in member_cols),
            ]

        schema = "shingle long, node long, component long, n_shingles long"
        rank = (
            row_number()
            .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
            .cast("long")
        )
        with (
            staged(
                map_slices(
                    members_df.select("node", "component", "text"),
                    explode_shingles,
                    schema,
                )
            ) as shingles_df,
            staged(
                shingles_df.groupBy("shingle").count().where("count > 1")
            ) as shared_shingles_df,
        ):
            ranked_df = shingles_df.join(shared_shingles_df, "shingle").withColumn(
                "rank", rank
            )
            rare_shingles_df = ranked_df.where(
                self._reaches(col("rank"), col("n_shingles"))
            )
            return materialize(
                rare_shingles_df.select("shingle", "component").distinct()
            )

    def _links(self, members_df: DataFrame) -> DataFrame:
        """Return ``(node, root)`` pairs with the same connected components as the graph of verified edges."""

        def hashed_block(count_col: str) -> Column:
            return array(pmod(xxhash64("node"), count_col))

        def all_blocks(count_col: str) -> Column:
            return sequence(lit(0), col(count_col) - 1)

        def assign_tiles(
            df: DataFrame, column_blocks: Column, row_blocks: Column
        ) -> DataFrame:
            df = df.withColumn("across", explode(column_blocks)).withColumn(
                "down", explode(row_blocks)
            )
            return df.select("neighbourhood", "across", "down", "node", "pivot", "text")

        def verify_edges(tiles_df: DataFrame) -> DataFrame:
            return map_groups(
                tiles_df,
                ["neighbourhood", "across", "down"],
                self._connect,
                "node long, root long",
            )

        assigned_blocks = when(
            col("node") == col("pivot"), all_blocks("blocks")
        ).otherwise(hashed_block("blocks"))
        edges_df = materialize(
            verify_edges(assign_tiles(members_df, assigned_blocks, array(lit(0))))
        )

        multi_block_df = members_df.where("blocks > 1")
        disconnected_df = multi_block_df.where("node != pivot").join(
            edges_df.toDF("node", "pivot"), ["node", "pivot"], "anti"
        )
        unmatched_df = materialize(disconnected_df)
        if unmatched_df.isEmpty():
            return edges_df
        unmatched_df = materialize(self._linkable(unmatched_df, multi_block_df))
        block_counts_df = materialize(
            unmatched_df.groupBy("neighbourhood").agg(
                self._blocks_needed().alias("depth")
            )
        )
        member_tiles_df = assign_tiles(
            multi_block_df.join(block_counts_df, "neighbourhood"),
            hashed_block("blocks"),
            all_blocks("depth"),
        )
        unmatched_tiles_df = assign_tiles(
            unmatched_df.join(block_counts_df, "neighbourhood"),
            all_blocks("blocks"),
            hashed_block("depth"),
        )
        return edges_df.union(
            verify_edges(member_tiles_df.union(unmatched_tiles_df))
        ).distinct()

    def _linkable(
        self, unmatched_df: DataFrame, multi_block_df: DataFrame
    ) -> DataFrame:
        """Filter out unmatched members with too many unique shingles to meet the threshold with any other member."""

        def count_shingles(batch: pa.RecordBatch) -> Columns:
            shingle_hashes = [
                _hash_shingles(self._shingles(_words(text)))
                for text in batch["text"].to_pylist()
            ]
            shingles, first_indices, frequencies = np.unique(
                np.concatenate(shingle_hashes), return_index=True, return_counts=True
            )
            return [
                shingles.view(np.int64),
                batch["node"]
                .to_numpy()
                .repeat(list(map(len, shingle_hashes)))[first_indices],
                frequencies,
            ]

        frequencies_df = map_slices(
            multi_block_df.select("node", "text"),
            count_shingles,
            "shingle long, node long, holders long",
        )
        frequencies_df = frequencies_df.groupBy("shingle").agg(
            F.min("node").alias("node"), F.sum("holders").alias("holders")
        )
        unique_counts_df = (
            frequencies_df.where("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        max_intersection = col("n_shingles") - coalesce("private", lit(0))
        return unmatched_df.join(unique_counts_df, "node", "left").where(
            self._reaches(max_intersection, col("n_shingles"))
        )

    def _reaches(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the similarity threshold in integer arithmetic, so that a pair exactly at it is linked."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator

    def _connect(self, tile: pa.Table) -> Columns:
        """Find a tile's connected components by exact Jaccard similarity. The pivot is the root of its component."""
        texts = dict(zip(tile["node"].to_pylist(), tile["text"].to_pylist()))
        pivot = tile["pivot"][0].as_py()
        nodes = np.array(sorted(texts, key=lambda node: (node != pivot, node)))
        vocabulary, id_counter = {}, count()
        shingle_ids = [
            np.fromiter(
                map(
                    vocabulary.setdefault, self._shingles(_words(texts[n])), id_counter
                ),
                np.int64,
            )
            for n in nodes
        ]
        sizes = np.array(list(map(len, shingle_ids)))
        flat_ids = np.concatenate(shingle_ids)

        is_shared = np.bincount(flat_ids) > 1
        rows = np.arange(len(nodes)).repeat(sizes)[is_shared[flat_ids]]
        batch_ids, columns = np.divmod(
            np.cumsum(is_shared)[flat_ids[is_shared[flat_ids]]], _SHINGLE_BATCH_SIZE
        )
        intersections = np.zeros((len(nodes), len(nodes)), np.int64)
        for batch_id in np.unique(batch_ids):
            incidence = np.zeros((len(nodes), _SHINGLE_BATCH_SIZE), np.float32)
            incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)

        roots = nodes[
            find_min_reachable_nodes(
                len(nodes),
                *np.nonzero(
                    self._reaches(intersections, sizes[:, None] + sizes - intersections)
                ),
            )
        ]
        return [nodes[nodes != roots], roots[nodes != roots]]
