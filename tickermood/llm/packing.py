"""Pack documents into training sequences so that lexically related documents are adjacent.

A *seed* document is used as a BM25 query over the whole corpus, and its top-ranked unused neighbours fill its context
window. The neighbour that overflows the window is split, and its remainder seeds the next window of the same *chain*.

Many chains are built concurrently, so one corpus scan serves a whole batch of seeds. Seeds select hits sequentially. A
seed with too few unclaimed hits selects none and retries with a larger search depth in the next scan. Once the
remaining documents, including chain remainders, fit in one index, they are packed as a single chain, so only one
sequence needs padding.

Every seed is scored against every unused document, so the cost is quadratic in the corpus size.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    when,
    xxhash64,
)

from tickermood.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from tickermood.llm.bm25 import TERM_COUNT, CorpusStatistics, InvertedIndex, hash_terms
from tickermood.llm.frames import SHUFFLE_CLEANUP_SETTINGS, settings, select_texts
from tickermood.llm.retrieval import (
    NEIGHBOUR,
    find_nearest_neighbours,
    exclude_documents,
    unpack_postings,
)
from tickermood.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    map_slices,
    table_maker,
)
from tickermood.llm.tokenizing import TextEncoder
from tickermood.llm.words import count_pairs
from tickermood.workspace import materialize, staged

SEQUENCE_TOKENS = 1024
SHARD_BYTES = 4 << 20

# Fixed overhead in bytes added to each document's text size, which caps the number of documents per shard.
_DOCUMENT_WEIGHT = 256
# Limits on the memory used by one search batch. Seeds that do not fit are deferred to a later batch.
_SEEDS_AT_ONCE = 8192
_HITS_AT_ONCE = 1 << 20
_SEED_BYTES_AT_ONCE = 48 << 20
_INITIAL_SEARCH_DEPTH = 64
# Number of placements to buffer before materializing them and removing the used documents from the pool.
_PLACEMENT_BATCH_SIZE = 1 << 17
# A placement assigns the first ``length`` of a document's remaining ``tokens`` ids to ``position`` in a chain.
_PLACEMENT_SCHEMA = "number long, tokens long, length long, chain long, position long"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    # Tasks process one slice at a time, so larger batches would only be buffered in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES),
    # Keep placements columnar instead of embedding them in the query plan as row objects.
    "spark.sql.execution.arrow.localRelationThreshold": "0",
    # Ids and counts have few repeated runs, so they only compress with a codec that uses entropy coding.
    "spark.sql.parquet.compression.codec": "zstd",
}


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents and return their pieces as ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    Every token of every row belongs to exactly one piece. Null or empty text encodes to just the end-of-document id.
    ``start`` is the piece's position in its document and ``offset`` is its position in its sequence. ``ids`` are
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive. Score ties, such as between
    texts that share no word with the seed, are broken by ascending ``doc_id``, nulls first. Rows are not deduplicated.
    """
    spark = documents.sparkSession
    with settings(spark, _SETTINGS), ExitStack() as pool_stack:
        # The statistics have a fixed size: one value per hashed term.
        corpus_stats = spark.sparkContext.broadcast(
            _compute_corpus_statistics(select_texts(documents))
        )
        pa.default_memory_pool().release_unused()
        encoded = materialize(_encode_documents(select_texts(documents), encoder))
        pool = encoded.select(
            "number", col("doc_tokens").alias("tokens"), "weight", "terms", "counts"
        )
        placements, chain_ids = [], count(1)
        while (
            packer := _PackingPass(
                pool, corpus_stats, sequence_tokens, shard_bytes, chain_ids
            )
        ).exceeds(2 * shard_bytes):
            placements.append(materialize(packer.run()))
            placed_counts = (
                placements[-1].groupBy("number").agg(F.sum("length").alias("gone"))
            )
            remaining = pool.join(placed_counts, "number", "left").withColumn(
                "tokens", expr("tokens - coalesce(gone, 0)")
            )
            with pool_stack.pop_all():
                pool = pool_stack.enter_context(
                    staged(remaining.where("tokens > 0").drop("gone"))
                )
        placements.append(
            materialize(_pack_final_chain(pool, corpus_stats, sequence_tokens))
        )
    return _pieces(
        encoded, reduce(DataFrame.union, placements), sequence_tokens, encoder.id_type
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return ``(sequence_id, n_tokens, ids)`` rows, padded to full length unless ``n_tokens`` is a power of two."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = rpad("ids", 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute BM25 statistics over all documents."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The document frequency of each term, followed by the total document and word counts.
        totals = np.zeros(TERM_COUNT + 2, np.int64)
        for batch in batches:
            terms, offsets = hash_terms(batch["text"])
            np.add.at(totals, count_pairs(offsets_to_row_indices(offsets), terms)[1], 1)
            totals[TERM_COUNT:] += len(batch), len(terms)
        nonzero_indices = np.flatnonzero(totals)
        yield [nonzero_indices, totals[nonzero_indices]]

    aggregated = (
        map_partitions(texts, count_terms, "cell int, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(TERM_COUNT + 2, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return CorpusStatistics.of_counts(totals[:TERM_COUNT], *totals[TERM_COUNT:])


def _encode_documents(texts: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Compute each row's token ids and postings, keyed by a unique ``number`` that increases with ``doc_id``."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        term_hashes, offsets = hash_terms(batch["text"])
        rows, *postings = count_pairs(offsets_to_row_indices(offsets), term_hashes)
        posting_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        terms, counts = (
            to_binary_array(values.astype("<i4"), posting_offsets)
            for values in postings
        )
        ids, offsets = encoder.encode(batch["text"])
        return [
            *batch.columns[:3],
            np.diff(offsets),
            terms,
            counts,
            to_binary_array(ids, offsets),
        ]

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ("doc_id", "hash")
    partitioned = texts.withColumn(
        "hash", xxhash64("doc_id", "text")
    ).repartitionByRange(num_partitions, *sort_keys)
    weight = octet_length("text").cast("long") + _DOCUMENT_WEIGHT
    numbered = partitioned.sortWithinPartitions(*sort_keys).select(
        monotonically_increasing_id(), "doc_id", weight, "text"
    )
    schema = "number long, doc_id long, weight long, doc_tokens long, terms binary, counts binary, ids binary"
    return map_slices(
        numbered.toDF("number", "doc_id", "weight", "text"), encode_batch, schema
    )


class _Seed(NamedTuple):
    """A document's remaining ``tokens`` ids, to be placed at ``position`` in a chain."""

    number: int
    tokens: int
    weight: int
    chain: int
    position: int = 0
    depth: int = _INITIAL_SEARCH_DEPTH


class _PackingPass:
    """Fills a bounded number of windows from the ``pool`` of documents that have ``tokens`` left to place."""

    def __init__(
        self,
        pool: DataFrame,
        corpus_stats: Broadcast[CorpusStatistics],
        window: int,
        shard_bytes: int,
        chain_ids: Iterator[int],
    ) -> None:
        self._pool = pool
        self._corpus = corpus_stats
        self._chains = chain_ids
        self._window = window
        self._shard_bytes = shard_bytes
        self._unused_tokens, self._unused_weight = (
            n or 0 for n in pool.groupBy().sum("tokens", "weight").first()
        )
        self._used = set()
        self._placements = [array("q") for _ in _PLACEMENT_SCHEMA.split(",")]

    def exceeds(self, threshold_bytes: int) -> bool:
        """Return whether the unused documents exceed ``threshold_bytes`` and have enough tokens to fill a window."""
        return (
            self._unused_weight > threshold_bytes
            and self._unused_tokens >= self._window
        )

    def run(self) -> DataFrame:
        """Return the placements for complete windows, leaving each chain's final remainder unplaced."""
        seeds, max_seeds = [], min(
            self._unused_tokens // (12 * self._window) + 1, _SEEDS_AT_ONCE
        )
        while (
            self.exceeds(self._shard_bytes)
            and len(self._placements[0]) < _PLACEMENT_BATCH_SIZE
        ):
            if 2 * len(seeds) < max_seeds:
                seeds += self._fresh_seeds(max_seeds - len(seeds), seeds)
            cum_hits, cum_bytes = np.cumsum(
                [(seed.depth, seed.weight) for seed in seeds], axis=0
            ).T
            batch_size = max(
                np.count_nonzero(
                    (cum_hits <= _HITS_AT_ONCE) & (cum_bytes <= _SEED_BYTES_AT_ONCE)
                ),
                1,
            )
            # Seeds with the smallest search depth select first, since the others have more fallback candidates.
            seed_batch = sorted(seeds[:batch_size], key=lambda seed: seed.depth)
            seeds = [
                *seeds[batch_size:],
                *map(self._fill, seed_batch, self._search(seed_batch)),
            ]
            seeds = [seed for seed in seeds if self._is_open(seed)]
        spark = self._pool.sparkSession
        columns = [np.asarray(column) for column in self._placements]
        return spark.createDataFrame(table_maker(spark, _PLACEMENT_SCHEMA)(columns))

    def _is_open(self, seed: _Seed) -> bool:
        """Return whether the seed has tokens left and has not been claimed by another chain.

        A remainder is reserved for its own chain, but any chain may claim a document that has not yet started one.
        """
        return seed.tokens > 0 and (seed.position > 0 or seed.number not in self._used)

    def _fresh_seeds(self, num_seeds: int, seeds: list[_Seed]) -> list[_Seed]:
        excluded = _to_sorted_array([*self._used, *(seed.number for seed in seeds)])
        sizes = self._pool.select(*NEIGHBOUR.names).coalesce(
            self._pool.sparkSession.sparkContext.defaultParallelism
        )
        available = map_slices(
            sizes,
            lambda batch: exclude_documents(batch, excluded).columns,
            "number long, tokens long, weight long",
        )
        return [
            _Seed(*row, next(self._chains))
            for row in available.orderBy("number").limit(num_seeds).collect()
        ]

    def _search(self, seeds: list[_Seed]) -> list[Row]:
        """Collect each seed's selected hits. The much larger query terms and unselected hits stay on the executors."""
        depths = {seed.number: seed.depth for seed in seeds}
        seed_keys = self._pool.sparkSession.createDataFrame(
            pa.table({"number": _to_sorted_array(depths)})
        )
        queries = self._pool.join(broadcast(seed_keys), "number", "semi")
        hits = find_nearest_neighbours(
            self._pool,
            _to_sorted_array(self._used),
            queries,
            depths,
            self._corpus,
            self._shard_bytes,
        )
        select_hits = partial(_select_hits, seeds=seeds, window=self._window)
        return map_partitions(
            hits.repartition(1), select_hits, "neighbours binary, rank long"
        ).collect()

    def _fill(self, seed: _Seed, selection: Row) -> _Seed:
        """Fill the seed's window and return the next seed. With too few hits, return it with a larger search depth."""
        if not self._is_open(seed):
            return seed
        neighbours, rank = selection
        if neighbours is None:
            return seed._replace(depth=4 * seed.depth)

        selected = [seed[:3], *np.frombuffer(neighbours, NEIGHBOUR).tolist()]
        position = seed.position
        remainder = sum(tokens for _, tokens, _ in selected) % self._window
        for number, tokens, weight in selected:
            length = tokens - remainder * (number == selected[-1][0])
            for column, value in zip(
                self._placements, (number, tokens, length, seed.chain, position)
            ):
                column.append(value)
            position += length
            if number not in self._used:
                self._used.add(number)
                self._unused_tokens -= tokens
                self._unused_weight -= weight
        return _Seed(
            number,
            remainder,
            weight,
            seed.chain,
            position,
            max(3 * rank, _INITIAL_SEARCH_DEPTH),
        )


def _to_sorted_array(numbers: Iterable[int]) -> np.ndarray:
    return np.sort(np.fromiter(numbers, np.int64))


def _select_hits(
    batches: Iterator[pa.RecordBatch], seeds: list[_Seed], window: int
) -> Iterator[Columns]:
    """For each seed in order, greedily select the hits that fill its window (or null) and count the hits scanned."""
    hits_by_query = {
        query: hits
        for batch in batches
        for query, hits in zip(*batch.to_pydict().values())
    }
    used, selections = set(), []
    for seed in seeds:
        hits, selected, capacity, rank = (
            np.frombuffer(hits_by_query[seed.number], NEIGHBOUR),
            [],
            -seed.tokens % window,
            0,
        )
        while capacity > 0 and rank < len(hits):
            number, tokens, _ = hits[rank].item()
            if number != seed.number and number not in used:
                selected.append(rank)
                capacity -= tokens
            rank += 1
        if capacity > 0 or (seed.position == 0 and seed.number in used):
            selections.append((None, rank))
        else:
            used.update([seed.number], hits["number"][selected].tolist())
            selections.append((hits[selected].tobytes(), rank))
    yield list(zip(*selections))


def compute_retrieval_order(
    token_counts: np.ndarray, index: InvertedIndex, window: int
) -> np.ndarray:
    """Return document indices in packing order, filling each window with the nearest neighbours of its seed."""
    order = []
    packed_tokens = 0
    used = np.zeros(len(token_counts), bool)
    while len(order) < len(token_counts):
        # A window with no carried-over remainder uses the first unused document as its seed.
        scores = (
            index.scores(order[-1])
            if packed_tokens % window
            else np.zeros(len(token_counts))
        )
        scores[used], target_tokens = -np.inf, packed_tokens + (
            -packed_tokens % window or 1
        )
        while packed_tokens < target_tokens and len(order) < len(token_counts):
            best_index = scores.argmax()
            order.append(best_index)
            used[best_index], scores[best_index] = True, -np.inf
            packed_tokens += token_counts[best_index]
    return np.array(order)


def _pack_final_chain(
    pool: DataFrame, corpus_stats: Broadcast[CorpusStatistics], window: int
) -> DataFrame:
    """Pack a pool that fits in one index into a single chain and return its placements."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if all_batches := list(batches):
            shard = pa.concat_batches(all_batches).sort_by("number")
            tokens = shard["tokens"].to_numpy()
            order = compute_retrieval_order(
                tokens,
                InvertedIndex(*unpack_postings(shard), len(shard), corpus_stats.value),
                window,
            )
            tokens = tokens[order]
            yield [
                shard["number"].take(order),
                tokens,
                tokens,
                np.zeros_like(tokens),
                lengths_to_offsets(tokens)[:-1],
            ]

    return map_partitions(pool.coalesce(1), pack_partition, _PLACEMENT_SCHEMA)


def _pieces(
    encoded: DataFrame, placements: DataFrame, window: int, id_type: np.dtype
) -> DataFrame:
    """Split the placed token ids at window boundaries and widen them from ``id_type`` to 32 bits."""

    def split_at_window_boundaries(batch: pa.RecordBatch) -> Columns:
        doc_offset, length, chain, position = (
            column.to_numpy() for column in batch.columns[:4]
        )
        window_counts = (position + length - 1) // window - position // window + 1
        rows = offsets_to_row_indices(lengths_to_offsets(window_counts))
        windows = ranges(position // window, window_counts)
        starts = np.maximum(windows * window, position[rows])
        lengths = np.minimum((windows + 1) * window, (position + length)[rows]) - starts
        return [
            batch["doc_id"].take(rows),
            (doc_offset - position)[rows] + starts,
            lengths,
            batch["doc_tokens"].take(rows),
            (chain[rows] << 32) + windows,
            starts % window,
            to_binary_array(
                flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4"),
                lengths_to_offsets(lengths),
            ),
        ]

    placed = encoded.join(placements, "number").withColumn(
        "skipped", col("doc_tokens") - col("tokens")
    )
    ids = expr(
        f"substring(ids, {id_type.itemsize} * skipped + 1, {id_type.itemsize} * length)"
    ).alias("ids")
    placed = placed.select(
        "skipped", "length", "chain", "position", "doc_id", "doc_tokens", ids
    )
    return map_slices(placed, split_at_window_boundaries, _PIECE_SCHEMA)
