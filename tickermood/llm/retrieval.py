"""Exact BM25 search over a corpus: score a block of queries against every shard, then merge the top-k hits in Spark."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    listagg,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from tickermood.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    stable_argsort,
)
from tickermood.llm.bm25 import CorpusStatistics, QueryBlock, QueryIndex
from tickermood.llm.tasks import Columns, map_partitions, map_slices, release_memory
from tickermood.llm.tokenizing import release_tokenizer

# Texts are smaller than 2 GB, so their token counts and weights fit in 32 bits.
NEIGHBOUR = np.dtype([("number", "<i8"), ("tokens", "<u4"), ("weight", "<u4")])
_HIT = np.dtype([("score", "<f8"), *NEIGHBOUR.descr])
_HITS_PER_BATCH = 1 << 16
# Every term of every query is looked up in each index, so a few large indexes cost less than many small ones.
_SHARDS_PER_INDEX = 4
# Split a query block across this many rows, because every buffer on the way to Python grows to fit the largest row.
_BLOCK_ROWS = 32
# Each sorted group of documents is scored in this many bands, each with its own common terms.
_BANDS = 8


def _unpack_int32(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view("<i4"), offsets // 4


def unpack_postings(
    documents: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(row, term, count)`` arrays from ``terms`` and ``counts`` columns packed as 32-bit integers."""
    terms, offsets = _unpack_int32(documents["terms"])
    return (
        offsets_to_row_indices(offsets),
        terms.astype(np.int64),
        _unpack_int32(documents["counts"])[0],
    )


def _take_batches(
    batches: Iterator[pa.RecordBatch], target_weight: int
) -> list[pa.RecordBatch]:
    """Take batches until their total weight reaches ``target_weight``. Return an empty list once exhausted."""
    taken, total_weight = [], 0
    for batch in batches:
        taken.append(batch)
        total_weight += batch["weight"].to_numpy().sum()
        if total_weight >= target_weight:
            break
    return taken


def _compute_weighted_postings(
    batches: list[pa.RecordBatch], corpus: CorpusStatistics
) -> list[np.ndarray]:
    """Return the document records in ``batches`` and the rows, terms and BM25 weights of their postings."""
    chunks, row_offset = [], 0
    for batch in batches:
        (rows, terms, counts), doc_records = unpack_postings(batch), np.zeros(
            len(batch), _HIT
        )
        for name in NEIGHBOUR.names:
            doc_records[name] = batch[name].to_numpy()
        weights = corpus.weights(rows, terms, counts)
        chunks.append(
            (
                doc_records,
                rows.astype(np.int32) + row_offset,
                terms.astype(np.int32),
                weights,
            )
        )
        row_offset += len(batch)
    return [np.concatenate(column) for column in zip(*chunks)]


def _select_top_k(
    scores: np.ndarray, numbers: np.ndarray, depth: int
) -> tuple[np.ndarray, float]:
    """Return the unsorted indices of the top ``depth`` hits and their minimum score.

    Requires more than ``depth`` hits.
    """
    threshold = np.partition(scores, -depth)[-depth]
    indices = (scores >= threshold).nonzero()[0]
    if len(indices) > depth:
        tiebreak_keys = np.where(
            scores[indices] > threshold, np.iinfo(np.int64).min, numbers[indices]
        )
        indices = indices[tiebreak_keys.argpartition(depth)[:depth]]
    return indices, threshold


def _truncate_hits(packed: bytes, depth: int) -> np.ndarray:
    hits = np.frombuffer(packed, _HIT)
    return (
        hits.take(_select_top_k(hits["score"], hits["number"], depth)[0])
        if len(hits) > depth
        else hits
    )


def _get_sorted_top_hits(packed: bytes, depth: int) -> np.ndarray:
    hits = _truncate_hits(packed, depth)
    return hits.take(np.lexsort((hits["number"], -hits["score"])))


class _TopKCollector:
    """Collects the top ``depth`` hits for one query, deferring pruning until enough excess hits are buffered."""

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self._hits = b""
        self._floor = 0.0

    def offer(self, doc_records: np.ndarray, scores: np.ndarray) -> None:
        """Collect candidate hits from one shard's scored documents."""
        candidates = (scores >= self._floor).nonzero()[0]
        if len(candidates) > 1.5 * self._depth:
            indices, self._floor = _select_top_k(
                scores[candidates], doc_records["number"][candidates], self._depth
            )
            candidates = candidates[indices]
        if len(candidates):
            hits = doc_records.take(candidates)
            hits["score"] = scores[candidates]
            self._hits += hits.tobytes()
            if len(self._hits) > 1.5 * self._depth * _HIT.itemsize:
                hits = _truncate_hits(self._hits, self._depth)
                self._hits, self._floor = hits.tobytes(), hits["score"].min()

    def pop(self) -> bytes:
        """Return the packed top hits, unsorted, and clear the buffer."""
        hits, self._hits = self._hits, b""
        return _truncate_hits(hits, self._depth).tobytes()


class _BlockCollector:
    """Pre-filters hits for a whole query block at once, since feeding the top-k collectors costs a call per query."""

    def __init__(self, collectors: list[_TopKCollector], depths: list[int]) -> None:
        self._found = collectors
        self._depths = np.array(depths)
        self._floors = np.zeros(len(collectors))
        self._room = sum(depths) + _HITS_PER_BATCH
        self._pieces, self._waiting = [], 0

    def offer(self, doc_records: np.ndarray, tiles: Iterator[np.ndarray]) -> None:
        """Buffer candidate hits from score matrix tiles, which have a row per document and a column per query."""
        for scores in (
            chunk
            for tile in tiles
            for chunk in np.array_split(tile, tile.size // _HITS_PER_BATCH + 1)
        ):
            cells = np.flatnonzero(scores >= self._floors)
            self._pieces.append(
                (doc_records[: len(scores)], cells.astype(np.int32), scores.take(cells))
            )
            doc_records, self._waiting = doc_records[
                len(scores) :
            ], self._waiting + len(scores) + len(cells)
            if self._waiting > 1.5 * self._room:
                self._weed()
                # Tied scores all pass the threshold, and only the top-k collectors can break ties.
                if self._waiting > 1.25 * self._room:
                    self._hand_over()

    def finish(self) -> None:
        """Prune and flush the remaining hits. Call after all documents have been offered."""
        self._weed()
        if self._pieces:
            self._hand_over()

    def _raise_floors(self) -> None:
        """Set each query's threshold to the score at its depth, rounded down.

        Scores are non-negative, so they can be sorted by bit pattern.
        """
        keys, end = np.empty(self._waiting, np.int64), 0
        for _, cells, scores in self._pieces:
            start, end = end, end + len(cells)
            keys[start:end] = (cells % len(self._found)).astype(
                np.int64
            ) << 32 | scores.view(np.int64) >> 32
        keys[:end].sort()
        bounds = np.searchsorted(keys[:end], np.arange(len(self._found) + 1) << 32)
        full_queries = np.flatnonzero(np.diff(bounds) >= self._depths)
        self._floors[full_queries] = (
            keys[bounds[full_queries + 1] - self._depths[full_queries]] << 32
        ).view(float)

    def _weed(self) -> None:
        self._raise_floors()
        for i, (doc_records, cells, scores) in enumerate(self._pieces):
            keep_indices = np.flatnonzero(
                scores >= self._floors.take(cells % len(self._found))
            )
            self._pieces[i] = (
                doc_records,
                cells.take(keep_indices),
                scores.take(keep_indices),
            )
            self._waiting -= len(cells) - len(keep_indices)

    def _hand_over(self) -> None:
        """Flush the buffered hits to each query's top-k collector."""
        row_offsets = lengths_to_offsets(
            [len(doc_records) for doc_records, _, _ in self._pieces]
        )[:-1].astype(np.int32)
        rows = row_offsets.repeat([len(cells) for _, cells, _ in self._pieces])
        doc_records, cells, scores = map(np.concatenate, zip(*self._pieces))
        self._pieces, self._waiting = [], 0
        rows += cells // len(self._found)
        cells %= len(self._found)
        order = stable_argsort(cells)
        for start, end in pairwise(
            [*find_run_starts(cells.take(order)).tolist(), len(order)]
        ):
            hit_indices = order[start:end]
            self._found[cells[hit_indices[0]]].offer(
                doc_records.take(rows.take(hit_indices)), scores.take(hit_indices)
            )


def exclude_documents(documents: pa.RecordBatch, numbers: np.ndarray) -> pa.RecordBatch:
    """Filter out documents whose number is in ``numbers``, which must be sorted in ascending order."""
    doc_numbers = documents["number"].to_numpy()
    return documents.filter(
        np.searchsorted(numbers, doc_numbers)
        == np.searchsorted(numbers, doc_numbers, "right")
    )


def _prepend_query_block(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Prepend all queries to each partition, in rows with only ``block`` set. Document rows have a null ``block``.

    Unlike a broadcast, this sends the block directly between executors. The documents are not shuffled.
    """
    bucketed = queries.groupBy(pmod(F.hash("number"), _BLOCK_ROWS))
    block = bucketed.agg(collect_list(struct("number", "terms")).alias("block")).select(
        "block"
    )
    block_or_null = block.union(
        documents.sparkSession.range(1, numPartitions=1).select(lit(None))
    ).coalesce(1)
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    is_document = isnull("block")
    joined = documents.withColumn("leads", is_first_row).join(
        block_or_null.hint("shuffle_replicate_nl"), col("leads") | is_document
    )
    return joined.select(
        *(when(is_document, col(name)).alias(name) for name in documents.columns),
        "block",
    )


def _split_query_block(
    batches: Iterator[pa.RecordBatch], size: int
) -> tuple[pa.Array | None, Iterator[pa.RecordBatch]]:
    """Split a partition from :func:`_prepend_query_block` into its ``size`` queries and its document batches.

    The queries are ``None`` for an empty partition.
    """

    def select_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("block").filter(batch["block"].is_null())

    queries, head = [], []
    while sum(map(len, queries)) < size and (batch := next(batches, None)) is not None:
        queries.append(batch["block"].flatten())
        head.append(select_documents(batch))
    return pa.concat_arrays(queries) if queries else None, chain(
        head, map(select_documents, batches)
    )


def _argsort_by_common_term(
    term_lists: pa.Array, corpus: CorpusStatistics
) -> np.ndarray:
    """Argsort term lists by their most common term, then longest first, so adjacent lists share many terms."""
    terms, offsets = _unpack_int32(term_lists)
    min_idfs = [
        corpus.idf.take(terms[start:end]).min(initial=np.inf)
        for start, end in pairwise(offsets.tolist())
    ]
    return np.lexsort((-np.diff(offsets), min_idfs))


def _group_similar_documents(
    batches: Iterator[pa.RecordBatch], corpus: CorpusStatistics, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Yield all documents in bands with similar terms, sorting about ``target_weight`` worth at a time."""
    while documents := _take_batches(batches, target_weight):
        documents = pa.concat_batches(documents)
        order = _argsort_by_common_term(documents["terms"], corpus)
        band_ids = np.cumsum(documents["weight"].to_numpy()[order]) // (
            target_weight // _BANDS + 1
        )
        yield from map(documents.take, np.split(order, find_run_starts(band_ids)[1:]))
        del documents


def _collect_index_hits(
    query_block: QueryBlock,
    collectors: list[_TopKCollector],
    doc_records: np.ndarray,
    *postings: np.ndarray,
) -> None:
    for collector, scores in zip(
        collectors, query_block.scores(*postings, len(doc_records)), strict=True
    ):
        collector.offer(doc_records, scores)


def _collect_band_hits(
    query_index: QueryIndex,
    block_collector: _BlockCollector,
    bands: Iterator[pa.RecordBatch],
    corpus: CorpusStatistics,
) -> None:
    for band in bands:
        doc_records, *postings = _compute_weighted_postings([band], corpus)
        block_collector.offer(
            doc_records, query_index.scores(*postings, len(doc_records))
        )


def _search_batches(
    query_terms: pa.Array,
    depths: list[int],
    batches: Iterator[pa.RecordBatch],
    corpus: CorpusStatistics,
    target_weight: int,
) -> list[_TopKCollector]:
    """Search the document batches and return a top-k collector for each query.

    Index the documents if their total weight is at most about ``target_weight``. Otherwise, index the queries once.
    """
    collectors = list(map(_TopKCollector, depths))
    head = _take_batches(batches, target_weight)
    if (next_batch := next(batches, None)) is not None:
        block_collector = _BlockCollector(collectors, depths)
        bands = _group_similar_documents(
            chain(iter([*head, next_batch]), batches), corpus, target_weight
        )
        del head, next_batch
        release_memory()
        _collect_band_hits(
            QueryIndex(*_unpack_int32(query_terms)), block_collector, bands, corpus
        )
        release_memory()
        block_collector.finish()
    elif head:
        index = _compute_weighted_postings(head, corpus)
        del head
        release_memory()
        _collect_index_hits(QueryBlock(*_unpack_int32(query_terms)), collectors, *index)
    return collectors


def find_nearest_neighbours(
    documents: DataFrame,
    excluded: np.ndarray,
    queries: DataFrame,
    depths: dict[int, int],
    corpus: Broadcast[CorpusStatistics],
    shard_bytes: int,
) -> DataFrame:
    """Return ``(query, hits)`` with the top ``depths[number]`` documents for each ``(number, terms)`` query.

    ``queries`` must be bounded in size. ``hits`` holds ``NEIGHBOUR`` records sorted by descending score, with ties
    broken by ascending document number. Documents whose number is in ``excluded`` are skipped.
    """

    def search_documents(
        block: pa.Array | None, doc_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        if block is None:
            return
        block = block.take(_argsort_by_common_term(block.field("terms"), corpus.value))
        query_numbers, query_terms = block.flatten()
        query_depths = [depths[number] for number in query_numbers.to_pylist()]
        batches = filter(
            len, (exclude_documents(batch, excluded) for batch in doc_batches)
        )
        collectors = _search_batches(
            query_terms,
            query_depths,
            batches,
            corpus.value,
            _SHARDS_PER_INDEX * shard_bytes,
        )
        for indices in np.array_split(
            np.arange(len(collectors)), sum(depths.values()) // _HITS_PER_BATCH + 1
        ):
            yield [query_numbers.take(indices), [collectors[i].pop() for i in indices]]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Workers are reused, so one that has tokenized texts would otherwise hold its word cache for the whole search.
        release_tokenizer()
        yield from search_documents(*_split_query_block(batches, len(depths)))
        release_memory()

    def merge_hits(batch: pa.RecordBatch) -> Columns:
        query_hits = zip(batch["query"].to_pylist(), batch["hits"].to_pylist())
        top_hits = (
            _get_sorted_top_hits(hits, depths[query])[list(NEIGHBOUR.names)]
            for query, hits in query_hits
        )
        return [batch["query"], [hits.astype(NEIGHBOUR).tobytes() for hits in top_hits]]

    schema = "query long, hits binary"
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    # Each task emits a hit list per query, so many small tasks would shuffle far more data than a few large ones.
    coalesced = documents.select(*NEIGHBOUR.names, "terms", "counts").coalesce(
        num_partitions
    )
    partial_hits = map_partitions(
        _prepend_query_block(coalesced, queries), search_partition, schema
    )
    return map_slices(
        partial_hits.groupBy("query").agg(listagg("hits").alias("hits")),
        merge_hits,
        schema,
    )
