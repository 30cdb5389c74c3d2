"""Okapi BM25 retrieval within one shard of a corpus, weighted by corpus-wide statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickermood.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    find_run_starts,
    stable_argsort,
)

# Words are hashed into this many term buckets, so the corpus statistics have a fixed size.
TERM_BITS = 20
TERM_COUNT = 1 << TERM_BITS
K1, B = 1.2, 0.75

_IN_WORD = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Terms found in more than this fraction of a shard's documents store their postings as a dense row.
_DENSE_SHARE = 1 / 32
# Terms shared by more than this fraction of query-document pairs are scored by matrix multiplication.
_PRODUCT_SHARE = 1 / 50
_SCORES_AT_ONCE, _TERMS_AT_ONCE = 1 << 19, 1 << 17
# Strip width: reading this many contiguous postings costs little more than reading one.
_STRIP = 8
# QueryIndex scores larger tiles, where matrix multiplication is worthwhile for rarer terms too.
_TILE_CELLS, _TILE_PRODUCT_SHARE = 1 << 20, 1 / 80
# Memory limits for that multiplication. Terms that do not fit are scored from their strips.
_ASKED_CELLS, _WIDENED_CELLS = 1 << 23, 1 << 18


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with the term id of every word, and each text's offset into it.

    A word is a lowercased run of alphanumeric or non-ASCII characters. Its term id is a hash of its length
    and its first and last eight bytes.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    padded = data.tobytes() + bytes(8)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(padded.translate(_IN_WORD), bool), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = (ends - starts).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    head = byte_windows[starts] << excess_bits
    tail = byte_windows[np.maximum(ends - 8, starts)] << excess_bits
    mixed = (head ^ head >> 32) * _ODD_FACTOR + tail + lengths
    terms = (mixed ^ mixed >> 32) * _ODD_FACTOR >> (64 - TERM_BITS)
    return terms.view(np.int64), np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term inverse document frequencies and the average document length in words."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def of_counts(
        cls, doc_freqs: np.ndarray, num_documents: int, words: int
    ) -> CorpusStatistics:
        """Build the statistics from per-term document frequencies and total document and word counts."""
        idf = np.log1p((num_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(words, 1) / max(num_documents, 1))

    def weights(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 weight that each distinct ``(row, term, count)`` contributes when a query has the term."""
        length_norm = K1 * (1 - B + B * np.bincount(rows, counts) / self.mean_words)
        return (
            self.idf[terms] * counts * (K1 + 1) / (counts + length_norm[rows])
        ).astype(np.float32)


class InvertedIndex:
    """Inverted index of a shard's ``size`` documents, built from distinct ``(row, term, count)`` sorted by row."""

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        size: int,
        corpus_stats: CorpusStatistics,
    ) -> None:
        weights = corpus_stats.weights(rows, terms, counts)
        self._size = size
        self._terms = terms
        self._term_offsets = np.searchsorted(rows, np.arange(size + 1))

        doc_freqs = np.bincount(terms, minlength=TERM_COUNT)
        self._is_common = doc_freqs > max(size * _DENSE_SHARE, 1)
        self._dense_row, is_dense = (
            np.cumsum(self._is_common) - 1,
            self._is_common[terms],
        )
        self._dense = np.zeros((self._dense_row[-1] + 1, size), np.float32)
        self._dense[self._dense_row[terms[is_dense]], rows[is_dense]] = weights[
            is_dense
        ]

        term_order = (
            np.sort(terms[~is_dense] << 32 | np.flatnonzero(~is_dense)) & 0xFFFFFFFF
        )
        self._rows = rows[term_order]
        self._weights = weights[term_order]
        self._lengths = doc_freqs * ~self._is_common
        self._starts = lengths_to_offsets(self._lengths)

    def scores(self, row: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``row`` as the query."""
        terms = self._terms[self._term_offsets[row] : self._term_offsets[row + 1]]
        postings = ranges(self._starts[terms], self._lengths[terms])
        sparse_scores = np.bincount(
            self._rows[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense[
            self._dense_row[terms[self._is_common[terms]]]
        ].sum(axis=0)


def _iter_term_slices(terms: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _TERMS_AT_ONCE)
        for start in range(0, len(terms), _TERMS_AT_ONCE)
    )


def _count_occurrences(terms: np.ndarray) -> np.ndarray:
    counts = np.zeros(TERM_COUNT, np.int32)
    for batch in _iter_term_slices(terms):
        np.add.at(counts, terms[batch], np.int32(1))
    return counts


def _compute_strip_offsets(terms: np.ndarray) -> np.ndarray:
    strip_offsets = np.zeros(TERM_COUNT + 1, np.int32)
    np.cumsum(
        -(-_count_occurrences(terms) // _STRIP), dtype=np.int32, out=strip_offsets[1:]
    )
    return strip_offsets


def _iter_posting_batches(
    terms: np.ndarray, strip_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of posting indices with their target positions in the flattened strips."""
    next_free = strip_offsets * _STRIP
    for batch in _iter_term_slices(terms):
        order = stable_argsort(terms[batch]) + batch.start
        starts = find_run_starts(terms[order])
        distinct_terms = terms[order[starts]]
        counts = np.diff(starts, append=len(order))
        yield order, ranges(next_free[distinct_terms], counts)
        next_free[distinct_terms] += counts


def _in_strips(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's rows and weights in fixed-width strips padded with weight 0, plus per-term strip offsets.

    Strips are accessed randomly, so they are kept compact enough for the CPU cache.
    """
    strip_offsets = _compute_strip_offsets(terms)
    shape = (strip_offsets[-1], _STRIP)
    # Spread the padding across rows, because repeated additions to the same row stall on a data dependency.
    size = int(rows.max(initial=0)) + 1
    strip_rows = np.resize(np.arange(size, dtype=np.min_scalar_type(size)), shape)
    strip_weights = np.zeros(shape, weights.dtype)
    for order, positions in _iter_posting_batches(terms, strip_offsets):
        strip_rows.ravel()[positions], strip_weights.ravel()[positions] = (
            rows[order],
            weights[order],
        )
    return strip_rows, strip_weights, strip_offsets


class QueryBlock:
    """A block of queries scored together, given as a flat array of each query's distinct terms plus offsets.

    Temporary arrays are allocated per batch of queries, so their size is independent of the block size.
    """

    def __init__(self, terms: np.ndarray, offsets: np.ndarray) -> None:
        self._terms = terms
        self._offsets = offsets
        self._askers = _count_occurrences(terms)

    def scores(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's scores for the ``size`` documents described by the given postings.

        Weights are summed in double precision, so scores do not depend on how the corpus is sharded.
        """
        num_pairs = (len(self._offsets) - 1) * size
        is_common = np.multiply(
            _count_occurrences(terms), self._askers, dtype=np.float32
        ) > max(num_pairs * _PRODUCT_SHARE, 1)
        term_to_column = np.cumsum(is_common, dtype=np.int32) - 1
        is_sparse = (~is_common & (self._askers > 0))[terms]
        doc_matrix = np.zeros((size, term_to_column[-1] + 1))
        for batch in _iter_term_slices(terms):
            dense_postings = np.flatnonzero(is_common.take(terms[batch])) + batch.start
            doc_matrix[rows[dense_postings], term_to_column[terms[dense_postings]]] = (
                weights[dense_postings]
            )
        rows, weights, strip_offsets = _in_strips(
            rows[is_sparse], terms[is_sparse], weights[is_sparse]
        )

        for query_terms, offsets in self._parts(
            _SCORES_AT_ONCE // max(doc_matrix.shape) + 1
        ):
            query_matrix = np.zeros((len(offsets) - 1, doc_matrix.shape[1]))
            dense_indices = np.flatnonzero(is_common.take(query_terms))
            query_matrix[
                offsets_to_row_indices(offsets).take(dense_indices),
                term_to_column.take(query_terms.take(dense_indices)),
            ] = 1
            starts = strip_offsets.take(query_terms)
            lengths = strip_offsets[1:].take(query_terms) - starts
            bounds = lengths_to_offsets(lengths)
            shifts = starts - bounds[:-1]
            for scores, (start, end) in zip(
                query_matrix @ doc_matrix.T, pairwise(offsets.tolist())
            ):
                strip_indices = shifts[start:end].repeat(
                    lengths[start:end]
                ) + np.arange(bounds[start], bounds[end])
                scores += np.bincount(
                    rows.take(strip_indices, 0).ravel(),
                    weights.take(strip_indices, 0).ravel(),
                    size,
                )
                yield scores

    def _parts(self, max_queries: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield terms and offsets in batches of up to ``max_queries`` queries, or fewer if the queries are long."""
        batch_start = 0
        while batch_start < len(self._offsets) - 1:
            offsets = self._offsets[batch_start : batch_start + max_queries + 1]
            offsets = offsets[
                : np.searchsorted(offsets, offsets[0] + _TERMS_AT_ONCE) + 1
            ]
            yield self._terms[offsets[0] : offsets[-1]].astype(
                np.intp
            ), offsets - offsets[0]
            batch_start += len(offsets) - 1


class QueryIndex:
    """Inverted index from terms to a block's queries, used to score documents without indexing them.

    Takes the same input as :class:`QueryBlock` and produces the same scores.
    """

    def __init__(self, terms: np.ndarray, offsets: np.ndarray) -> None:
        self._size = len(offsets) - 1
        self._askers = _count_occurrences(terms)
        self._firsts = _compute_strip_offsets(terms)
        query_ids = np.arange(
            self._size + _STRIP, dtype=np.min_scalar_type(self._size + _STRIP)
        )
        # Pad the strips with out-of-range query ids, whose scores are discarded.
        self._strips = np.tile(query_ids[self._size :], (self._firsts[-1], 1))
        query_ids = query_ids[: self._size].repeat(np.diff(offsets))
        for order, positions in _iter_posting_batches(terms, self._firsts):
            self._strips.ravel()[positions] = query_ids[order]

    def scores(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Yield the scores of the ``size`` documents in tiles, with one column per query.

        Postings must be sorted by row. The more similar the documents, the more work is done by matrix multiplication.
        """
        common_terms = self._common(terms, size)
        term_to_column = np.zeros(TERM_COUNT, np.min_scalar_type(len(common_terms)))
        term_to_column[common_terms] = np.arange(1, len(common_terms) + 1)
        query_matrix = np.zeros((len(common_terms), self._size + _STRIP), np.uint8)
        for row, term in zip(query_matrix, common_terms):
            row[self._strips[self._firsts[term] : self._firsts[term + 1]].ravel()] = 1

        tile_size = _TILE_CELLS // max(query_matrix.shape) + 1
        tile_starts = np.arange(0, size + tile_size, tile_size, dtype=rows.dtype)
        for tile_start, (start, end) in zip(
            tile_starts, pairwise(np.searchsorted(rows, tile_starts))
        ):
            tile_rows = rows[start:end] - tile_start
            columns = term_to_column.take(terms[start:end])
            doc_matrix = np.zeros(
                (min(tile_size, size - tile_start), len(common_terms) + 1)
            )
            doc_matrix[tile_rows, columns] = weights[start:end]
            scores = _chunked_matmul(doc_matrix[:, 1:], query_matrix[:, : self._size])
            sparse = np.flatnonzero(columns == 0)
            self._add(
                scores,
                tile_rows.take(sparse),
                terms[start:end].take(sparse),
                weights[start:end].take(sparse).astype(float),
            )
            yield scores

    def _common(self, terms: np.ndarray, size: int) -> np.ndarray:
        """Return the terms shared by the most query-document pairs across ``size`` documents."""
        distinct_terms, doc_freqs = np.unique(terms, return_counts=True)
        pair_counts = doc_freqs * self._askers.take(distinct_terms)
        candidates = np.flatnonzero(
            pair_counts > size * self._size * _TILE_PRODUCT_SHARE
        )
        return distinct_terms[
            candidates[
                np.argsort(-pair_counts[candidates])[: _ASKED_CELLS // self._size]
            ]
        ]

    def _add(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each posting's weight to its row of ``scores``, for every query that contains its term."""
        starts = self._firsts.take(terms)
        lengths = (self._firsts[1:].take(terms) - starts).astype(np.intp)
        bounds = lengths_to_offsets(lengths)
        widths = lengths * _STRIP
        shifts = starts - bounds[:-1]
        for row, (start, end) in zip(
            scores, pairwise(np.searchsorted(rows, np.arange(len(scores) + 1)).tolist())
        ):
            strip_indices = shifts[start:end].repeat(lengths[start:end]) + np.arange(
                bounds[start], bounds[end]
            )
            repeated_weights = weights[start:end].repeat(widths[start:end])
            row += np.bincount(
                self._strips.take(strip_indices, 0).ravel(),
                repeated_weights,
                self._size,
            )[: self._size]


def _chunked_matmul(doc_matrix: np.ndarray, query_matrix: np.ndarray) -> np.ndarray:
    """Compute ``doc_matrix @ query_matrix``, casting ``query_matrix`` to float in column chunks to save memory."""
    scores = np.empty((len(doc_matrix), query_matrix.shape[1]))
    step = _WIDENED_CELLS // (len(query_matrix) + 1) + 1
    for start in range(0, query_matrix.shape[1], step):
        np.matmul(
            doc_matrix,
            query_matrix[:, start : start + step].astype(float),
            out=scores[:, start : start + step],
        )
    return scores
