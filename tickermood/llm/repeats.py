"""Exact substring deduplication: remove every repeated passage from a corpus using sharded suffix sorting.

A *window* is a ``min_bytes``-byte substring of one document. Its *anchor* is its minimizer, the minimum hash of its
fixed-length n-grams, so identical windows have the same anchor regardless of position. Consecutive windows with the
same anchor form a *segment*, and segments are partitioned by anchor. :mod:`~tickermood.llm.induced_sort` can therefore
find each repeat within a single shard, and Spark's shuffle settings determine the shard size.

Three optimizations reduce shard size without changing the result. Segments whose anchor occurs only once cannot
contain a repeat and are filtered out. Identical segments are deduplicated before sorting. Segments with a hot anchor,
such as one in common boilerplate, are re-anchored on whole-window hashes, spreading them over all shards to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    substring,
)

from tickermood.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
)
from tickermood.llm.disk_queue import MEMORY_BYTES, SpillManager
from tickermood.llm.frames import (
    SHUFFLE_CLEANUP_SETTINGS,
    row_key,
    settings,
    apply_bloom_filter,
    select_texts,
    without,
)
from tickermood.llm.induced_sort import SuffixBlocks, sort_suffixes_descending
from tickermood.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from tickermood.workspace import materialize, staged

MIN_REPEAT_BYTES = 200
HOT_ANCHOR_THRESHOLD = 1000

# Hashing makes many passes over its arrays, so it is only efficient when they fit in the CPU cache.
_HASH_CHUNK_BYTES = 64 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANGES_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` per row, with the maximal removed byte ranges and the retained bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position,
    even in the same document or overlapping itself. All occurrences are removed, and duplicate rows count as separate
    occurrences. Nothing is removed from null, empty or shorter texts. ``kept`` may contain partial UTF-8 characters.

    An anchor is hot if it has more than ``crowd`` distinct segments. ``memory_bytes`` caps the in-memory size of each
    array or queue used by the sort. Neither parameter affects the result.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must be at least two bytes long")
    texts = select_texts(documents).select(
        "doc_id", row_key().alias("key"), col("text").cast("binary").alias("data")
    )
    with settings(documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        counted_texts = texts.select("key", "data", lit(1).alias("copies"))
        repeated_ranges = _find_repeated_ranges(
            counted_texts, min_bytes, max(min_bytes * 2 // 5, 1), crowd, memory_bytes
        )
    with_ranges = texts.join(repeated_ranges, "key", "left").select(
        "doc_id", "data", coalesce("ranges", array())
    )
    return map_slices(
        with_ranges,
        _remove_ranges,
        f"doc_id long, n_bytes long, spans {_RANGES_TYPE}, kept binary",
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, gram: int, crowd: int, memory_bytes: int
) -> DataFrame:
    """Materialize ``(key, ranges)`` for the ``(key, data, copies)`` texts that contain repeats. Ranges may overlap."""
    schema = (
        "key binary, copies long, start int, length int, anchor long, segment binary"
    )
    with (
        staged(
            map_partitions(
                texts, partial(_split_segments, window=window, gram=gram), schema
            )
        ) as segments,
        staged(
            segments.groupBy("anchor")
            .agg(F.sum("copies").alias("uses"))
            .where("uses > 1")
        ) as shared_anchors,
    ):
        candidates = materialize(
            apply_bloom_filter(segments, shared_anchors, ["anchor"]).join(
                shared_anchors, "anchor", "semi"
            )
        )

    deduplicated = candidates.groupBy("anchor", "segment").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "length")).alias("at"),
    )
    with staged(
        deduplicated.select("anchor", "segment", "copies", "at.*")
    ) as segment_refs:
        sources = apply_bloom_filter(
            texts.select("key", "data"), segment_refs, ["key"]
        ).dropDuplicates(["key"])
        data = substring("data", col("start") + 1, col("length")).alias("data")
        joined = segment_refs.join(sources, "key").select(
            "anchor", col("segment").alias("key"), data, "copies"
        )
        is_hot = (col("count") > crowd) & lit(gram < window)
        with (
            staged(joined) as segment_data,
            staged(segment_refs.groupBy("anchor").count().where(is_hot)) as hot_anchors,
        ):
            cold_segments, range_dfs = segment_data, []
            if not hot_anchors.isEmpty():
                hot_segments = apply_bloom_filter(
                    segment_data, hot_anchors, ["anchor"]
                ).join(hot_anchors, "anchor", "semi")
                range_dfs.append(
                    _find_repeated_ranges(
                        hot_segments, window, window, crowd, memory_bytes
                    )
                )
                cold_segments = without(segment_data, hot_anchors, ["anchor"])
            find_repeats = partial(
                _find_shard_repeats, window=window, memory_bytes=memory_bytes
            )
            range_dfs.append(
                map_partitions(
                    cold_segments.repartition("anchor"),
                    find_repeats,
                    f"key binary, ranges {_RANGES_TYPE}",
                )
            )
            segment_ranges = reduce(DataFrame.union, range_dfs).toDF(
                "segment", "ranges"
            )

            exploded = candidates.join(segment_ranges, "segment").select(
                "key", "start", explode("ranges").alias("range")
            )
            text_range = struct(
                *(
                    (col("start") + col("range")[field]).alias(field)
                    for field in ("start", "end")
                )
            )
            return materialize(
                exploded.groupBy("key").agg(collect_set(text_range).alias("ranges"))
            )


def _reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ left >> 31) * _HASH_MULTIPLIER + right + 1) * _HASH_MULTIPLIER


def _valid_window_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window can start without crossing a text boundary."""
    lengths = np.diff(offsets)
    num_windows = np.maximum(lengths - window + 1, 0)
    return np.tile([True, False], len(lengths)).repeat(
        np.column_stack([num_windows, lengths - num_windows]).ravel()
    )


def _split_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[Columns]:
    """Split texts into segments, each with its anchor and a 128-bit digest of its bytes."""
    for batch in slice_batches(batches, _HASH_CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        if len(data) < window:
            continue
        ngram_hashes = _reduce_windows(data.astype(np.uint64), gram, _combine_hashes)
        anchors = _reduce_windows(ngram_hashes, window - gram + 1, np.minimum)
        is_valid = _valid_window_mask(offsets, window)[: len(anchors)]
        splits = np.union1d(find_run_starts(anchors), find_run_starts(is_valid))
        # If the minimum n-gram leaves the window but the anchor is unchanged, the anchor occurs twice. Split there so
        # it is counted twice, and again every ``window`` bytes to keep the segments of periodic text short.
        recurrences = (
            np.flatnonzero(
                (ngram_hashes[: len(anchors) - 1] == anchors[:-1])
                & (anchors[1:] == anchors[:-1])
            )
            + 1
        )
        run_start = splits[np.searchsorted(splits, recurrences - 1, "right") - 1]
        splits = np.union1d(
            splits,
            recurrences[
                find_run_starts(recurrences - (recurrences - run_start) % window)
            ],
        )

        starts, ends = (
            splits[is_valid[splits]],
            np.append(splits[1:], len(anchors))[is_valid[splits]] + window - 1,
        )
        rows, raw = np.searchsorted(offsets, starts, "right") - 1, data.tobytes()
        digests = [
            sha256(raw[start:end]).digest()[:16]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        source_columns = batch.select(["key", "copies"]).take(rows).columns
        yield [
            *source_columns,
            starts - offsets[rows],
            ends - starts,
            anchors[starts].view(np.int64),
            digests,
        ]


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], window: int, memory_bytes: int
) -> Iterator[Columns]:
    """Sort the suffixes of a shard's segments and yield each segment's ranges covered by repeated windows."""
    spill, total_bytes = SpillManager(memory_bytes), 0
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with spill.file() as spill_file:
        with pa.ipc.new_stream(spill_file, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                total_bytes += len(flatten_bytes(batch["data"])[0])

        def read_spilled_batches() -> (
            Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, slice]]
        ):
            spill_file.seek(0)
            bytes_read = 0
            for batch in pa.ipc.open_stream(spill_file):
                data, offsets = flatten_bytes(batch["data"])
                yield batch, data, offsets, slice(bytes_read, bytes_read + len(data))
                bytes_read += len(data)

        text, is_valid, is_repeated = (
            spill.zeros(total_bytes, dtype=dtype) for dtype in (np.uint8, bool, bool)
        )
        for batch, data, offsets, byte_range in read_spilled_batches():
            text[byte_range], is_valid[byte_range] = data, _valid_window_mask(
                offsets, window
            )
            is_repeated[byte_range] = is_valid[byte_range] & (
                batch["copies"].to_numpy() > 1
            ).repeat(np.diff(offsets))
        _mark_repeated_windows(
            sort_suffixes_descending(text, window, spill), window, is_valid, is_repeated
        )

        for batch, _, offsets, byte_range in read_spilled_batches():
            starts, ends = (
                np.flatnonzero(
                    np.diff(is_repeated[byte_range], prepend=False, append=False)
                )
                .reshape(-1, 2)
                .T
            )
            segment_ranges = _group_ranges_by_text(starts, ends + window - 1, offsets)
            has_repeats = segment_ranges.value_lengths().to_numpy() > 0
            yield [batch["key"].filter(has_repeats), segment_ranges.filter(has_repeats)]


def _mark_repeated_windows(
    suffixes: SuffixBlocks, window: int, is_valid: np.ndarray, is_repeated: np.ndarray
) -> None:
    """Set ``is_repeated`` in place at the start of each repeated window.

    Suffixes with a common prefix of at least ``window`` bytes are adjacent in sort order. Windows that cross a segment
    boundary are ignored.
    """
    group_count, last_position, last_group = 0, 0, -1
    for positions, lcp_lengths in suffixes:
        groups = group_count + np.cumsum(lcp_lengths < window)
        group_count = groups[-1]
        valid_mask = is_valid.take(positions)
        positions = np.append(last_position, positions[valid_mask])
        groups = np.append(last_group, groups[valid_mask])
        pairs = np.flatnonzero(groups[1:] == groups[:-1])
        is_repeated[positions[pairs]] = is_repeated[positions[pairs + 1]] = True
        last_position = positions[-1]
        last_group = groups[-1]


def _group_ranges_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted ranges over concatenated texts into one list of text-relative ranges per text."""
    range_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_row_indices(range_offsets)]
    fields = [(bounds - text_starts).astype(np.int32) for bounds in (starts, ends)]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), range_offsets
    )


def _remove_ranges(batch: pa.RecordBatch) -> Columns:
    doc_ids, texts, repeated_ranges = batch.columns
    (data, offsets), rows = flatten_bytes(texts), offsets_to_row_indices(
        repeated_ranges.offsets.to_numpy()
    )
    starts, ends = (
        np.sort(bounds.to_numpy() + offsets[rows])
        for bounds in repeated_ranges.flatten().flatten()
    )
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    kept_offsets = (
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    )
    return [
        doc_ids,
        np.diff(offsets),
        _group_ranges_by_text(starts, ends, offsets),
        to_binary_array(data[keep_mask], kept_offsets),
    ]
