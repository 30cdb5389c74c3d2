"""Suffix and longest common prefix (LCP) array construction by induced sorting with disk-backed priority queues.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013). A suffix is
*S-type* if it is smaller than the next one, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type
suffix that directly follows an L-type one. Given the sorted LMS suffixes, an ascending pass through a queue sorts
the L-type suffixes, and a descending pass adds the S-type ones. The LMS suffixes are sorted by recursing on a
reduced text made of the lexicographic names of the LMS substrings. Over a small alphabet most LMS substrings are
duplicates, so only a few representatives are sorted to assign the names.

Queues are read and written sequentially. The text and its keys are memory-mapped files with random access, so a
text larger than the page cache is sorted in the same amount of memory, but more slowly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from tickermood.llm.arrays import stable_argsort
from tickermood.llm.disk_queue import DiskPriorityQueue, SpillManager

# Blocks of sorted suffixes: their positions, and each suffix's LCP length with the previous one.
SuffixBlocks = Iterator[tuple[np.ndarray, np.ndarray]]

# Column indices of a queued tuple: bucket key, position, LCP length, and the key of the suffix it will induce.
_KEY, _POSITION, _SHARED, _INDUCES = range(4)
_UNKNOWN = -1
# Maximum number of suffix blocks processed in one step of an induction pass.
_STEP_BLOCKS = 8
_HASHED_SYMBOLS = 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sort_suffixes_descending(
    text: np.ndarray, depth: int, spill: SpillManager
) -> SuffixBlocks:
    """Yield all suffixes of a text of non-negative integers in descending order, with LCPs capped at ``depth``."""
    if not len(text):
        return
    level = _RecursionLevel(text, spill)
    names, lms_order = level.name_stretches()
    if lms_order is None:
        # An LMS substring has at least two symbols, so half the depth is enough for the reduced text.
        sorted_lms = sort_suffixes_descending(names, depth // 2 + 1, spill)
    else:
        sorted_lms = (
            (block, np.zeros_like(block)) for block in level.blocks(lms_order)
        )
    yield from level.induce(
        level.reverse(level.expand(sorted_lms, depth), len(names)), depth
    )


def compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int | np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, capped at ``limit``, by comparing windows of increasing width."""
    max_lcp = np.minimum(len(text) - np.maximum(left, right), limit)
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lcp > 0)
    width = 8
    while len(active):
        offsets = lcp[active]
        differs = _gather_windows(
            text, left[active] + offsets, width
        ) != _gather_windows(text, right[active] + offsets, width)
        mismatch_bits = np.packbits(differs, bitorder="little").view(f"<u{width // 8}")
        matched = np.bitwise_count(~mismatch_bits & (mismatch_bits - 1))
        lcp[active] = offsets = offsets + matched
        active = active[(matched == width) & (offsets < max_lcp[active])]
        width = min(2 * width, 64)
    return np.minimum(lcp, max_lcp)


def _gather_windows(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a row of ``width`` symbols from each start, padded with the last symbol past the end of the text."""
    max_start = len(text) - width
    if max_start < 0:
        return text.take(starts[:, None] + np.arange(width), mode="clip")
    windows = np.ndarray(
        max_start + 1, f"V{width * text.itemsize}", text, strides=text.strides
    )
    rows = windows[np.minimum(starts, max_start)].view(text.dtype).reshape(-1, width)
    out_of_bounds = np.flatnonzero(starts > max_start)
    rows[out_of_bounds] = text.take(
        starts[out_of_bounds, None] + np.arange(width), mode="clip"
    )
    return rows


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one, with ``fill_value`` in the first position."""
    return np.concatenate([[fill_value], values[:-1]])


def _compute_range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range by looking up two overlapping power-of-two intervals in a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level, (row, next_row) in enumerate(pairwise(table)):
        np.minimum(
            row[: -(1 << level)], row[1 << level :], out=next_row[: -(1 << level)]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    ).astype(values.dtype)


class _RecursionLevel:
    """One level of the recursion: a text, the bucket key of each suffix, and the LMS positions (``valleys``)."""

    def __init__(self, text: np.ndarray, spill: SpillManager) -> None:
        self.text, self.spill = text, spill
        max_key = 2 * int(text.max()) + 1
        self.index_type = (
            np.int32 if max(len(text), max_key) < (1 << 31) - 1 else np.int64
        )
        self.no_key = np.iinfo(self.index_type).max
        # The key is twice the first symbol, plus one for S-type, so L-type suffixes sort first within a symbol.
        self.keys = spill.zeros(
            len(text), dtype=np.int16 if max_key < 1 << 15 else self.index_type
        )
        next_symbol = -1
        next_is_s_type = False
        self.falling_count = 0
        for start in reversed(range(0, len(text), spill.block_size)):
            symbols = text[start : start + spill.block_size].astype(np.int64)
            diffs = np.diff(symbols, append=next_symbol)
            changes = np.flatnonzero(diffs)
            is_s_type = np.append(diffs[changes] > 0, next_is_s_type).repeat(
                np.diff(changes, prepend=-1, append=len(diffs) - 1)
            )
            self.keys[start : start + len(symbols)] = 2 * symbols + is_s_type
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]
            self.falling_count += len(is_s_type) - np.count_nonzero(is_s_type)

        self.valley_count = sum(map(len, self._find_valleys()))
        # The last LMS substring ends with the text. LMS positions are never adjacent, so position // 2 is unique.
        self.valleys = spill.zeros(self.valley_count + 1, dtype=self.index_type)
        self.valley_numbers = spill.zeros(len(text) // 2 + 1, dtype=self.index_type)
        offset = 0
        for positions in self._find_valleys():
            self.valleys[offset : offset + len(positions)] = positions
            self.valley_numbers[positions // 2] = np.arange(
                offset, offset + len(positions)
            )
            offset += len(positions)
        self.valleys[offset] = len(text)

    def blocks(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Split an array into blocks that fit in memory."""
        return (
            values[start : start + self.spill.block_size]
            for start in range(0, len(values), self.spill.block_size)
        )

    def _find_valleys(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.text), self.spill.block_size):
            is_s_type = self.keys[start : start + self.spill.block_size + 1] & 1
            yield start + 1 + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])

    def name_stretches(self) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the LMS substrings' lexicographic names and, if all are known to be unique, their descending order."""
        if self.text.itemsize > 1 or not self.valley_count:
            return self._induce_names()
        names, starts, offsets = self._representatives()
        # The last substring has no terminating LMS symbol.
        size = int(offsets[-1]) - 1
        if size >= len(self.text):
            return self._induce_names()

        # Prefix each representative with a separator larger than any symbol, so both its ends remain LMS positions.
        condensed = self.spill.zeros(size, dtype=np.int16)
        processed = 0
        for block in self.blocks(condensed):
            positions = np.arange(processed, processed := processed + len(block))
            representative_ids = np.searchsorted(offsets, positions, "right") - 1
            local_offsets = positions - offsets.take(representative_ids)
            block[:] = self.text.take(
                starts.take(representative_ids) + local_offsets - 1
            )
            block[local_offsets == 0] = 256
        condensed_names = _RecursionLevel(condensed, self.spill).name_stretches()[0]
        for block in self.blocks(names):
            block[:] = condensed_names.take(2 * block)
        return names, None

    def _representatives(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each LMS substring's representative id, and the representatives' start positions and offsets.

        Offsets include one separator per representative. Each substring is compared with the first one stored in
        its slot of a fixed-size hash table. On a hash collision, it becomes its own representative.
        """
        representative_ids, starts = (
            self.spill.zeros(self.valley_count, dtype=self.index_type) for _ in range(2)
        )
        offsets = self.spill.zeros(self.valley_count + 1, dtype=np.int64)
        slot_bits = min(self.valley_count, 32 * self.spill.block_size).bit_length()
        table = np.full(1 << slot_bits, _UNKNOWN, self.index_type)
        processed = 0
        count = 0
        for positions, ends in zip(
            self.blocks(self.valleys[:-1]), self.blocks(self.valleys[1:])
        ):
            lms_ids, lengths = (
                np.arange(processed, processed := processed + len(positions)),
                ends - positions + 1,
            )
            hashes = lengths.astype(np.uint64)
            for step in range(_HASHED_SYMBOLS):
                hashes *= _HASH_MULTIPLIER
                hashes += self.text.take(
                    positions + np.minimum(step, lengths - 1), mode="clip"
                ).view(np.uint8)
            slots = (hashes * _HASH_MULTIPLIER >> (64 - slot_bits)).view(np.int64)
            is_empty = table.take(slots) == _UNKNOWN
            table[slots[is_empty]] = lms_ids[is_empty]

            first_ids = table.take(slots)
            first_positions = self.valleys.take(first_ids)
            limits = lengths * (
                lengths == self.valleys.take(first_ids + 1) - first_positions + 1
            )
            new = np.flatnonzero(
                (first_ids == lms_ids)
                | (
                    compute_lcp_lengths(self.text, positions, first_positions, limits)
                    < lengths
                )
            )
            new_ids = count + np.arange(len(new))
            first_ids[new], representative_ids[lms_ids[new]], starts[new_ids] = (
                lms_ids[new],
                new_ids,
                positions[new],
            )
            offsets[new_ids + 1] = offsets[count] + np.cumsum(lengths[new] + 1)
            representative_ids[lms_ids], count = representative_ids.take(
                first_ids
            ), count + len(new)
        return representative_ids, starts[:count], offsets[: count + 1]

    def _induce_names(self) -> tuple[np.ndarray, np.ndarray | None]:
        """Sort and name all LMS substrings. Names count down from the LMS count and reach 0 only if all are unique."""
        names, lms_order = (
            self.spill.zeros(self.valley_count, dtype=self.index_type) for _ in range(2)
        )
        unsorted_lms = (
            (block, np.zeros_like(block)) for block in self.blocks(self.valleys[:-1])
        )
        offset = 0
        name = self.valley_count
        last_position = 0
        last_length = 0
        for positions, _ in self.induce(unsorted_lms, depth=0):
            lms_ids = self.valley_numbers.take(positions >> 1)
            lms_ids = lms_ids.compress(self.valleys.take(lms_ids) == positions)
            if len(lms_ids):
                positions = self.valleys.take(lms_ids)
                lengths = self.valleys.take(lms_ids + 1) - positions + 1
                limits = lengths * (lengths == _shift_right(lengths, last_length))
                differs = (
                    compute_lcp_lengths(
                        self.text,
                        positions,
                        _shift_right(positions, last_position),
                        limits,
                    )
                    < lengths
                )
                names[lms_ids] = name - np.cumsum(differs)
                lms_order[offset : offset + len(lms_ids)] = lms_ids
                offset = offset + len(lms_ids)
                name = names[lms_ids[-1]]
                last_position = positions[-1]
                last_length = lengths[-1]
        return names, None if name else lms_order

    def expand(self, sorted_lms: SuffixBlocks, depth: int) -> SuffixBlocks:
        """Map LMS indices and LCP lengths in the reduced text to positions and LCP lengths in this level's text."""
        last_id = self.valley_count
        for lms_ids, reduced_lcp in sorted_lms:
            positions = self.valleys.take(lms_ids)
            tail_starts = self.valleys.take(lms_ids + reduced_lcp)
            prev_tail_starts = self.valleys.take(
                _shift_right(lms_ids, last_id) + reduced_lcp
            )
            known_lcp = np.minimum(tail_starts - positions, depth)
            yield positions, known_lcp + compute_lcp_lengths(
                self.text, tail_starts, prev_tail_starts, depth - known_lcp
            )
            last_id = lms_ids[-1]

    def reverse(
        self, suffixes: Iterable[tuple[np.ndarray, np.ndarray]], count: int
    ) -> SuffixBlocks:
        """Yield the ``count`` given suffixes in reverse order."""
        stack = self.spill.zeros(count + 1, 2, dtype=self.index_type)
        offset = 0
        for positions, lcp in suffixes:
            stack[offset + 1 : offset + 1 + len(positions), 0] = positions
            stack[offset : offset + len(positions), 1] = lcp
            offset += len(positions)
        for block in self.blocks(stack[:0:-1]):
            yield block[:, 0], block[:, 1]

    def induce(self, ascending_lms: SuffixBlocks, depth: int) -> SuffixBlocks:
        """Induce all suffixes in descending order. A ``depth`` of 0 skips the LCP computation."""
        l_type_suffixes = (
            tuples.compress(tuples[:, _KEY] & 1 == 0, axis=0).T[_POSITION : _SHARED + 1]
            for tuples in self._sweep(ascending_lms, 1, depth)
        )
        for tuples in self._sweep(
            self.reverse(l_type_suffixes, self.falling_count), -1, depth
        ):
            yield tuples[:, _POSITION], tuples[:, _SHARED]

    def _tuples(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray | int,
        direction: int,
    ) -> np.ndarray:
        tuples = np.empty((len(keys), 4), self.index_type)
        prev_keys = self.keys.take(positions - 1).astype(self.index_type)
        cannot_induce = (prev_keys & 1 != (direction < 0)) | (positions == 0)
        tuples[:, _KEY], tuples[:, _POSITION], tuples[:, _SHARED] = keys, positions, lcp
        tuples[:, _INDUCES] = np.where(
            cannot_induce, self.no_key, direction * prev_keys
        )
        return tuples

    def _sweep(
        self, seeds: SuffixBlocks, direction: int, depth: int
    ) -> Iterator[np.ndarray]:
        """Run one induction pass: pop suffixes in order, and for each push the suffix starting one symbol earlier.

        The ascending pass induces L-type suffixes. The descending pass uses negated keys and induces S-type suffixes.
        """
        queue = DiskPriorityQueue(self.spill, self.spill.block_size)
        if direction > 0:
            # The empty suffix is the smallest, and induces the last suffix.
            queue.push(
                self._tuples(
                    self.keys[-1:], np.array([len(self.text) - 1]), _UNKNOWN, direction
                )
            )
        for positions, lcp in seeds:
            queue.push(
                self._tuples(
                    direction * self.keys.take(positions), positions, lcp, direction
                )
            )

        last_key = self.no_key
        last_position = len(self.text)
        while len(front := queue.front()):
            while (tuples := self._with_offspring(front, direction)) is None:
                front = front[: len(front) // 2]
            queue.drop(len(front))
            keys, positions, lcp, induced_keys = tuples.T
            parents = np.flatnonzero(
                (induced_keys >= keys[-1]) & (induced_keys != self.no_key)
            )
            parents = parents.take(stable_argsort(induced_keys[parents]))
            children = self._tuples(
                induced_keys[parents], positions[parents] - 1, _UNKNOWN, direction
            )
            if depth:
                # Compute the LCP directly for suffixes that were not queued right after their neighbour in a bucket.
                unknown = np.flatnonzero(
                    (lcp == _UNKNOWN) | (keys != _shift_right(keys, last_key))
                )
                prev_positions = np.where(
                    unknown > 0, positions[unknown - 1], last_position
                )
                lcp[unknown] = compute_lcp_lengths(
                    self.text, positions[unknown], prev_positions, depth
                )
                # Neighbours in a bucket share their first symbol, so their LCP is their parents' LCP plus one.
                same_bucket = (
                    np.flatnonzero(children[1:, _KEY] == children[:-1, _KEY]) + 1
                )
                parent_lcp = _compute_range_minima(
                    lcp, parents[same_bucket - 1] + 1, parents[same_bucket] + 1
                )
                children[same_bucket, _SHARED] = np.minimum(parent_lcp + 1, depth)
            queue.push(children)
            last_key, last_position = keys[-1], positions[-1]
            yield tuples

    def _with_offspring(self, front: np.ndarray, direction: int) -> np.ndarray | None:
        """Merge the queue front with all suffixes it induces below its last key. Return ``None`` if over the limit."""
        generations = [front]
        parents = []
        size = len(front)
        while len(
            inducing := np.flatnonzero(generations[-1][:, _INDUCES] < front[-1, _KEY])
        ):
            parents.append(inducing + size - len(generations[-1]))
            parent_rows = generations[-1].take(inducing, axis=0)
            generations.append(
                self._tuples(
                    parent_rows[:, _INDUCES],
                    parent_rows[:, _POSITION] - 1,
                    _UNKNOWN,
                    direction,
                )
            )
            size += len(inducing)
            if size > _STEP_BLOCKS * self.spill.block_size:
                return None
        if not parents:
            return front

        tuples = np.concatenate(generations)
        parents = np.concatenate(parents)
        order = stable_argsort(tuples[:, _KEY])
        ranks = np.empty(size, np.int64)
        ranks[order] = np.arange(size)
        # Within a bucket, induced suffixes follow their parents' order. Each iteration resolves one more generation.
        slots = np.flatnonzero(order >= len(front))
        keys = tuples[len(front) :, _KEY].astype(np.int64) * size
        while not np.array_equal(
            child_order := len(front) + np.argsort(keys + ranks[parents]), order[slots]
        ):
            order[slots], ranks[child_order] = child_order, slots
        return tuples.take(order, axis=0)
