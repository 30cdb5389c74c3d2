"""A priority queue and plain arrays that spill to disk.

Like Spark's own spill files, the files belong to a single task attempt and live in the executor's local directory.
They are anonymous, so they are deleted when the last reference is released, and a retried task recreates them.
"""

from __future__ import annotations

import math
import os
import tempfile
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from tickermood.llm.arrays import stable_argsort

MEMORY_BYTES = 32 << 20

_FAN_IN = 8
_SAMPLES_PER_RUN = 128


@dataclass
class SpillManager:
    """Spills any array or queue that exceeds ``memory_bytes`` to disk."""

    memory_bytes: int = MEMORY_BYTES
    spilled_bytes: int = 0

    @property
    def block_size(self) -> int:
        """Number of values to process per block."""
        return max(self.memory_bytes // 1024, 2)

    def file(self) -> BinaryIO:
        """Create an anonymous temporary file."""
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def zeros(self, *shape: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory limit."""
        num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
        if num_bytes <= self.memory_bytes:
            return np.zeros(shape, dtype)
        self.spilled_bytes += num_bytes
        with self.file() as backing_file:
            return np.memmap(backing_file, dtype, "w+", shape=shape).view(np.ndarray)


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    tuples = np.concatenate(runs)
    return tuples.take(np.argsort(tuples[:, 0], kind="stable"), axis=0)


class DiskPriorityQueue:
    """Min-priority queue of integer tuples, stored as matrix rows and keyed by the first column. Ties are FIFO.

    The front of the queue is sorted in memory, and all remaining tuples have keys of at least ``_horizon``.
    Those are stored in sorted runs, oldest first, which are spilled and read back strictly sequentially.
    Once :meth:`front` has been called, no more tuples may be pushed than were dropped.
    """

    def __init__(self, spill_manager: SpillManager, front_size: int) -> None:
        self._spill = spill_manager
        self._front_size = front_size
        self._front = np.empty((0, 0))
        self._horizon = None
        self._on_disk: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []
        self._arrivals: list[np.ndarray] = []
        self._held_bytes = 0

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples to the queue."""
        if (tuples[1:, 0] < tuples[:-1, 0]).any():
            tuples = tuples.take(stable_argsort(tuples[:, 0]), axis=0)
        if (
            len(self._front)
            and (belongs_in_front := tuples[:, 0] < self._horizon).any()
        ):
            self._front = _merge_runs(
                [self._front, tuples.compress(belongs_in_front, axis=0)]
            )
            tuples = tuples.compress(~belongs_in_front, axis=0)
        if len(tuples):
            self._arrivals.append(tuples)
            self._held_bytes += tuples.nbytes
        if self._held_bytes > self._spill.memory_bytes:
            run = _merge_runs(self._in_memory + self._arrivals)
            self._in_memory, self._arrivals, self._held_bytes = [], [], 0
            self._on_disk.append(self._spill.zeros(*run.shape, dtype=run.dtype))
            self._on_disk[-1][:] = run

    def front(self) -> np.ndarray:
        """Peek at the next batch of tuples in priority order. The batch is empty only if the queue is empty."""
        if not len(self._front):
            self._merge_arrivals()
            self._refill()
        return self._front

    def drop(self, count: int) -> None:
        """Remove the first ``count`` tuples returned by :meth:`front`."""
        self._front = self._front[count:]

    def _merge_arrivals(self) -> None:
        runs = self._in_memory
        if self._arrivals:
            runs.append(_merge_runs(self._arrivals))
            self._arrivals = []
        # Merging similarly sized runs keeps the run count logarithmic.
        while len(runs) >= _FAN_IN and len(runs[-_FAN_IN]) <= sum(
            map(len, runs[1 - _FAN_IN :])
        ):
            runs[-_FAN_IN:] = [_merge_runs(runs[-_FAN_IN:])]

    def _refill(self) -> None:
        """Set ``_horizon`` to a cutoff key preceded by about ``front_size`` tuples, and load those into the front."""
        size = self._front_size
        stride = max(self._front_size // _SAMPLES_PER_RUN, 1)
        if not self._on_disk and not self._in_memory:
            return
        sample = np.sort(
            np.concatenate(
                [run[: size + 1 : stride, 0] for run in self._on_disk + self._in_memory]
            )
        )
        self._horizon = sample[min(size // stride, len(sample) - 1)]
        prefixes, tie_budget = [], size
        for runs in (self._on_disk, self._in_memory):
            for run_index, run in enumerate(runs):
                tie_start = bisect_left(run[:, 0], self._horizon)
                tie_end = bisect_right(run[:, 0], self._horizon)
                num_ties = min(tie_end - tie_start, tie_budget)
                tie_budget -= num_ties
                prefixes.append(run[: tie_start + num_ties])
                runs[run_index] = run[tie_start + num_ties :]
            runs[:] = [run for run in runs if len(run)]
        self._held_bytes = sum(run.nbytes for run in self._in_memory)
        self._front = _merge_runs(prefixes)
