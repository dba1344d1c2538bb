"""Arrays and priority queues that spill to disk when they exceed their share of a task's memory."""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_MAX_IN_MEMORY_RUNS = 32
_INDEX_ENTRIES_PER_BLOCK = 128


@dataclass(frozen=True)
class SpillContext:
    """Memory limit and spill settings for a task.

    An array or queue larger than ``memory_bytes`` spills to an anonymous temporary file in ``folder``,
    which the OS reclaims even if the task is killed. Without a folder everything stays in memory. Long
    sequences are processed ``block`` entries at a time.
    """

    folder: str | None
    memory_bytes: int = 16 << 20
    block: int = 8192

    def zeros(self, size: int) -> np.ndarray:
        if self.folder is None or size * 8 <= self.memory_bytes:
            return np.zeros(size, np.int64)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, np.int64, "w+", shape=size))

    def concatenate(self, blocks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
        buffer = SpillableArray(self, dtype)
        for block in blocks:
            buffer.append(block)
        return buffer.finish()


class SpillableArray:
    """An append-only array that can spill to disk and supports random access once finished."""

    def __init__(self, space: SpillContext, dtype: np.dtype):
        self._space, self._dtype = space, dtype
        self._held, self._file = bytearray(), None

    def append(self, values: np.ndarray) -> None:
        self._held += values.astype(self._dtype, copy=False).tobytes()
        if (
            self._space.folder is not None
            and len(self._held) > self._space.memory_bytes
        ):
            self._file = self._file or tempfile.TemporaryFile(dir=self._space.folder)
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.write(self._held)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class ExternalPriorityQueue:
    """A priority queue of (key, value) rows, pushed and popped in blocks.

    The rows with the smallest keys are kept in a small sorted head buffer. The rest are collected into
    sorted runs, which spill to disk when they exceed the memory limit. An empty head buffer is refilled
    by merging the leading rows of all runs.
    """

    def __init__(self, space: SpillContext):
        self._space = space
        self._head = np.empty((0, 2), np.int64)
        self._unsorted: list[np.ndarray] = []
        self._runs: list[np.ndarray] = []
        self._spilled: list[np.ndarray] = []
        self._held_bytes = 0

    def push(self, keys: np.ndarray, values: np.ndarray | int = 0) -> None:
        rows = np.empty((len(keys), 2), np.int64)
        rows[:, 0], rows[:, 1] = keys, values
        if len(self._head) and (belongs_in_head := keys < self._head[-1, 0]).any():
            self._head, rows = _concat_and_sort(
                [self._head, rows.compress(belongs_in_head, axis=0)]
            ), rows.compress(~belongs_in_head, axis=0)
        self._unsorted.append(rows)
        self._held_bytes += rows.nbytes
        if self._held_bytes > self._space.memory_bytes:
            run = self._space.concatenate(
                [_concat_and_sort(self._runs + self._unsorted)], np.int64
            )
            self._spilled.append(run.reshape(-1, 2))
            self._runs, self._unsorted, self._held_bytes = [], [], 0

    def peek(self, max_rows: int) -> np.ndarray:
        """Return up to ``max_rows`` of the smallest rows in key order. The result is empty only if the queue is."""
        if not len(self._head):
            self._refill()
        return self._head[:max_rows]

    def drop(self, count: int) -> None:
        self._head = self._head[count:]

    def drain(self) -> Iterator[np.ndarray]:
        while len(rows := self.peek(self._space.block)):
            self.drop(len(rows))
            yield rows

    def _refill(self) -> None:
        if len(self._runs) >= _MAX_IN_MEMORY_RUNS:
            self._runs, self._unsorted = [], self._runs + self._unsorted
        if self._unsorted:
            self._runs, self._unsorted = [
                *self._runs,
                _concat_and_sort(self._unsorted),
            ], []
        if not self._runs and not self._spilled:
            return
        # Sample each run's keys at a fixed stride to find a cutoff that selects about one block across all runs.
        stride = max(self._space.block // _INDEX_ENTRIES_PER_BLOCK, 1)
        samples_per_block = self._space.block // stride
        sampled_keys = np.concatenate(
            [
                run[stride - 1 : self._space.block : stride, 0]
                for run in self._runs + self._spilled
            ]
        )
        cutoff_key = (
            np.partition(sampled_keys, samples_per_block - 1)[samples_per_block - 1]
            if len(sampled_keys) >= samples_per_block
            else np.iinfo(np.int64).max
        )
        head_parts = []
        for runs in (self._runs, self._spilled):
            split_points = [
                run[: self._space.block, 0].searchsorted(cutoff_key, "right")
                for run in runs
            ]
            head_parts += [run[:split] for run, split in zip(runs, split_points)]
            runs[:] = [
                run[split:]
                for run, split in zip(runs, split_points)
                if split < len(run)
            ]
        self._head = _concat_and_sort(head_parts)


def _concat_and_sort(parts: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(parts)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)
