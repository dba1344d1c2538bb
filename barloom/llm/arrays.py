"""Ragged NumPy arrays, stored as flat values plus offsets, and conversions to and from Arrow."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Ragged(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings(strings)), np.uint64, len(strings)
    )


def byte_strings(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` values starting at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def is_unique(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur exactly once."""
    values = np.ascontiguousarray(values)
    order = np.argsort(values)
    runs = run_offsets(values[order])
    mask = np.zeros(len(values), bool)
    mask[order[runs[:-1][np.diff(runs) == 1]]] = True
    return mask


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer at every byte offset of ``data``, including the end offset, with zero padding."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def from_strings(strings: pa.Array) -> Ragged:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row of a ragged array."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the values and offsets of a numeric list column, treating null lists as empty."""
    return Ragged(
        pc.list_flatten(lists).to_numpy(zero_copy_only=False),
        lengths_to_offsets(value_lengths(lists)),
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def value_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the element count of each list or the byte length of each string. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offset into them."""
    parts = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(parts)
    nonempty = value_lengths(words) > 0
    return (
        words.dictionary_encode().filter(nonempty),
        lengths_to_offsets(nonempty)[lengths_to_offsets(value_lengths(parts))],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_rows`` rows and a total ``column`` length of at most ``limit`` plus one row's."""
    for batch in batches:
        row_sizes = np.maximum(value_lengths(batch[column]), -(-limit // max_rows))
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // limit)
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while the ``value_lengths`` of ``column`` sum to at most ``limit``."""
    buffer, buffer_size = [], 0
    for batch in batches:
        batch_size = int(np.maximum(value_lengths(batch[column]), limit >> 16).sum())
        if buffer and buffer_size + batch_size > limit:
            buffer = [pa.concat_batches(buffer)]
            buffer_size = 0
            yield buffer.pop()
        buffer.append(batch)
        buffer_size += batch_size
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer.pop()


def pack_records(records: np.ndarray, buckets: np.ndarray) -> dict[str, pa.Array]:
    """Pack ``records`` into one binary ``parcel`` value per ``bucket``, which shuffles much faster than rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return {
        "bucket": pa.array(buckets[order[offsets[:-1]]], pa.int64()),
        "parcel": to_binary(
            records.take(order).view(np.uint8), offsets * records.itemsize
        ),
    }


def unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> Ragged:
    """Unpack a binary column from ``pack_records`` into its records and each packed value's offset into them."""
    data, offsets = from_strings(column.combine_chunks())
    return Ragged(data.view(dtype), offsets // np.dtype(dtype).itemsize)
