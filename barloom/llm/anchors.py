"""Split texts into excerpts so that identical byte windows fall into excerpts with the same anchor.

A window's anchor is its minimizer: the minimum hash over its substrings of about a third of its length.
It depends only on the window's bytes. Consecutive windows usually share an anchor and form one excerpt.
"""

import numpy as np
import pyarrow as pa

from barloom.llm import arrays

EXCERPT = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        (
            "periodic",
            "?",
        ),  # The anchor recurs within the excerpt, so it may contain duplicate windows.
        ("repeats", "?"),  # Set by the caller once the anchor is known to occur again.
    ]
)
EXCERPT_SCHEMA = (
    "anchor long, doc long, variant long, start int, length int, periodic boolean"
)

_MAX_WINDOWS = 256
# Hash this many bytes at a time so that the hashes stay in the CPU cache.
_BYTES_PER_STEP = 1 << 15


def windows_per_excerpt(window: int) -> int:
    """Return the average number of windows per excerpt for typical text."""
    return (window - _seed_length(window)) // 2 + 1


def find_excerpts(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Split each ``text`` into excerpts tagged with its ``doc`` and ``variant``. Every window starts in exactly one."""
    data, offsets = arrays.from_strings(batch["text"])
    if len(data) < window:
        return np.empty(0, EXCERPT)
    run_starts, anchors, recurrences = _anchor_runs(data, window)
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, ends]))
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    counts[starts >= ends[rows]] = 0

    num_chunks = -(-counts // _MAX_WINDOWS)
    rows = np.repeat(rows, num_chunks)
    stops = np.repeat(starts + counts, num_chunks)
    starts = arrays.concat_ranges(starts, num_chunks, _MAX_WINDOWS)
    stops = np.minimum(stops, starts + _MAX_WINDOWS)
    excerpts = np.zeros(len(starts), EXCERPT)
    excerpts["anchor"] = arrays.splitmix64(
        anchors[np.searchsorted(run_starts, starts, "right") - 1]
    )
    excerpts["doc"], excerpts["variant"] = (
        batch["doc"].to_numpy()[rows],
        batch["variant"].to_numpy()[rows],
    )
    excerpts["start"], excerpts["length"] = (
        starts - offsets[rows],
        stops - starts + window - 1,
    )
    excerpts["periodic"] = np.searchsorted(
        recurrences, starts, "right"
    ) < np.searchsorted(recurrences, stops)
    return excerpts


def excerpts_to_columns(excerpts: np.ndarray) -> dict[str, np.ndarray]:
    """Convert excerpt records to the columns of ``EXCERPT_SCHEMA``."""
    return {name: np.ascontiguousarray(excerpts[name]) for name in EXCERPT.names[:-1]}


def _seed_length(window: int) -> int:
    return 1 << max((window // 3).bit_length() - 1, 0)


def _anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the windows where the anchor changes, the new anchors, and the windows whose last seed repeats it."""
    seed_length = _seed_length(window)
    num_seeds = window - seed_length + 1
    runs = []
    for start in range(0, len(data) - window + 1, _BYTES_PER_STEP):
        hashes = _seed_hashes(
            data[start : start + _BYTES_PER_STEP + window], seed_length
        )
        minima = _sliding_minima(hashes, num_seeds)
        changed = np.flatnonzero(np.append(start == 0, minima[1:] != minima[:-1]))
        runs.append(
            (
                start + changed,
                minima[changed],
                start + 1 + np.flatnonzero(hashes[num_seeds:] == minima[:-1]),
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _seed_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of the ``length`` bytes at each position by repeated doubling."""
    base = 0x9E3779B97F4A7C15
    hashes = data * np.uint64(base)
    for level in range(length.bit_length() - 1):
        half = 1 << level
        hashes = hashes[:-half] * np.uint64(pow(base, half, 1 << 64)) + hashes[half:]
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
