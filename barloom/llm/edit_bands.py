"""LSH band keys for edit distance: two texts within the threshold very likely share a key, at any length.

A random walk over a whole text (see ``walks``) is mostly misaligned when edits are scattered throughout.
These walks are therefore short and start at content-defined anchors: just after the n-gram that ranks
lowest in the walk's own random ordering. Each band combines one walk from each third of the text, so a line
or passage shared by unrelated texts rarely causes a collision, and the position of the edits matters little.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from barloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from barloom.llm.edit_distance import code_points, ngram_hashes

# Target false negative rate for a pair at the threshold with randomly placed edits. Determines the number of bands.
MISS_PROBABILITY = 0.005

_PARTS = 3
# Anchors are chosen from the n-grams with the lowest hashes, a consistent (bottom-k) sample of the whole part.
_CUTS_PER_PART = 512
_STEPS_PER_SAMPLE = 3
# Array operations are vectorized over batches of texts small enough to fit in the CPU cache.
_POINTS_PER_GROUP = 1 << 15


class EditBander:
    """Computes LSH band keys, deriving the band width and count from ``similarity`` and each text's length."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, not {similarity}"
            )
        self._similarity = similarity
        self._seeds: dict[int, np.ndarray] = {}

    def __call__(self, text: str) -> np.ndarray:
        """Return band keys for the text's size class and any other that a longer near-duplicate could fall in."""
        return self.keys_of([text])[0]

    def keys_of(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the band keys for each text. A text's keys are independent of the rest of the batch."""
        points = [code_points(text, end=-1) for text in texts]
        keys = [[] for _ in texts]
        indices_by_class = defaultdict(list)
        for i, text in enumerate(texts):
            for size_class in range(
                _size_class(len(text)),
                _size_class(int(len(text) / self._similarity) + 1) + 1,
            ):
                if len(points[i]) - self.shape(size_class)[0] + 1 < _PARTS:
                    keys[i].append(ngram_hashes(points[i], len(points[i])))
                else:
                    indices_by_class[size_class].append(i)
        for size_class, indices in sorted(indices_by_class.items()):
            batch_ids = (
                lengths_to_offsets([len(points[i]) for i in indices])[:-1]
                // _POINTS_PER_GROUP
            )
            for batch in np.split(indices, run_offsets(batch_ids)[1:-1]):
                for i, row in zip(
                    batch, self._keys([points[i] for i in batch], size_class)
                ):
                    keys[i].append(row)
        return [np.concatenate(rows).view(np.int64) for rows in keys]

    def shape(self, size_class: int) -> tuple[int, int, int]:
        """Return the anchor n-gram length, samples per walk and number of bands for a size class.

        Longer texts need longer n-grams to distinguish positions. When the allowed edit rate exceeds one
        in ten characters, n-grams and walks are shortened proportionally.
        """
        scale = 0.1 / max(1 - self._similarity, 0.1)
        ngram_length = max(round(size_class * scale), 1)
        num_samples = round(2 * scale)
        p_intact = self._similarity**ngram_length
        # An anchor must be unedited and rank below the n-grams created by edits. Its walk advances on half the steps.
        p_walk_match = (
            p_intact
            / (2 - p_intact)
            * self._similarity ** (num_samples * _STEPS_PER_SAMPLE / 2)
        )
        return (
            ngram_length,
            num_samples,
            math.ceil(-math.log(MISS_PROBABILITY) / p_walk_match**_PARTS),
        )

    def _keys(self, texts: list[np.ndarray], size_class: int) -> np.ndarray:
        """Compute one row of band keys per text. Texts are given as code point arrays."""
        ngram_length, num_samples, num_bands = self.shape(size_class)
        if size_class not in self._seeds:
            self._seeds[size_class] = splitmix64(
                (size_class << 32) + np.arange(_PARTS * num_bands)
            ).reshape(_PARTS, num_bands)
        seeds = self._seeds[size_class]
        offsets = lengths_to_offsets(list(map(len, texts)))
        symbols = np.concatenate(texts).astype(np.uint64)
        ngrams = ngram_hashes(symbols, ngram_length)
        ngrams_per_text = [
            ngrams[start : stop - ngram_length + 1] for start, stop in pairwise(offsets)
        ]
        positions = (
            _cuts(ngrams_per_text, seeds, num_samples * _STEPS_PER_SAMPLE // 2)
            + offsets[:-1, None, None]
        )
        walk_hashes = ngrams[positions] ^ seeds
        positions = positions + ngram_length
        ends = offsets[1:, None, None] - 1
        for step in range(1, num_samples * _STEPS_PER_SAMPLE + 1):
            step_hashes = splitmix64(
                symbols.take(np.minimum(positions, ends)) + seeds * np.uint64(step)
            )
            if step % _STEPS_PER_SAMPLE == 0:
                walk_hashes ^= step_hashes
            positions += step_hashes.view(np.int64) < 0
        return splitmix64(walk_hashes).sum(axis=1)


def _size_class(length: int) -> int:
    """Return the size class: 3 below 256 characters, increasing by one for each factor of four."""
    return max((length.bit_length() - 1) // 2, 3)


def _cuts(texts: list[np.ndarray], seeds: np.ndarray, lookahead: int) -> np.ndarray:
    """Return the anchor for each text, part and seed: the first position of the n-gram the seed ranks lowest.

    Texts are given as n-gram hashes. Repeats of an n-gram followed by the same ``lookahead`` characters count as
    distinct. Otherwise, the few n-grams of a repetitive text would be outnumbered by those created by edits.
    """
    ngrams = np.concatenate(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    part_offsets = np.append(
        offsets[:-1, None] + np.outer(np.diff(offsets), range(_PARTS)) // _PARTS,
        len(ngrams),
    )
    lookahead_ngrams = np.concatenate(
        [chunk for text in texts for chunk in (text[lookahead:], text[:lookahead])]
    )
    _, positions, runs = _sort_hashes_by_part(
        3 * ngrams + lookahead_ngrams, part_offsets
    )
    repeated = np.flatnonzero((lengths := np.diff(runs)) > 1)
    ngrams[
        positions[concat_ranges(runs[repeated], lengths[repeated])]
    ] += concat_ranges(0, lengths[repeated]).view(np.uint64)
    values, positions, runs = _sort_hashes_by_part(splitmix64(ngrams), part_offsets)
    distinct = values[runs[:-1]]
    odd_seeds = seeds.astype(np.uint32)[:, :, None] | 1
    min_indices = [
        start
        + (odd_seeds[part % _PARTS] * distinct[start:stop][:_CUTS_PER_PART]).argmin(
            axis=1
        )
        for part, (start, stop) in enumerate(
            pairwise(runs.searchsorted(part_offsets).tolist())
        )
    ]
    return (
        positions[runs[np.reshape(min_indices, (len(texts), *seeds.shape))]]
        - offsets[:-1, None, None]
    )


def _sort_hashes_by_part(
    hashes: np.ndarray, part_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable-sort the upper 32 bits of ``hashes`` per part. Return the values, original positions and run offsets."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for start, stop in pairwise(part_offsets.tolist()):
        packed[start:stop].sort()
    values = (packed >> 32).astype(np.uint32)
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[part_offsets] = True
    return values, packed.astype(np.uint32), np.flatnonzero(is_boundary)
