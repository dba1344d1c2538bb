"""Adaptive prefix filtering and verification within one block of a Jaccard join.

All sets sort their shingles in the same global order, rarest first. A matching set lacks at most
``slack`` of a set's shingles, so their prefixes of length ``slack + m`` share at least ``m``. A longer
prefix costs more lookups but leaves fewer candidate pairs to verify. ``m`` is chosen per set, as in
the AdaptJoin of Wang, Li and Feng (SIGMOD 2012).
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barloom.llm import arrays
from barloom.llm.arrays import Ragged
from barloom.llm.shingles import slack

MAX_REQUIRED_MATCHES = 8

# Enumerating one pair takes about as long as this many steps of a matrix product.
_PRODUCT_SPEEDUP = 256
_CELLS_PER_STEP = 1 << 21


def with_prefixes(
    block: pa.Table, global_frequencies: pa.Table, threshold: Fraction
) -> pa.Table:
    """Sort each set's ``shingles``, and add its ``prefix`` length and required prefix overlap, ``matches``.

    ``global_frequencies`` has the ``frequency`` of each ``shingle`` that also occurs in other blocks. A
    shingle unique to one set would sort first and match nothing, so it is omitted and only shortens the
    prefix. A set with more of these than its slack is dropped.
    """
    sets = arrays.unpack_records(block["shingles"], np.int64)
    vocabulary, shingle_ids, frequency = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    frequency[np.searchsorted(vocabulary, global_frequencies["shingle"].to_numpy())] = (
        global_frequencies["frequency"].to_numpy()
    )
    shared = Ragged(shingle_ids, sets.offsets).where(frequency[shingle_ids] > 1)
    # Each set is sorted by hash, and a stable sort keeps that order among shingles of equal frequency.
    rarest_first = shared.values[np.lexsort((frequency[shared.values], shared.owners))]

    remaining_slack = slack(sets.lengths, threshold) - (sets.lengths - shared.lengths)
    min_matches = choose_min_matches(
        Ragged(frequency[rarest_first] - 1, shared.offsets),
        np.maximum(remaining_slack, 0),
    )
    return (
        block.drop_columns("shingles")
        .append_column(
            "shingles", arrays.to_lists(vocabulary[rarest_first], shared.offsets)
        )
        .append_column("prefix", [remaining_slack + min_matches])
        .append_column("matches", [min_matches])
        .append_column("seat", [np.arange(len(block))])
        .filter(remaining_slack >= 0)
    )


def choose_min_matches(other_set_counts: Ragged, spare: np.ndarray) -> np.ndarray:
    """Return the required prefix overlap with the lowest estimated cost for each set.

    ``other_set_counts`` counts the other sets that contain each shingle, and ``spare`` is each set's
    remaining slack. The probe cost is the sum of the counts over the prefix. A candidate accounts for ``m``
    of these hits, so there are at most ``hits / m`` candidates, each verified by one pass over the set.
    """
    choices = np.arange(1, MAX_REQUIRED_MATCHES + 1)
    starts = other_set_counts.offsets[:-1, None]
    lengths = other_set_counts.lengths[:, None]
    prefix_lengths = spare[:, None] + choices
    cumulative_hits = arrays.lengths_to_offsets(other_set_counts.values)
    hits = (
        cumulative_hits[starts + np.minimum(prefix_lengths, lengths)]
        - cumulative_hits[starts]
    )
    return choices[
        np.where(
            prefix_lengths <= lengths, hits + hits / choices * lengths, np.inf
        ).argmin(axis=1)
    ]


class BlockIndex:
    """A prefix index over the sets of one block, as returned by ``with_prefixes``."""

    def __init__(self, indexed_sets: pa.Table, threshold: Fraction):
        self._hosts = indexed_sets
        self._threshold = threshold
        shingles, offsets = arrays.from_lists(indexed_sets["shingles"])
        self._vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        self._sets = Ragged(shingle_ids, offsets)
        self._prefixes = self._sets.heads(indexed_sets["prefix"].to_numpy())

    def candidates(self, probes: pa.Table) -> np.ndarray:
        """Return a mask of the pairs of probes (rows) and indexed sets (columns) that pass the prefix filter."""
        prefixes = arrays.from_lists(probes["shingles"]).heads(
            probes["prefix"].to_numpy()
        )
        min_matches = np.minimum.outer(
            probes["matches"].to_numpy(), self._hosts["matches"].to_numpy()
        )
        return (
            pairwise_overlap_counts(self._numbered(prefixes), self._prefixes)
            >= min_matches
        )

    def links(self, probes: pa.Table) -> np.ndarray:
        """Return a mask of the pairs that meet the Jaccard threshold. Only sets with a candidate are intersected."""
        is_match = self.candidates(probes)
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        intersection = pairwise_overlap_counts(
            self._numbered(arrays.from_lists(probes["shingles"]).take(rows)),
            self._sets.take(columns),
        )
        union = (
            np.add.outer(
                probes["size"].to_numpy()[rows], self._hosts["size"].to_numpy()[columns]
            )
            - intersection
        )
        is_match[np.ix_(rows, columns)] &= (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        return is_match

    def _numbered(self, sets: Ragged) -> Ragged:
        """Map shingles to their ids in the block's vocabulary, dropping out-of-vocabulary shingles."""
        shingle_ids = np.searchsorted(self._vocabulary, sets.values)
        return Ragged(shingle_ids, sets.offsets).where(
            self._vocabulary.take(shingle_ids, mode="clip") == sets.values
        )


def pairwise_overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of each left set with each right set. Values must be small integers.

    Values shared by many pairs are counted by matrix products, and the others through an inverted index.
    """
    shape = len(left.lengths), len(right.lengths)
    vocabulary_size = max(left.values.max(initial=0), right.values.max(initial=0)) + 1
    right_counts = np.bincount(right.values, minlength=vocabulary_size)
    pair_counts = np.bincount(left.values, minlength=vocabulary_size) * right_counts
    is_frequent = pair_counts * _PRODUCT_SPEEDUP > shape[0] * shape[1]
    counts = np.zeros(shape, np.int64)

    step = max(_CELLS_PER_STEP // max(*shape, 1), 1)
    columns = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    for offset in range(0, is_frequent.sum(), step):
        width = min(step, is_frequent.sum() - offset)
        counts += (
            _build_incidence_matrix(left, columns - offset, width)
            @ _build_incidence_matrix(right, columns - offset, width).T
        ).astype(int)

    inverted_index = Ragged(
        right.owners[np.argsort(right.values)], arrays.lengths_to_offsets(right_counts)
    )
    rare = left.where(~is_frequent[left.values])
    rows = rare.owners
    for start, stop in pairwise(
        arrays.run_offsets(np.cumsum(right_counts[rare.values]) // _CELLS_PER_STEP)
    ):
        postings = inverted_index.take(rare.values[start:stop])
        flat_indices = (
            np.repeat(rows[start:stop] * shape[1], postings.lengths) + postings.values
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(shape)
    return counts


def _build_incidence_matrix(
    sets: Ragged, columns: np.ndarray, width: int
) -> np.ndarray:
    """Build a binary set-by-value matrix for the values that ``columns`` maps into ``[0, width)``."""
    column_idx = columns[sets.values]
    in_range = (column_idx >= 0) & (column_idx < width)
    matrix = np.zeros((len(sets.lengths), width), np.float32)
    matrix[sets.owners[in_range], column_idx[in_range]] = 1
    return matrix
