"""Per-tile vector search kernels that compare bounded sets of queries (``visitors``) and candidates (``members``)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.operators.matrices import as_matrix

# Number of query vectors compared at a time, which bounds the size of a task's distance matrix.
STRIP_SIZE = 256

PAIR_SCHEMA = "id string, other string, distance double"


class Side(NamedTuple):
    """The candidate or query vectors of a tile, sorted by id."""

    ids: pa.Array
    vectors: np.ndarray


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_dists = left @ (-2 * right).T
    sq_dists += np.einsum("ij,ij->i", left, left)[:, None]
    sq_dists += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_dists, 0, out=sq_dists)


def side(table: pa.Table) -> Side:
    table = table.sort_by("id")
    return Side(table["id"].combine_chunks(), as_matrix(table["vector"]))


def _iter_distance_strips(
    members: Side, visitors: Side
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each strip's start index and squared query-to-candidate distances, with self-distances set to infinity."""
    self_indices = pc.index_in(visitors.ids, members.ids).fill_null(-1).to_numpy()
    for start in range(0, len(visitors.ids) if len(members.ids) else 0, STRIP_SIZE):
        sq_dists = squared_distances(
            visitors.vectors[start : start + STRIP_SIZE], members.vectors
        )
        self_cols = self_indices[start : start + STRIP_SIZE]
        sq_dists[self_cols >= 0, self_cols[self_cols >= 0]] = np.inf
        yield start, sq_dists


def nearest(k: int, members: Side, visitors: Side) -> pa.Table:
    """Return the ``k`` nearest candidates for each query vector, with distances recomputed at full precision."""
    neighbors = np.full((len(visitors.ids), k), -1)
    for start, sq_dists in _iter_distance_strips(members, visitors):
        # Round off floating-point error so that equal distances tie and the smaller id wins.
        sq_dists = sq_dists.round(12, out=sq_dists)
        rows = np.arange(len(sq_dists))
        for rank in range(k):
            closest = sq_dists.argmin(axis=1)
            neighbors[start + rows, rank] = np.where(
                np.isfinite(sq_dists[rows, closest]), closest, -1
            )
            sq_dists[rows, closest] = np.inf
    query_idx = np.nonzero(neighbors >= 0)[0]
    neighbor_idx = neighbors[neighbors >= 0]
    deltas = (
        visitors.vectors[query_idx] - members.vectors[neighbor_idx]
        if len(neighbor_idx)
        else np.empty((0, 0))
    )
    distance = np.linalg.norm(deltas, axis=1)
    return pa.table(
        {
            "id": visitors.ids.take(query_idx),
            "other": members.ids.take(neighbor_idx),
            "distance": distance,
        }
    )


def spanning_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Map each of ``size`` nodes to the smallest node in its connected component, given (``left``, ``right``) edges."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def links(radius: float, members: Side, visitors: Side) -> pa.Table:
    """Return one edge per query matched within ``radius``, and one per candidate that queries link to a smaller id."""
    roots = np.arange(len(members.ids))
    match_counts, first_match = np.zeros((2, len(visitors.ids)), dtype=np.int64)
    for start, sq_dists in _iter_distance_strips(members, visitors):
        within_radius = sq_dists <= radius**2
        strip = slice(start, start + len(within_radius))
        match_counts[strip], first_match[strip] = within_radius.sum(
            axis=1
        ), within_radius.argmax(axis=1)
        for mask in within_radius[match_counts[strip] > 1]:
            components = roots[mask]
            if components.min() != components.max():
                roots[np.isin(roots, components)] = components.min()
    matched = np.flatnonzero(match_counts)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "id": pa.concat_arrays(
                [visitors.ids.take(matched), members.ids.take(non_roots)]
            ),
            "other": members.ids.take(
                roots[np.concatenate([first_match[matched], non_roots])]
            ),
            "partners": np.concatenate(
                [match_counts[matched], np.zeros_like(non_roots)]
            ),
        }
    )
