"""Approximate nearest neighbor search using a two-level inverted file (IVF) index.

Each vector is assigned to its nearest coarse centroid, and its residual to the nearest fine centroid.
Each pair of centroids defines a cell, so the number of cells grows linearly with the vector count, while
the training sample and the number of centroids grow only with its square root.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, broadcast, col, when, xxhash64

from barloom.operators import tiles
from barloom.operators.batches import register_pickle_by_value
from barloom.operators.grids import cogroup_in_tiles
from barloom.operators.matrices import as_matrix
from barloom.operators.neighbors import top_k_neighbors
from barloom.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Number of query vectors searched by brute force to tune how many cells to probe.
_TUNING_SAMPLE_SIZE = 300
_SAMPLE_PER_CENTRE, _REFINEMENTS = 32, 5
# Every query also probes this small cell, which guarantees that it finds enough neighbors.
_FALLBACK_CELL = -1


class _Centres(NamedTuple):
    coarse: np.ndarray
    fine: np.ndarray

    def cells(
        self, vectors: np.ndarray, coarse_probes: int, fine_probes: int
    ) -> np.ndarray:
        """Return each vector's ``fine_probes`` nearest cells in each of its ``coarse_probes`` nearest coarse cells."""
        coarse_by_probe = _rank_centroids(vectors, self.coarse)[:, :coarse_probes].T
        fine_by_probe = (
            _rank_centroids(vectors - self.coarse[coarse_ids], self.fine)[
                :, :fine_probes
            ]
            for coarse_ids in coarse_by_probe
        )
        return np.hstack(
            [
                coarse_ids[:, None] * len(self.fine) + fine_ids
                for coarse_ids, fine_ids in zip(coarse_by_probe, fine_by_probe)
            ]
        )


def find_approx_nearest_neighbors(
    vectors: DataFrame, k: int, recall: float, cell_size: int
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors per ``id``, as ``position``, ``other`` and Euclidean ``distance``.

    The search probes just enough cells to reach the target ``recall`` on a tuning sample. Among duplicate
    vectors only the first ``k + 1`` ids can be returned as neighbors, so the rest are not indexed, and
    duplicates cost no more than the same number of distinct vectors.
    """
    register_pickle_by_value(__name__, tiles.__name__, as_matrix.__module__)
    queries = checkpoint(vectors.select("id", "vector"))
    duplicate_rank = (
        "row_number() OVER (PARTITION BY xxhash64(vector) ORDER BY id) AS copy_no"
    )
    candidates = checkpoint(
        queries.selectExpr("*", duplicate_rank)
        .where(f"copy_no <= {k + 1}")
        .drop("copy_no")
    )
    count = candidates.count()
    if count < 2:
        return top_k_neighbors(
            vectors.sparkSession.createDataFrame([], tiles.PAIR_SCHEMA), k
        )

    num_centroids = math.ceil(math.sqrt(count / cell_size))
    sample = _sample_rows(
        candidates, count, max(_SAMPLE_PER_CENTRE * num_centroids, _TUNING_SAMPLE_SIZE)
    )
    points = as_matrix(sample["vector"])
    coarse = _fit_k_means(points, num_centroids)
    centroids = _Centres(
        coarse,
        _fit_k_means(
            points - coarse[_find_nearest_centroids(points, coarse)], num_centroids
        ),
    )

    members = _assign_cells(candidates, centroids, 1, 1)
    probe_counts = _tune_probe_counts(
        members, sample.slice(0, _TUNING_SAMPLE_SIZE), centroids, k, recall
    )
    log.info(
        "searching %d x %d of %d x %d cells for a recall of %.2f",
        *probe_counts,
        num_centroids,
        num_centroids,
        recall,
    )
    is_fallback_member = col("id").isin(sample["id"][: k + 1].to_pylist())
    cells_with_fallback = array_append("cells", _FALLBACK_CELL)
    pairs = cogroup_in_tiles(
        members.withColumn(
            "cells",
            when(is_fallback_member, cells_with_fallback).otherwise(col("cells")),
        ),
        _assign_cells(queries, centroids, *probe_counts).withColumn(
            "cells", cells_with_fallback
        ),
        lambda tile_members, tile_queries: tiles.nearest(
            k, tiles.side(tile_members), tiles.side(tile_queries)
        ),
        tiles.PAIR_SCHEMA,
    )
    return top_k_neighbors(pairs.repartition("id").dropDuplicates(["id", "other"]), k)


def _sample_rows(df: DataFrame, count: int, sample_size: int) -> pa.Table:
    """Deterministically sample ``sample_size`` of ``count`` rows, prefiltering by hash to reduce the sort input."""
    uniform_hash = xxhash64("id") / float(2**64) + 0.5
    return (
        df.where(uniform_hash * count <= 2 * sample_size + 100)
        .orderBy(uniform_hash, "id")
        .limit(sample_size)
        .toArrow()
    )


def _rank_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return tiles.squared_distances(vectors, centroids).argsort(axis=1, kind="stable")


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // tiles.STRIP_SIZE + 1)
    return np.concatenate(
        [tiles.squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_k_means(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[-count:]
    for _ in range(_REFINEMENTS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = centroids.copy()
        np.add.at(sums, assignments, points)
        centroids = (
            sums / (np.bincount(assignments, minlength=len(centroids)) + 1)[:, None]
        )
    return centroids


def _assign_cells(
    df: DataFrame, centroids: _Centres, coarse_probes: int, fine_probes: int
) -> DataFrame:
    """Add a ``cells`` column listing each vector's nearest cells."""

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(tiles.STRIP_SIZE):
                cells = centroids.cells(
                    as_matrix(chunk["vector"]), coarse_probes, fine_probes
                )
                yield chunk.append_column(
                    "cells", pa.array(list(cells), pa.list_(pa.int64()))
                )

    return checkpoint(
        df.mapInArrow(
            append_cells, "id string, vector array<double>, cells array<long>"
        )
    )


def _tune_probe_counts(
    members: DataFrame, sample: pa.Table, centroids: _Centres, k: int, recall: float
) -> tuple[int, int]:
    """Return the (coarse, fine) probe counts that reach ``recall`` on ``sample`` with the fewest cells."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from tiles.nearest(
                k, tiles.side(pa.table(batch)), tiles.side(sample)
            ).to_batches()

    ground_truth = broadcast(
        top_k_neighbors(members.mapInArrow(search_brute_force, tiles.PAIR_SCHEMA), k)
    )
    neighbors = (
        members.selectExpr("id AS other", "cells[0] AS cell")
        .join(ground_truth, "other")
        .toArrow()
    )
    index_by_id = {query_id: i for i, query_id in enumerate(sample["id"].to_pylist())}
    queries = as_matrix(sample["vector"])[
        [index_by_id[query_id] for query_id in neighbors["id"].to_pylist()]
    ]
    coarse_ids, fine_ids = np.divmod(neighbors["cell"].to_numpy(), len(centroids.fine))
    coarse_ranks = (
        _rank_centroids(queries, centroids.coarse) == coarse_ids[:, None]
    ).argmax(axis=1)
    fine_ranks = (
        _rank_centroids(queries - centroids.coarse[coarse_ids], centroids.fine)
        == fine_ids[:, None]
    ).argmax(axis=1)
    hit_counts = np.zeros((coarse_ranks.max() + 1, fine_ranks.max() + 1))
    np.add.at(hit_counts, (coarse_ranks, fine_ranks), 1)
    feasible_probes = (
        np.argwhere(hit_counts.cumsum(axis=0).cumsum(axis=1) >= recall * len(neighbors))
        + 1
    )
    return tuple(feasible_probes[feasible_probes.prod(axis=1).argmin()].tolist())
