"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest and exact reranking.

Only the forest, which is fitted to a bounded sample, is broadcast. Rows and queries are shuffled by
leaf and compared in tiles, so both scale with the size of the cluster.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    row_number,
    size,
    xxhash64,
)

from barloom.llm import arrays
from barloom.llm.documents import BroadcastModel, derive_columns
from barloom.llm.forest import RandomProjectionForest
from barloom.operators.grids import TILE_SHAPE, cogroup_in_tiles
from barloom.sources.scratch import staged

log = logging.getLogger(__name__)

# Number of rows searched by brute force to calibrate how many leaves each query must probe.
TRIAL_QUERIES = 512

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_LEAF = 8
_QUERIES_PER_PRODUCT = 256
_VALUES_PER_CALL = 1 << 18
# Matrix products of unit vectors differ from the final scores by far less than this.
_ROUNDING_TOLERANCE = 1e-12


class ForestIndex:
    """An approximate ``k``-nearest-neighbour index over ``vectors`` (``vec_id``, ``embedding``).

    The trees are fitted to a sample of at most ``sample_values`` components in total; every row is then
    indexed. The number of leaves to probe is calibrated on ``TRIAL_QUERIES`` rows to reach the target
    ``recall``, and ``measured_recall`` reports the recall achieved on those rows.

    Rows without an id, and vectors that are null, zero or have a null or non-finite component, are
    dropped. Shorter vectors are zero-padded. Rows are deduplicated, and an id with several vectors
    gets the highest of their scores. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 5,
        *,
        trees: int = 4,
        recall: float = 0.98,
        sample_values: int = 1 << 21,
        tile: tuple[int, int] = TILE_SHAPE,
        seed: int = 0,
    ):
        self._k, self._tile = k, tile
        # Ties go to the smaller id, so only the first k + 1 copies of a vector can appear in any result.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        valid_df = staged(
            _filter_valid_vectors(vectors)
            .withColumn("copy_no", duplicate_rank)
            .where(f"copy_no <= {k + 1}")
            .drop("copy_no")
        )
        count, self._dimensions = valid_df.agg(
            F.count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()

        sample_size = max(sample_values // self._dimensions, 1)
        sample_key = xxhash64("id", "vector", lit(seed)) / float(2**64) + 0.5
        sample = (
            valid_df.where(sample_key * count <= 1.1 * sample_size + 100)
            .orderBy(sample_key, "id")
            .limit(sample_size)
            .toArrow()
        )
        n_leaves = min(math.sqrt(count), len(sample) / _SAMPLE_ROWS_PER_LEAF)
        forest = RandomProjectionForest(
            _to_unit_vectors(sample["vector"], self._dimensions),
            trees,
            int(math.log2(max(n_leaves, 1))),
            seed,
        )
        self._forest = BroadcastModel(vectors.sparkSession, forest)
        self._members = self._route(valid_df, RandomProjectionForest.homes)

        probe_counts = self._leaves_needed(forest, sample.slice(0, TRIAL_QUERIES))
        self.leaves_per_query = max(
            int(np.quantile(probe_counts, recall, method="higher")), trees
        )
        self.measured_recall = float(np.mean(probe_counts <= self.leaves_per_query))
        log.info(
            "recall %.3f in %d of %d leaves",
            self.measured_recall,
            self.leaves_per_query,
            trees * forest.width,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the approximate nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine ``score``. Ties go to the smaller id.
        """
        routed_queries = self._route(
            _filter_valid_vectors(queries),
            partial(_find_best_leaves, count=self.leaves_per_query),
        )
        pairs = cogroup_in_tiles(
            self._members,
            routed_queries,
            partial(_rerank, k=self._k),
            _PAIRS_SCHEMA,
            self._tile,
        )
        return _rank_top_k(pairs, self._k)

    def _route(
        self,
        df: DataFrame,
        select_leaves: Callable[[RandomProjectionForest, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Stage ``df`` with a ``cells`` column holding the leaves that ``select_leaves`` assigns to each row."""
        forest = self._forest
        dimensions = self._dimensions

        def assign_cells(vectors: pa.Array) -> list[pa.Array]:
            leaves = select_leaves(
                forest.value, _to_unit_vectors(vectors, dimensions)[:, :dimensions]
            )
            return [
                arrays.to_lists(
                    leaves.ravel(), np.arange(len(leaves) + 1) * leaves.shape[1]
                )
            ]

        return staged(
            derive_columns(
                df,
                "vector",
                assign_cells,
                "cells array<long>",
                per_call=_VALUES_PER_CALL,
            )
        )

    def _leaves_needed(
        self, forest: RandomProjectionForest, trial_queries: pa.Table
    ) -> np.ndarray:
        """Return the number of leaves a search must probe to find each true neighbour of ``trial_queries``."""
        k = self._k

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, "vector", 4 * _VALUES_PER_CALL):
                yield from _rerank(pa.table(batch), trial_queries, k).to_batches()

        ground_truth = _rank_top_k(
            self._members.select("id", "vector").mapInArrow(
                search_brute_force, _PAIRS_SCHEMA
            ),
            k,
        )
        neighbour_cells = self._members.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        ).select("query_id", "cells")
        probe_orders = map(
            forest.search, _to_unit_vectors(trial_queries["vector"], self._dimensions)
        )
        leaf_ranks = {
            query_id: np.argsort(list(order)) + 1
            for query_id, order in zip(trial_queries["id"].to_pylist(), probe_orders)
        }
        return np.array(
            [
                leaf_ranks[query_id][cells].min()
                for query_id, cells in neighbour_cells.collect()
            ]
            or [1]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    ).distinct()


def _find_best_leaves(
    forest: RandomProjectionForest, vectors: np.ndarray, count: int
) -> np.ndarray:
    return np.array([list(islice(forest.search(vector), count)) for vector in vectors])


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors into a zero-padded matrix with at least ``dimensions`` columns.

    Each row is scaled by a power of two, which prevents overflow when squaring and preserves cosine similarity.
    """
    values, offsets = arrays.from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimensions)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rerank(members: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` members for each query by cosine similarity.

    A matrix product selects the candidates. Its rounding error depends on the tile shape, so the
    scores are recomputed pair by pair to give identical vectors identical scores across tiles.
    """
    dimensions = max(
        arrays.value_lengths(table["vector"]).max(initial=1)
        for table in (members, queries)
    )
    member_matrix = _to_scaled_matrix(members["vector"], dimensions)
    query_matrix = _to_scaled_matrix(queries["vector"], dimensions)
    member_ids = members["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    member_norms = np.linalg.norm(member_matrix, axis=1)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    results = []
    for start in range(0, len(query_matrix), _QUERIES_PER_PRODUCT):
        chunk = slice(start, start + _QUERIES_PER_PRODUCT)
        approx_scores = (
            (query_matrix[chunk] / query_norms[chunk, None])
            @ member_matrix.T
            / member_norms
        )
        approx_scores[query_ids[chunk, None] == member_ids] = -np.inf
        kth = -min(k, len(member_matrix))
        query_idx, member_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        query_idx += start
        scores = (query_matrix[query_idx] * member_matrix[member_idx]).sum(axis=1) / (
            query_norms[query_idx] * member_norms[member_idx]
        )
        top_k_idx = np.lexsort((member_ids[member_idx], -scores, query_idx))[
            arrays.concat_ranges(0, np.diff(arrays.run_offsets(query_idx))) < k
        ]
        pairs = pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": member_ids[member_idx],
                "score": scores,
            }
        )
        results.append(pairs.take(top_k_idx))
    return pa.concat_tables(results)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    max_scores = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
