"""Test nearest-neighbour search with a random projection forest against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from barloom.llm import queries
from barloom.llm.forest import RandomProjectionForest
from barloom.llm.nearest import ForestIndex
from tests.llm.corpus import read_rows, sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(result, rows):
    """Return recall@5, asserting that the scores and their order match exact cosine similarity."""
    ids, vectors = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in ids[ids % 50 == 0]:
        scores = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        del scores[query_id]
        neighbours = sorted(
            (row.rank, row.vec_id, row.score)
            for row in result
            if row.query_id == query_id
        )
        assert [rank for rank, _, _ in neighbours] == [1, 2, 3, 4, 5]
        exact_scores = sorted(
            (scores[vec_id] for _, vec_id, _ in neighbours), reverse=True
        )
        assert [score for _, _, score in neighbours] == pytest.approx(
            exact_scores, abs=1e-12
        )
        hits += [row[1] in sorted(scores, key=scores.get)[-5:] for row in neighbours]
    return np.mean(hits)


def test_recall_on_corpus_embeddings(spark, corpus_dir):
    rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    assert recall(queries.forest_neighbours(spark, corpus_dir).collect(), rows) >= 0.9


def test_clustered_vectors_need_few_leaves_with_small_sample(spark, many_tasks):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16))[rng.integers(0, 60, 5000)]
    rows = list(enumerate((centroids + rng.normal(0, 0.2, centroids.shape)).tolist()))
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = ForestIndex(vectors, sample_values=16 * 1000, tile=(50, 3))
    assert index.measured_recall >= 0.98 and index.leaves_per_query <= 12
    assert (
        recall(index.search(vectors.where("vec_id % 50 = 0")).collect(), rows) >= 0.95
    )


def test_search_visits_each_leaf_once_starting_with_query_leaves():
    points = np.random.default_rng(0).normal(size=(200, 8))
    forest = RandomProjectionForest(points, trees=3, depth=4, seed=0)
    visit_order = list(forest.search(points[0]))
    assert sorted(visit_order) == list(range(48)) and visit_order[:3] == list(
        forest.homes(points[:1])[0]
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [1e200]),
        (2, [0.0, -1.0]),
        (2, [0.0, 1e-200]),
        (None, [3.0, 4.0]),
    ]
    vectors = spark.createDataFrame(
        rows + list(enumerate(invalid, 10)), VECTORS_SCHEMA
    ).withColumn("vector", lit(0))
    result = ForestIndex(vectors).search(vectors.where("vec_id NOT IN (1, 2)"))
    assert sorted_rows(result.collect()) == [
        (0, 1, 2, pytest.approx(0.8)),
        (0, 2, 1, pytest.approx(0.6)),
    ]


def test_breaks_ties_by_smallest_id(spark):
    vectors = spark.createDataFrame(
        [(n, [1.0, 2.0]) for n in range(300)], VECTORS_SCHEMA
    )
    result = ForestIndex(vectors, k=2).search(vectors.where("vec_id IN (0, 299)"))
    assert sorted_rows(result.drop("score").collect()) == [
        (0, 1, 1),
        (0, 2, 2),
        (299, 1, 0),
        (299, 2, 1),
    ]


def test_empty_input(spark):
    vectors = spark.createDataFrame([], VECTORS_SCHEMA)
    assert ForestIndex(vectors).search(vectors).isEmpty()
