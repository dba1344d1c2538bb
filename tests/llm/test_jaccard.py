"""Test the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from barloom.llm import check_sql, jaccard, prefixes, queries
from barloom.llm.arrays import Ragged, lengths_to_offsets
from tests.llm.corpus import (
    documents,
    id_key,
    random_text,
    sql_rows,
    sorted_rows,
    with_typos,
)


def brute_force(rows, width, threshold):
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(row[i : i + width]) for i in range(max(len(row) - width + 1, bool(row)))}
        for row in words
    ]
    min_similarity = Fraction(str(threshold))
    neighbours = [
        {
            n
            for n, b in enumerate(shingle_sets)
            if a and len(a & b) >= min_similarity * len(a | b)
        }
        for a in shingle_sets
    ]
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[n] for n in frontier)) - visited
        cluster_id = min((rows[n][0] for n in visited), key=id_key)
        yield doc_id, len(shingle_sets[index]), cluster_id, len(
            neighbours[index] - {index}
        )


@pytest.fixture(scope="module")
def tangle():
    """Build a corpus with a tight cluster, a near-threshold cluster, a chain, short colliding texts and edge cases."""
    rng = random.Random(0)
    texts = [with_typos(random_text(1, 200), seed, 1) for seed in range(30)]
    texts += [
        with_typos(random_text(2, 120), seed, rng.randint(1, 4)) for seed in range(60)
    ]
    chain = random_text(3, 300).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(40)]
    texts += [f"{random_text(4, 60)} {random_text(100 + n, 40)}" for n in range(10)]
    texts += [
        random_text(5, 40_000),
        with_typos(random_text(5, 40_000), 0, 100),
        None,
        "",
        " \n",
        "A\tB",
        "é",
        "É",
    ]
    rng.shuffle(texts)
    edge_cases = [
        (900, "twice"),
        (900, "twice"),
        (901, random_text(1, 200)),
        (901, "other"),
        (None, "twice"),
        (None, "z"),
    ]
    return [*enumerate(texts), *edge_cases]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 4)


def test_jaccard_join_matches_sql(spark, corpus_dir):
    result = queries.jaccard_join(spark, corpus_dir)
    assert sorted_rows(result.collect()) == sql_rows(
        corpus_dir, check_sql.SHINGLE_CLUSTERS
    )


def test_two_pass_clustering_finds_all_clusters(spark, tangle, small_blocks):
    result = jaccard.cluster_by_jaccard(documents(spark, tangle, clashing=True), 5, 0.8)
    assert sorted_rows(result.collect()) == sorted_rows(
        row[:3] for row in brute_force(tangle, 5, 0.8)
    )


def test_counts_each_link_once(spark, tangle, small_blocks, many_tasks):
    result = jaccard.cluster_by_jaccard(
        documents(spark, tangle), 3, 0.8, count_links=True
    )
    assert sorted_rows(result.collect()) == sorted_rows(brute_force(tangle, 3, 0.8))


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [(3, "a b c d e"), (2, "a b c d"), (4, "a b c x")]
    rows += [(5, "twice"), (5, "twice"), (6, None), (7, ""), (None, "z")]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = jaccard.drop_near_duplicates(docs, width=1, threshold=0.8)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=id_key) == [
        2,
        4,
        5,
        6,
        None,
    ]


def test_empty_input(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_extends_prefix_only_while_cheaper_than_verification():
    uniform, skewed = [2] * 100, [2] * 7 + [5000] * 93
    candidate_counts = Ragged(np.array(uniform + skewed), np.array([0, 100, 200]))
    assert list(
        prefixes.choose_min_matches(candidate_counts, spare=np.array([5, 5]))
    ) == [8, 2]


def test_overlaps_are_exact_for_common_and_rare_values(monkeypatch):
    monkeypatch.setattr(prefixes, "_CELLS_PER_STEP", 500)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 400)) < np.linspace(0, 1, 400) ** 4 for n_rows in (70, 90)
    )
    sets = [
        Ragged(np.nonzero(side)[1], lengths_to_offsets(side.sum(axis=1)))
        for side in (left, right)
    ]
    assert (prefixes.pairwise_overlap_counts(*sets) == left.astype(int) @ right.T).all()
