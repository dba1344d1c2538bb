"""Test per-source mixing targets and the pivotal sampling used to meet them."""

import re

import numpy as np
import pytest

from barloom.llm import mixing, pivotal, queries
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, read_rows, sorted_rows

COLUMNS = ("doc_id", "text", "source")


def test_pivotal_sampling_preserves_weighted_total_and_expected_values():
    rng = np.random.default_rng(0)
    probabilities = np.array([0.2, 0.9, 0.5, 0.4, 0.7])
    weights = np.array([50.0, 3, 20, 20, 1])
    samples = np.array(
        [pivotal.pivot(probabilities, weights, rng) for _ in range(20_000)]
    )
    assert np.allclose(samples @ weights, probabilities @ weights)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.012)


def test_source_mix_meets_targets(spark, corpus_dir):
    plan = queries.source_mix(spark, corpus_dir).toPandas()
    texts = dict(read_rows(corpus_dir, "documents", "doc_id", "text"))
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in texts.items()
    }
    assert dict(zip(plan.doc_id, plan["size"])) == word_counts
    source_stats = plan.groupby("source").agg(
        {"taken": "sum", "size": "median", "target": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() < source_stats["size"]
    ).all()
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()


def test_caps_small_source_and_redistributes_excess(spark):
    rows = [(n, "w " * 10, "B") for n in range(90)] + [
        (100, "w " * 10, "a"),
        (101, None, "é"),
        (102, "", "é"),
    ]
    rows += [(None, "w\tw", None), (None, "w\tw", None), (103, "w " * 286, None)]
    docs = documents(spark, rows, COLUMNS)
    weights = mixing.assign_round_robin_weights(docs)
    assert dict(weights.collect()) == {"B": 1, "a": 2, "é": 3, None: 1}
    plan = mixing.plan_mix(docs, weights).collect()
    assert len(plan) == len(rows)
    expected = {("B", 900, 585), ("a", 10, 30), ("é", 0, 0), (None, 290, 585)}
    assert {(row.source, row.source_size, row.target) for row in plan} == expected
    assert sum(row.copies for row in plan if row.source == "B") in (58, 59)
    assert [row.copies for row in plan if row.source == "a"] == [3]


def test_deep_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(pivotal, "ITEMS_PER_NODE", 64)
    monkeypatch.setattr(pivotal, "HANDED_UP", 16)
    docs = documents(
        spark,
        [(n, "w " * (1 + n % 9), "hot" if n % 10 else "cold") for n in range(1000)],
        COLUMNS,
    )
    weights = spark.sql("VALUES ('hot', 3), ('cold', 1) AS weights(source, weight)")
    plan = mixing.plan_mix(docs, weights).collect()
    assert sorted_rows(plan) == sorted_rows(
        mixing.plan_mix(docs.repartition(3), weights).collect()
    )
    for source, target in {(row.source, row.target) for row in plan}:
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.source == source)
                - target
            )
            <= 4.5
        )


def test_mix_upsamples_rows_unchanged_and_excludes_unweighted_sources(spark):
    long_text = "w " * 200_000
    docs = documents(
        spark, [(1, long_text, "a"), (2, long_text, "b")], COLUMNS, clashing=True
    )
    mixed_df = mixing.mix(docs, spark.sql("SELECT 'a' AS source, 1 AS weight"))
    assert mixed_df.columns == docs.columns
    assert (
        sorted_rows(mixed_df.collect())
        == [(1, long_text, "a", *["mine"] * len(CONFLICTING_COLUMNS))] * 2
    )


def test_empty_input(spark):
    docs = documents(spark, [], COLUMNS)
    assert mixing.mix(docs, mixing.assign_round_robin_weights(docs)).isEmpty()
