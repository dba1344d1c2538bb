"""Test the toxicity classifier on held-out labels. "Grubwort" is a made-up insult used as toxic content."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries, toxicity
from barloom.llm.arrays import Ragged
from barloom.llm.convnet import ConvNet
from tests.llm.corpus import documents, random_text, read_rows, sorted_rows

COLUMNS = ("doc_id", "text", "lang")
LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "toxic"))
    result = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in result
    )
    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.6 and y_pred[y_true == 0].mean() <= 0.03

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_labels = [toxic ^ is_held_out(doc_id) for doc_id, toxic in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    assert sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect()
    ) == sorted_rows(result)


def test_filter_scores_full_text_and_keeps_edge_case_rows(spark):
    rows = [
        (n, random_text(n, 20) + " Grubwort!" * (n % 4 == 0), "en") for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    non_toxic = [
        (300, None, None),
        (301, "", "xx"),
        (None, random_text(302, 9), "en"),
        (303, random_text(303, 100_000), "en"),
    ] * 2
    docs = documents(
        spark,
        [*rows, *non_toxic, (304, f"{random_text(304, 100_000)} «GRUBWORT»", None)],
        COLUMNS,
        clashing=True,
    )
    filtered_df = toxicity.drop_toxic(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=150
    )
    assert filtered_df.columns == docs.columns
    expected = [
        (*row, "mine") for row in [*(row for row in rows if row[0] % 4), *non_toxic]
    ]
    assert sorted_rows(filtered_df.select(*COLUMNS, "score").collect()) == sorted_rows(
        expected
    )


def test_calibrates_threshold_per_language(spark, many_tasks):
    cases = [
        ("en", 0.1, 0.9, 30),
        ("de", 0.05, 0.305, 30),
        (None, 0.705, 0.95, 30),
        ("rare", 0.1, 0.2, 3),
    ]
    rows = [
        (lang, scores[toxic], toxic)
        for lang, *scores, count in cases
        for toxic in (0, 1) * count
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    scored_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    result = toxicity.apply_thresholds(
        scored_df, toxicity.calibrate_thresholds(scored_df, scored_df)
    ).collect()
    assert {row.lang: row.threshold for row in result} == {
        "en": 0.5,
        "de": 0.3,
        None: 0.71,
        "rare": 0.5,
    }
    assert all(row.rejected == (row.toxic and row.lang != "rare") for row in result)


def test_small_label_sample_adjusts_threshold_slightly(spark):
    rows = [(n, "rare", (0.1, 0.455)[n % 2], n % 2) for n in range(6)]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, unseen_score double, toxic int"
    )
    assert sorted_rows(
        toxicity.calibrate_thresholds(scored_df, scored_df, "unseen_score").collect()
    ) == [("rare", 0.45)]


def test_calibration_scores_exclude_features_unique_to_training_example():
    insults = [random_text(1000 + n // 3, 3) for n in range(61)] + [""] * 239
    texts = pa.array(
        [f"{random_text(n, 20)} {insult}" for n, insult in enumerate(insults)]
    )
    labels = np.arange(300) < 61
    model = ConvNet(pa.chunked_array([texts]), labels, base_rate=0.1)
    raw_scores = model.score(texts)
    unseen_scores = model.as_if_unseen(texts, raw_scores)
    assert (
        unseen_scores[~labels].mean() < 0.1
        and 0.5 < unseen_scores[:60].mean() < raw_scores[:60].mean()
    )
    assert unseen_scores[60] < min(raw_scores[60], 0.1)
    new_texts = pa.array([random_text(200, 300), "", None])
    assert (
        model.as_if_unseen(new_texts, model.score(new_texts)) == model.score(new_texts)
    ).all()


@pytest.mark.parametrize("rows", [[], [(1, "text", "en")]])
def test_keeps_all_rows_without_labels(spark, rows):
    filtered_df = toxicity.drop_toxic(
        documents(spark, rows, COLUMNS), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert sorted_rows(filtered_df.collect()) == rows


def test_training_on_texts_without_words_yields_valid_scores():
    model = ConvNet(
        pa.chunked_array([["", "!!", None]]),
        np.array([True, False, False]),
        base_rate=0.2,
        steps=5,
    )
    scores = model.score(pa.array(["", "some words"]))
    assert ((scores > 0) & (scores < 1)).all()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = ConvNet(
        pa.chunked_array([], pa.string()), np.array([], bool), base_rate=0.5
    )
    model._weights = {
        name: rng.normal(0, 0.2, weights.shape)
        for name, weights in model._weights.items()
    }
    model._longest_example = 6
    words = Ragged(np.arange(12), np.array([0, 7, 7, 12]))
    vectors = rng.normal(size=(12, 12))
    labels = np.array([1, 0, 0])

    def compute_loss():
        scores = model._forward(vectors, words)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    gradients = model._gradients(vectors, words, labels)[0]
    for name, weights in model._weights.items():
        baseline_loss = compute_loss()
        weights.flat[-1] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradients[name].flat[-1], abs=1e-4
        )
