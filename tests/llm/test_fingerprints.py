"""Tests for edit-distance fingerprints and for clustering by LSH banding and candidate verification."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barloom.llm import edit_blocks, edit_distance, fingerprints
from barloom.llm.arrays import coalesce_batches
from barloom.llm.edit_bands import EditBander
from barloom.llm.edit_distance import (
    TextPair,
    are_within_distance,
    are_within_distance_by_index,
    bounded_distance,
)
from barloom.llm.walks import EditSketcher
from barloom.operators.tiles import spanning_roots
from barloom.sources import folders, scratch
from tests.llm.corpus import documents, random_text, sorted_rows, with_edits


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [random_text(n, 10 * n) for n in range(60)] + [None, "🙂"]
    sketcher = EditSketcher(walks=2, slots=32, seed=0)
    batch_sketches = sketcher(pa.array(texts))
    assert all(
        (batch_sketches[n] == sketcher(pa.array([texts[n]], pa.string()))[0]).all()
        for n in (0, 1, 30, 59, 60, 61)
    )
    assert not batch_sketches[0].any() and not batch_sketches[60].any()


def test_similarity_tracks_edit_distance_at_any_offset_in_long_text(spark):
    text = random_text(1, 30_000)
    other_text = random_text(2, 30_000)
    midpoint = len(text) // 2
    deletion_variants = [
        text[:offset] + text[offset + 3 :]
        for offset in range(0, len(text), len(text) // 50)
    ]
    variants = [
        text,
        text[:midpoint] + other_text[midpoint:],
        other_text,
        None,
        *deletion_variants,
    ]
    rows = [(n, text, variant) for n, variant in enumerate(variants)]
    pairs = documents(spark, rows, ("doc_id", "text", "edit"), clashing=True)
    fingerprinted = fingerprints.with_fingerprint(
        fingerprints.with_fingerprint(pairs), "edit", "score"
    )
    rows = fingerprinted.select(
        "doc_id", fingerprints.fingerprint_similarity(col("fingerprint"), col("score"))
    ).collect()
    identical, half_replaced, unrelated, empty, *slightly_edited = (
        row[1] for row in sorted(rows)
    )
    assert identical == 1 and 0.35 < half_replaced < 0.7 and max(unrelated, empty) < 0.2
    # After such a deletion, about 1% of the random walks never resynchronize.
    assert (
        np.mean(np.array(slightly_edited) > 0.9) > 0.9
        and np.median(slightly_edited) > 0.99
    )


def test_similarity_is_based_on_hamming_distance(spark):
    pairs = [("00000000ffffffff", "00000000fffffff0"), ("000", "003"), ("0f", "f0")]
    similarity = fingerprints.fingerprint_similarity(col("a"), col("b"))
    assert np.allclose(
        documents(spark, pairs, ("a", "b")).select(similarity).collect(),
        [[0.875], [2 / 3], [0]],
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab🙂", max_size=24), st.text("ab🙂", max_size=24), st.integers(0, 30))
def test_bounded_distance_matches_full_dp_table(left, right, max_distance):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[index] + (left_char != right_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert bounded_distance(left, right, row[-1]) == row[-1]
    assert bounded_distance(left, right, max_distance) == (
        row[-1] if row[-1] <= max_distance else None
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab🙂", max_size=60), st.text("ab🙂", max_size=60)),
        max_size=8,
    )
)
def test_batch_verification_matches_bounded_distance(text_pairs):
    cases = [
        (pair, bounded_distance(*pair, 60), margin)
        for pair in text_pairs
        for margin in (-2, -1, 0, 1)
    ]
    within_distance = are_within_distance(
        [TextPair(*pair, distance + margin) for pair, distance, margin in cases]
    )
    assert within_distance.tolist() == [margin >= 0 for _, _, margin in cases]


def test_verification_is_exact_at_threshold_and_handles_very_long_texts(spark):
    text = random_text(1, 400)[:2000]
    long_text = random_text(2, 200_000)
    rows = [
        (n_edits, text, "#" * n_edits + text[n_edits:])
        for n_edits in (0, 8, 9, 64, 65, 200, 201)
    ]
    rows += [
        (300, long_text, f"#{long_text[:-1]}"),
        (301, "", ""),
        (302, "", "a"),
        (303, None, "a"),
    ]
    pairs = documents(spark, rows, ("doc_id", "text", "edit"))
    within_distance = dict(
        pairs.select(
            "doc_id", fingerprints.within_edit_distance(col("text"), col("edit"))
        ).collect()
    )
    assert within_distance == dict.fromkeys((0, 8, 9, 64, 65, 200, 300, 301), True) | {
        201: False,
        302: False,
        303: None,
    }


def test_clusters_verified_near_duplicates(spark):
    base = random_text(1, 150)
    partial_match = random_text(1, 100) + " " + random_text(2, 50)
    rows = [(n, base[: 20 * n] + "#" + base[20 * n :]) for n in range(20)]
    rows += [
        (20, partial_match),
        (21, f"{partial_match}!"),
        (22, random_text(3, 150)),
        (23, None),
        (24, ""),
        (24, ""),
        (None, random_text(3, 150)),
    ]
    expected = [(n, 0) for n in range(20)] + [
        (20, 20),
        (21, 20),
        (22, 22),
        (23, 23),
        (24, 23),
        (24, 23),
        (None, 22),
    ]
    assert sorted_rows(
        fingerprints.cluster_by_edit_distance(
            documents(spark, rows, clashing=True)
        ).collect()
    ) == sorted_rows(expected)


def test_clusters_match_brute_force_on_long_texts_with_random_edits(spark):
    cases = [
        (n_words, edit_rate)
        for n_words in (40, 400, 1500, 4000)
        for edit_rate in (0.01, 0.03, 0.05, 0.08, 0.1, 0.13)
    ]
    texts = [random_text(seed, n_words) for seed, (n_words, _) in enumerate(cases)]
    texts += [
        with_edits(texts[seed], seed, edit_rate)
        for seed, (_, edit_rate) in enumerate(cases)
    ]
    expected = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(texts), 2):
        if bounded_distance(left, right, max(len(left), len(right)) // 10) is not None:
            expected[b] = expected[a]
    assert len(texts) - len(set(expected)) == 20
    assert sorted(
        fingerprints.cluster_by_edit_distance(
            documents(spark, enumerate(texts))
        ).collect()
    ) == list(enumerate(expected))


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.97])
@pytest.mark.parametrize("length", [100, 1024, 20_000])
def test_pairs_at_threshold_share_a_band_regardless_of_length(similarity, length):
    bander = EditBander(similarity)
    texts = [random_text(seed, length // 4)[:length] for seed in range(100)]
    edited = [with_edits(text, seed, 1 - similarity) for seed, text in enumerate(texts)]
    shifted = [text[int(length * (1 - similarity)) :] for text in texts]
    for variants in edited, shifted:
        assert (
            sum(
                np.isin(bander(text), bander(variant)).any()
                for text, variant in zip(texts, variants)
            )
            >= 97
        )


def test_obvious_near_duplicates_and_unrelated_texts_skip_dp_search(monkeypatch):
    for function_name in "_sweep", "bounded_distance":
        monkeypatch.setattr(
            edit_distance,
            function_name,
            lambda *_: pytest.fail("an edit table was searched"),
        )
    text = random_text(1, 900)[:3000]
    candidates = [
        with_edits(text, 1, 0.03),
        text[:900] + text[1100:],
        random_text(2, 900)[:3000],
    ]
    assert are_within_distance(
        [TextPair(text, candidate, 300) for candidate in candidates]
    ).tolist() == [True, True, False]


def test_band_keys_are_independent_of_other_texts_in_batch():
    texts = [random_text(n, 25 * n) for n in range(60)] + [
        "",
        "ab",
        "abcd",
        "a" * 900,
        "🙂" * 250,
    ]
    bander = EditBander(0.9)
    assert all(
        np.array_equal(keys, bander(text))
        for text, keys in zip(texts, bander.keys_of(texts), strict=True)
    )


def test_bands_with_identical_members_are_deduplicated(spark):
    rows = [
        ((1,), random_text(1, 300)),
        ((2,), random_text(1, 300) + "!"),
        ((3,), random_text(2, 300)),
    ]
    nodes = spark.createDataFrame(rows, "node struct<variant: long>, text string")
    entries = fingerprints._find_shared_bands(nodes, EditBander(0.9), tasks=4).collect()
    assert (
        sorted(row.variant for row in entries) == [1, 2]
        and entries[0].band == entries[1].band
    )


def test_transitively_connected_texts_are_not_reverified(spark, monkeypatch):
    pair_counts = []
    original_verify = fingerprints._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(fingerprints, "_verified", verify_spy)
    rows = [(n, with_edits(random_text(1, 300), n, 0.02)) for n in range(40)]
    assert sorted(
        fingerprints.cluster_by_edit_distance(documents(spark, rows)).collect()
    ) == [(n, 0) for n in range(40)]
    assert pair_counts == [39]


def test_large_bucket_does_not_materialize_all_pairs(spark, monkeypatch):
    row_counts, original_write = [], scratch.written

    def write_spy(df, *args):
        materialized = original_write(df, *args)
        if "band" not in materialized.columns:
            role_counts = materialized.groupBy(
                *{"visiting"} & set(materialized.columns)
            ).count()
            row_counts.extend(row["count"] for row in role_counts.collect())
        return materialized

    monkeypatch.setattr(scratch, "written", write_spy)
    rows = [
        (n, f"{random_text(0, 80)} {random_text(n, 40)[:100]}") for n in range(1, 301)
    ]
    assert sorted(
        fingerprints.cluster_by_edit_distance(documents(spark, rows)).collect()
    ) == [(n, n) for n, _ in rows]
    assert max(row_counts) <= 2 * len(rows)


def test_small_blocks_preserve_connectivity_around_near_duplicate_cluster(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(edit_blocks, "TEXTS_PER_BLOCK", 4)
    base = random_text(1, 60)
    texts = [f"{base} {random_text(n, 20)[:70]}" for n in range(10, 30)]
    texts += [with_edits(base, n, 0.01 + n % 12 / 100) for n in range(36)]
    texts += [with_edits(text, n, 0.095) for n, text in enumerate(texts)]
    bands = [set(keys) for keys in EditBander(0.9).keys_of(texts)]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if bands[a] & bands[b]
        and bounded_distance(left, right, max(len(left), len(right)) // 10) is not None
    ]
    expected = spanning_roots(*np.transpose(edges), len(texts)).tolist()
    assert 20 < len(set(expected)) < 40
    assert sorted(
        fingerprints.cluster_by_edit_distance(
            documents(spark, enumerate(texts))
        ).collect()
    ) == list(enumerate(expected))


@pytest.mark.parametrize("n_words", [0, 3, 23, 90])
def test_verification_by_index_is_exact_at_threshold(monkeypatch, n_words):
    monkeypatch.setattr(edit_distance, "_FEWEST_SIEVED", 1)
    base = random_text(1, n_words)
    texts = [with_edits(base, n, n / 40) for n in range(8)] + [
        base[30:],
        base[:-30],
        "x" * 70 + base,
    ]
    # These two code points have the same low byte.
    texts.append(base.replace("a", "š"))
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    distances = np.array(
        [bounded_distance(texts[a], texts[b], 1000) for a, b in zip(left, right)]
    )
    assert are_within_distance_by_index(texts, left, right, distances).all()
    assert not are_within_distance_by_index(texts, left, right, distances - 1).any()


def test_near_misses_are_rejected_without_per_pair_verification(monkeypatch):
    monkeypatch.setattr(
        edit_distance,
        "_most_edits",
        lambda *_: pytest.fail("a pair was verified on its own"),
    )
    texts = [f"{random_text(0, 80)} {random_text(n, 40)[:100]}" for n in range(1, 31)]
    left, right = np.triu_indices(len(texts), 1)
    assert not are_within_distance_by_index(
        texts, left, right, np.full(len(left), len(texts[0]) // 10)
    ).any()


def test_clustering_cleans_up_intermediate_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "kept").mkdir()
    scratch_dir = scratch.shared_folder(spark)
    before = set(folders.list_children(spark, scratch_dir))
    clusters = fingerprints.cluster_distinct_texts(
        documents(spark, [(1, random_text(1, 50)), (2, random_text(1, 50) + "!")])
    )
    after = set(folders.list_children(spark, scratch_dir))
    assert before < after and len(after - before) == 1
    assert [row.class_id for row in clusters.collect()] == [1, 1]


def test_small_batches_are_coalesced_in_order_up_to_size_limit():
    batches = [
        pa.record_batch({"text": [text]}) for text in ("aa", "bb", "c", "dddddd", "e")
    ]
    coalesced = [
        batch["text"].to_pylist() for batch in coalesce_batches(batches, "text", 4)
    ]
    assert coalesced == [["aa", "bb"], ["c"], ["dddddd"], ["e"]]


def test_empty_input_returns_no_clusters(spark):
    assert fingerprints.cluster_by_edit_distance(documents(spark, [])).isEmpty()
