"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries, substrings
from barloom.llm.spill import ExternalPriorityQueue, SpillContext
from barloom.llm.suffixes import iter_suffixes_descending
from tests.llm.corpus import (
    documents,
    id_key,
    random_text,
    read_rows,
    sorted_rows,
    with_typos,
)


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_key(row[0])):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = True
            seen.add(data[start : start + window])
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return [results[row] for row in rows]


def run_substring_removal(spark, rows, window, **options):
    result = substrings.remove_duplicate_substrings(
        documents(spark, rows, clashing=True), window, **options
    ).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in result
    )


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(0)
    passage = random_text(1, 60)
    texts = [
        f"{random_text(10 + n, n)} {passage[n:]} {random_text(50 + n, 5)}"
        for n in range(30)
    ]
    texts += [with_typos(random_text(2, 300), seed, 8) for seed in range(5)] + [
        random_text(3, 50)
    ] * 3
    texts += [
        "a" * 1000,
        "a" * 100,
        "xy" * 51,
        "🙂é" * 200,
        random_text(4, 12) * 3,
        random_text(5, 20_000) * 2,
    ]
    texts += ["".join(rng.choices("01", k=300)) for _ in range(5)]
    window_text = "".join(rng.choices("QRSTUVW", k=100))
    texts += [
        window_text,
        f"<{window_text}>",
        f"<{window_text[:99]}>",
        window_text[:50],
        window_text[50:],
        None,
        "",
        "short",
        "short",
    ]
    rng.shuffle(texts)
    return [
        (900, random_text(6, 40)),
        (900, random_text(6, 40)),
        *enumerate(texts),
        (900, random_text(6, 40)),
        (None, passage),
    ]


def test_suffix_order_and_lcp_match_brute_force(tmp_path):
    repeated_part = st.tuples(st.text("\0ab\xff", max_size=9), st.integers(1, 9))

    @settings(max_examples=120, deadline=None, derandomize=True, database=None)
    @given(st.lists(repeated_part, min_size=1, max_size=8), st.integers(1, 40))
    def check_suffix_sort(parts, max_lcp):
        text = (
            "".join(part * repeats for part, repeats in parts).encode("latin-1") + b"a"
        )
        blocks = iter_suffixes_descending(
            np.frombuffer(text, np.uint8),
            max_lcp,
            SpillContext(str(tmp_path), 400, block=16),
        )
        suffix_array, lcp_array = map(np.concatenate, zip(*blocks))
        assert list(suffix_array) == sorted(
            range(len(text)), key=lambda start: text[start:], reverse=True
        )
        prefixes = [text[start : start + max_lcp] for start in suffix_array]
        assert list(lcp_array) == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]

    check_suffix_sort()


def test_external_sort_uses_less_memory_than_suffix_array(tmp_path):
    text = np.frombuffer((random_text(0, 30_000) * 2).encode(), np.uint8)
    tracemalloc.start()
    count = sum(
        len(starts)
        for starts, _ in iter_suffixes_descending(
            text, 100, SpillContext(str(tmp_path), 1 << 16, block=1024)
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 4 * len(text)


def test_priority_queue_pops_in_order_when_spilling(tmp_path):
    rng = np.random.default_rng(0)
    queue = ExternalPriorityQueue(SpillContext(str(tmp_path), 2000, block=32))
    popped = [0]
    for _ in range(100):
        queue.push(popped[-1] + rng.integers(0, 300, 40))
        popped += list(rows := queue.peek(10)[:, 0])
        queue.drop(len(rows))
    popped += [key for rows in queue.drain() for key in rows[:, 0]]
    assert (
        len(popped) == 4001
        and popped == sorted(popped)
        and not list(tmp_path.iterdir())
    )


def test_suffix_dedup_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            read_rows(corpus_dir, "documents", "doc_id", "text"), 100
        )
    ]
    assert sorted_rows(
        queries.suffix_dedup(spark, corpus_dir).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("window", [100, 11])
def test_handles_overlapping_periodic_and_edge_case_texts(spark, repetitive, window):
    assert run_substring_removal(spark, repetitive, window) == sorted_rows(
        brute_force(repetitive, window)
    )


def test_anchor_skew_and_shard_spills_do_not_affect_results(
    spark, repetitive, tmp_path, monkeypatch, many_tasks
):
    monkeypatch.setattr(substrings, "HOT_EXCERPTS", 4)
    monkeypatch.setattr(substrings, "BYTES_PER_SHARD", 200_000)
    monkeypatch.setattr(substrings, "EXCERPTS_PER_BUCKET", 1000)
    spill_context = SpillContext(str(tmp_path), 20_000, block=256)
    assert run_substring_removal(
        spark, repetitive, 100, space=spill_context
    ) == sorted_rows(brute_force(repetitive, 100))


def test_keeps_shared_substring_once_across_texts_with_same_id(spark):
    shared = random_text(1, 50)
    assert sorted(
        len(row[2])
        for row in run_substring_removal(
            spark, [(1, f"a{shared}"), (1, f"b{shared}")], 100
        )
    ) == [0, 1]


def test_empty_input(spark):
    assert run_substring_removal(spark, [], 100) == []
