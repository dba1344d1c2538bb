"""Test byte-level BPE against tiktoken, and token files against the tokenizers library."""

import hashlib
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from barloom.llm import arrays, bpe, pieces, queries, token_files
from barloom.llm.huffman import HuffmanCode, code_lengths
from barloom.llm.perfect_hash import PerfectHash
from barloom.llm.tables import get_vocabulary_path
from tests.llm.corpus import documents, random_text, read_rows, sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "it's  <|endoftext|>\n\n   x.,'ll　 \t9 🙂 ",
    "ab" * 20_000,
    random_text(1, 30_000),
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def by_tiktoken(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_with_reference_tokenizer(vocabulary_name, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_perfect_hash_is_minimal_and_detects_unknown_keys(ranks):
    keys = pa.array(ranks, pa.binary())
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(table.find(keys)) == list(range(len(keys)))
    assert set(table.find(pa.array([b"", b"no such token", b"\xff\xff\xff"]))) == {-1}


def test_arbitrary_text_encoding_matches_tiktoken(ranks, by_tiktoken, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 5000)
    lookup = bpe.TwoTierLookup(ranks)
    encoder = pieces.PieceEncoder(
        lambda uncached_pieces: lookup.encode(uncached_pieces, ranks)
    )

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.text("aeslt'.,  \n\n\t\r\x1c\x85  　éàè中9٣²!🙂", max_size=30),
            max_size=4,
        )
    )
    def check_matches_tiktoken(texts):
        ids, offsets = encoder(pa.array(texts, pa.string()))
        assert arrays.to_lists(ids, offsets).to_pylist() == [
            by_tiktoken(text) for text in texts
        ]

    check_matches_tiktoken()


def test_corpus_encoding_matches_tiktoken(spark, corpus_dir, by_tiktoken):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, by_tiktoken(text), text) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert sorted_rows(
        queries.byte_bpe_round_trip(spark, corpus_dir).collect()
    ) == sorted_rows(expected)


def test_edge_case_texts_round_trip(spark, ranks, by_tiktoken):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = documents(spark, rows, clashing=True)
    result = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted_rows(bpe.round_trip(docs, ranks).collect()) == sorted_rows(result)
    expected = [
        (doc_id, by_tiktoken(text or ""), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert sorted_rows(
        (row.doc_id, row.ids, bytes(row.decoded), row.doc) for row in result
    ) == sorted_rows(expected)
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).isEmpty()


def test_decode_raises_on_unknown_token_id(spark, ranks):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(spark.sql("SELECT array(1, 60000) AS ids"), ranks).collect()


@pytest.mark.parametrize("max_bits", [3, 4, 6])
def test_length_limited_huffman_code_is_optimal(max_bits):
    counts = np.array([40, 1, 1, 9, 2, 4])
    lengths = code_lengths(counts, max_bits)
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codewords_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([9, 4, 7, 5]), np.array([1, 3, 2, 3]), block_ids=2)
    (data, _), (checkpoints, _) = code.encode(
        np.array([4, 9, 7, 5, 9]), np.array([0, 5])
    )
    assert list(data[:2]) == [0b110_0_10_11, 0b1_0_000000] and list(checkpoints) == [
        0,
        4,
        9,
    ]
    assert list(
        code.decode(data, np.array([0, 2]), checkpoints[1:2], np.array([2]))
    ) == [7, 5]


def test_token_files_round_trip_in_doc_id_order(spark, corpus_dir):
    doc_ids, texts = zip(*sorted(read_rows(corpus_dir, "documents", "doc_id", "text")))
    tokens = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer("byte_bpe_50k.json", texts)
    ]
    sizes = list(map(len, tokens))
    expected = zip(
        doc_ids, itertools.accumulate(sizes, initial=0), sizes, map(zlib.crc32, tokens)
    )
    assert sorted_rows(
        queries.huffman_token_files(spark, corpus_dir).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_writes_edge_case_rows_in_order_across_shards(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "IDS_PER_SHARD", 30_000)
    rows = [
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**60, "far"),
        (None, "last"),
    ]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(
        documents(spark, rows[::-1], clashing=True),
        path,
        get_vocabulary_path(name),
        70_000,
        13,
        7,
    )
    result = token_files.read_tokens(spark, path).orderBy("start").collect()
    expected = [
        [*ids, 70_000]
        for ids in encode_with_reference_tokenizer(name, [text for _, text in rows])
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in result] == expected
    assert [row.start for row in result] == list(
        itertools.accumulate(map(len, expected[:-1]), initial=0)
    )
    files = sorted(
        (tmp_path / "tokens" / "shards").glob("*/*.parquet"),
        key=lambda file: int(file.parent.name[6:]),
    )
    assert len(files) > 2
    written_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_doc_ids == [doc_id for doc_id, _ in rows]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_token_files_handle_empty_input_and_null_text(spark, tmp_path, rows):
    token_files.write_tokens(
        documents(spark, rows),
        str(tmp_path / "t"),
        get_vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    result = token_files.read_tokens(spark, str(tmp_path / "t"))
    assert sorted_rows(result.collect()) == [(1, 0, 1, b"\2\0\0\0")] * len(rows)
