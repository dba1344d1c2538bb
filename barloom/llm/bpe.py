"""Byte-level byte-pair encoding and decoding with a given table of ranks.

A pre-token that is itself in the vocabulary is looked up with a minimal perfect hash. Any other is
merged from its bytes using a linked list and a heap of candidate merges, which takes ``n log n``
steps even for a multi-megabyte pre-token. Neither encoding nor decoding requires a shuffle.
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from barloom.llm.arrays import (
    byte_strings,
    from_lists,
    from_strings,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from barloom.llm.documents import BYTES_PER_CALL, derive_columns
from barloom.llm.perfect_hash import PerfectHash
from barloom.llm.pieces import SPLIT_PATTERN, PieceEncoder


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary with a Base64 token and its rank on each line. Executors do not need access to the file."""
    fields = Path(path).read_bytes().split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace ``text`` with its token ``ids``. A null text yields no ids, and special tokens are not recognized."""
    to_ids = _make_encoder(docs.sparkSession, ranks)
    return derive_columns(
        docs, "text", lambda texts: [to_ids(texts)], "ids array<int>", keep=False
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. A null list yields no bytes; an unknown id raises an error."""
    to_bytes = _make_decoder(ranks)
    return derive_columns(
        encoded,
        "ids",
        lambda ids: [to_bytes(ids)],
        "decoded binary",
        per_call=BYTES_PER_CALL // 4,
    )


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python process per task instead of two."""
    to_ids = _make_encoder(docs.sparkSession, ranks)
    to_bytes = _make_decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = to_ids(texts)
        return [ids, to_bytes(ids)]

    return derive_columns(
        docs, "text", encode_and_decode, "ids array<int>, decoded binary", keep=False
    )


def _make_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    vocabulary = spark.sparkContext.broadcast(dict(ranks))
    lookup = TwoTierLookup(ranks)
    encoder = PieceEncoder(lambda pieces: lookup.encode(pieces, vocabulary.value))
    return lambda texts: to_lists(*encoder(texts))


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        if (
            not ((ids >= 0) & (ids < len(tokens))).all()
            or (decoded := tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = from_strings(decoded)
        return to_binary(data, token_offsets[offsets])

    return decode_batch


class TwoTierLookup:
    """Looks up whole pre-tokens with a perfect hash and falls back to BPE merging on a miss."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._whole_tokens = PerfectHash(pa.array(ranks.keys(), pa.binary()))
        self._ids = to_binary(
            np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
        )

    def encode(self, texts: list[str], ranks: Mapping[bytes, int]) -> list[bytes]:
        """Return each text's token ids as packed 32-bit integers."""
        matches = list(map(self._pattern.findall, texts))
        pre_tokens = pa.array(
            chain.from_iterable(matches), pa.binary()
        ).dictionary_encode()
        indices = self._whole_tokens.find(pre_tokens.dictionary)
        missed = indices < 0
        merged = [
            merge(pre_token, ranks).tobytes()
            for pre_token in byte_strings(pre_tokens.dictionary.filter(missed))
        ]
        indices[missed] = len(self._ids) + np.arange(len(merged))
        encodings = pa.concat_arrays([self._ids, pa.array(merged, pa.binary())])
        data, offsets = from_strings(
            encodings.take(indices[pre_tokens.indices.to_numpy()])
        )
        return byte_strings(
            to_binary(
                data,
                offsets[lengths_to_offsets(np.fromiter(map(len, matches), np.int64))],
            )
        )


def merge(word: bytes, ranks: Mapping[bytes, int]) -> array:
    """Encode ``word`` by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies.

    A part is identified by its start offset, and ``next_pos`` holds its end offset, or 0 once it is merged
    into the previous part. A heap entry is stale if its two parts no longer span the same bytes.
    """
    size, get_rank = len(word), ranks.get
    prev_pos = list(range(-1, size))
    next_pos = [*range(1, size + 1), 0]
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_pos[start]
        if not middle or next_pos[middle] != stop:
            continue
        next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_pos[start] : stop])) is not None:
            heappush(heap, (rank, prev_pos[start], stop))
        if stop < size and (rank := get_rank(word[start : next_pos[stop]])) is not None:
            heappush(heap, (rank, start, next_pos[stop]))
    return array(
        "i", [ranks[word[start:stop]] for start, stop in enumerate(next_pos) if stop]
    )
