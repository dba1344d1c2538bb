"""Build sets of hashed word shingles from documents, and use corpus-wide counts to find sets that cannot match."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from barloom.llm import arrays
from barloom.llm.documents import BYTES_PER_CALL, group_by_bucket, task_count

SHINGLES_PER_BUCKET = 1 << 20

# Shuffle record for counting a shingle: the low 32 bits of its hash, and its document's index in the batch.
_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), ("owner", "<u2")])
_MULTIPLE_OWNERS = 0xFFFF
_SET_METADATA_DTYPE = np.dtype([("digest", "V16"), ("slack", "<i8")])


def build_shingle_sets(texts: pa.Array, width: int) -> arrays.Ragged:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text without words yields none.
    """
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    # Zero-pad each text so that shingles never cross a document boundary.
    starts = offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[arrays.concat_ranges(starts, n_words)] = arrays.hash_strings(
        words.dictionary
    )[words.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[position : position - width]

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = hashes[arrays.concat_ranges(starts, counts)].view(np.int64)
    set_offsets = arrays.lengths_to_offsets(counts)
    for start, stop in pairwise(set_offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[arrays.run_offsets(shingles)] = is_first[set_offsets] = True
    return arrays.Ragged(shingles, set_offsets).where(is_first[:-1])


def compute_set_digests(sets: arrays.Ragged) -> list[bytes]:
    """Return a 128-bit digest of each set. Equal sets have equal digests."""
    return [
        xxhash.xxh3_128_digest(sets.values[start:stop])
        for start, stop in pairwise(sets.offsets.tolist())
    ]


def slack(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many of a set's shingles another set can lack while still meeting the Jaccard ``threshold``."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def find_unmatchable_sets(
    docs: DataFrame, n_shingles: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``digest`` of sets that cannot match because more than ``slack`` of their shingles occur nowhere else.

    This prunes most documents before the join. Each batch of texts shuffles its distinct shingles,
    as six-byte records, to buckets for counting. The owners of the shingles that occur only once are
    then regrouped by batch. A key collision, or different batch boundaries in a retried task, can
    only omit a set from the result.
    """
    n_buckets = task_count(docs, n_shingles, SHINGLES_PER_BUCKET)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(
            batches, "text", BYTES_PER_CALL, max_rows=_MULTIPLE_OWNERS
        ):
            sets = build_shingle_sets(batch["text"], width)
            if len(sets.values):
                yield _bucket_shingle_occurrences(sets, threshold, n_buckets)

    occurrences = docs.select("text").mapInArrow(
        emit_occurrences, "bucket long, parcel binary, batch long, roster binary"
    )
    unique_shingle_owners = group_by_bucket(occurrences).applyInArrow(
        _find_unique_shingle_owners, "batch long, roster binary, parcel binary"
    )
    return unique_shingle_owners.groupBy("batch").applyInArrow(
        _find_sets_exceeding_slack, "digest binary"
    )


def _bucket_shingle_occurrences(
    sets: arrays.Ragged, threshold: Fraction, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's shingle occurrences by bucket. The first row's ``roster`` holds each set's digest and slack."""
    order = np.argsort(sets.values)
    run_offsets = arrays.run_offsets(sets.values[order])
    first_indices = order[run_offsets[:-1]]
    distinct = sets.values[first_indices]
    records = np.empty(len(distinct), _OCCURRENCE_DTYPE)
    records["key"], records["owner"] = distinct, np.where(
        np.diff(run_offsets) == 1, sets.owners[first_indices], _MULTIPLE_OWNERS
    )
    packed = arrays.pack_records(records, (distinct >> 32) % n_buckets)
    set_metadata = np.array(
        list(zip(compute_set_digests(sets), slack(sets.lengths, threshold))),
        _SET_METADATA_DTYPE,
    ).tobytes()
    n_rows = len(packed["bucket"])
    batch_ids = np.full(n_rows, xxhash.xxh3_64_intdigest(set_metadata), np.uint64).view(
        np.int64
    )
    return pa.record_batch(
        {**packed, "batch": batch_ids, "roster": [set_metadata] + [None] * (n_rows - 1)}
    )


def _find_unique_shingle_owners(bucket: pa.Table) -> pa.Table:
    records, offsets = arrays.unpack_records(bucket["parcel"], _OCCURRENCE_DTYPE)
    is_unique = arrays.is_unique(records["key"]) & (
        records["owner"] != _MULTIPLE_OWNERS
    )
    owners = arrays.Ragged(records["owner"], offsets).where(is_unique)
    return bucket.select(["batch", "roster"]).append_column(
        "parcel", arrays.to_binary(*owners)
    )


def _find_sets_exceeding_slack(answers: pa.Table) -> pa.Table:
    unmatchable_digests = []
    if len(packed_metadata := answers["roster"].drop_null()) == 1:
        set_metadata = arrays.unpack_records(
            packed_metadata, _SET_METADATA_DTYPE
        ).values
        unique_counts = np.bincount(
            arrays.unpack_records(answers["parcel"], "<u2").values,
            minlength=len(set_metadata),
        )
        unmatchable_digests = set_metadata["digest"][
            unique_counts > set_metadata["slack"]
        ].tolist()
    return pa.table({"digest": pa.array(unmatchable_digests, pa.binary())})
