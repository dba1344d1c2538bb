"""Deduplicate long repeated byte substrings using suffix arrays.

A single suffix array over the corpus cannot be distributed, so the corpus is partitioned into shards
that each hold all occurrences of their windows (see ``anchors``):

1. Count each excerpt's anchor. An excerpt whose anchor occurs once in the corpus has no duplicate and is skipped.
2. Extract the remaining excerpts and shuffle them to their anchor's shard, which stores identical ones once.
3. Sort each shard's suffixes (see ``suffixes``). Among adjacent suffixes that share a full window, all
   but the earliest are duplicates.

Frequently repeated text does not skew the shards. Exact duplicate documents, and duplicate excerpts within
a batch, are marked in place and only the first occurrence's content is shuffled. For a hot anchor that
appears in many different contexts, each window is partitioned individually.

An excerpt's target partition therefore depends on its batch. Each task sorts its rows first, so a task
retried after an executor loss builds the same batches and partitions its output identically.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    first,
    lag,
    last,
    lit,
    md5,
    octet_length,
    sort_array,
    struct,
    unhex,
    when,
)

from barloom.llm import anchors, arrays
from barloom.llm.anchors import EXCERPT, EXCERPT_SCHEMA
from barloom.llm.documents import (
    BYTES_PER_CALL,
    left_join_as_struct,
    derive_columns,
    document_keys,
    task_count,
)
from barloom.llm.spill import ExternalPriorityQueue, SpillableArray, SpillContext
from barloom.llm.suffixes import MAX_LCP, iter_suffixes_descending
from barloom.operators import joins
from barloom.sources import folders
from barloom.sources.scratch import staged, create_work_folder

EXCERPTS_PER_BUCKET = 1 << 18
BYTES_PER_SHARD = 16 << 20
# Spark schedules more tasks than this poorly, so past this limit shards grow larger and are sorted on disk.
MAX_SHARDS = 200_000
# An anchor with more excerpts than this would skew its shard.
HOT_EXCERPTS = 50_000

_SPAN_SCHEMA = "doc long, variant long, start long, stop long"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, space: SpillContext | None = None
) -> DataFrame:
    """Add ``n_bytes``, the maximal removed ``spans`` (``start``, ``stop``) and the ``kept`` bytes of each ``text``.

    A byte is removed if it falls in a UTF-8 substring of ``window`` bytes that also occurs earlier, either under
    a smaller id or earlier in the same text. Substrings are matched against the original input and never cross
    documents. A removal may split a character, so ``kept`` is binary. Different texts sharing an id are ordered by hash.

    ``space`` sets where a shard's queues spill. It defaults to the shared checkpoint folder if that folder
    is mounted; otherwise shards are sorted in memory.
    """
    if not 1 < window <= MAX_LCP:
        raise ValueError(f"window must be between 2 and {MAX_LCP}")
    spark = docs.sparkSession
    space = space or SpillContext(
        folders.get_mounted_path(spark, create_work_folder(spark, "spill"))
    )
    texts = docs.select("doc_id", "text")
    doc_spans, n_bytes = _find_duplicate_document_spans(texts, window)
    flagged, doc_match = left_join_as_struct(
        texts, doc_spans, document_keys(), narrow=True
    )
    candidates = staged(
        _find_candidate_excerpts(
            flagged.where(doc_match.isNull()).drop(doc_match), n_bytes, window
        )
    )

    n_shards = min(
        task_count(docs, candidates.agg(F.sum("length")).first()[0], BYTES_PER_SHARD),
        MAX_SHARDS,
    )
    sharded = _deduplicate_excerpts(
        _extract_candidate_content(texts, candidates, window).repartition(
            n_shards, "anchor"
        )
    )
    ordered = sharded.sortWithinPartitions("doc", "variant", "start")
    substring_spans = ordered.mapInArrow(
        partial(_find_duplicate_spans_in_shard, window=window, space=space),
        _SPAN_SCHEMA,
    )

    joined, span_match = left_join_as_struct(
        docs, _merge_spans(substring_spans.unionByName(doc_spans)), document_keys()
    )
    spans = coalesce(
        span_match["spans"], array().cast("array<struct<start: long, stop: long>>")
    )
    joined = joined.withColumn("spans", spans).drop(span_match)
    return derive_columns(
        joined, "text", _remove_spans, "n_bytes long, kept binary", also=["spans"]
    )


def _find_duplicate_document_spans(
    texts: DataFrame, window: int
) -> tuple[DataFrame, int]:
    """Return a full-length span for each document that duplicates an earlier one, and the corpus size in bytes."""
    n_bytes = octet_length("text").cast("long")
    eligible = texts.where(n_bytes >= window).withColumns(
        {**document_keys(), "stop": n_bytes}
    )
    digests = staged(
        eligible.select("doc", "variant", "stop", unhex(md5("text")).alias("digest"))
    )
    join_keys = ["variant", "digest"]
    id_ranges = digests.groupBy(*join_keys).agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    duplicates = joins.lookup_join(
        digests, staged(id_ranges.where("first < last")), join_keys, salt_by="doc"
    ).where("doc > first")
    spans = duplicates.selectExpr("doc", "variant", "0L AS start", "stop").distinct()
    return staged(spans), digests.agg(F.sum("stop")).first()[0] or 0


def _find_candidate_excerpts(texts: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return the excerpts whose anchor occurs more than once."""
    n_buckets = task_count(
        texts, n_bytes // anchors.windows_per_excerpt(window), EXCERPTS_PER_BUCKET
    )

    def bucket_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BYTES_PER_CALL):
            excerpts = anchors.find_excerpts(batch, window)
            excerpts["repeats"] = excerpts["periodic"] | ~arrays.is_unique(
                excerpts["anchor"]
            )
            # Only an anchor's first excerpt per batch is bucketed by anchor. The rest are already flagged and can go anywhere.
            bucket_keys = (
                np.arange(len(excerpts)) // 64 + excerpts["variant"] % n_buckets
            )
            _, first_indices = np.unique(excerpts["anchor"], return_index=True)
            bucket_keys[first_indices] = excerpts["anchor"][first_indices]
            yield pa.record_batch(
                arrays.pack_records(excerpts, bucket_keys % n_buckets)
            )

    def filter_repeated_anchors(bucket: pa.Table) -> pa.Table:
        excerpts = arrays.unpack_records(bucket["parcel"], EXCERPT).values
        return pa.table(
            anchors.excerpts_to_columns(
                excerpts[excerpts["repeats"] | ~arrays.is_unique(excerpts["anchor"])]
            )
        )

    ordered = texts.withColumns(document_keys()).sortWithinPartitions("doc", "variant")
    bucketed = ordered.mapInArrow(bucket_excerpts, "bucket long, parcel binary")
    return bucketed.groupBy("bucket").applyInArrow(
        filter_repeated_anchors, EXCERPT_SCHEMA
    )


def _extract_candidate_content(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the candidates with their ``content``, which is null for duplicates within a batch."""
    hot_keys = joins.find_hot_keys(candidates, ["anchor"], HOT_EXCERPTS).orderBy(
        desc("n_rows"), "anchor"
    )
    hot_anchors = hot_keys.limit(joins.MAX_SALTED_KEYS).toArrow()["anchor"].to_numpy()

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BYTES_PER_CALL):
            data, offsets = arrays.from_strings(batch["text"])
            row_indices = pc.list_parent_indices(batch["excerpts"])
            excerpts = pa.RecordBatch.from_struct_array(
                pc.list_flatten(batch["excerpts"])
            )
            excerpts = excerpts.append_column(
                "at", pc.add(offsets[row_indices], excerpts["start"])
            )
            excerpts = _with_content(excerpts, data)
            is_hot = np.isin(excerpts["anchor"], hot_anchors) & excerpts[
                "content"
            ].is_valid().to_numpy(zero_copy_only=False)
            yield excerpts.filter(~is_hot).drop_columns("at")
            for chunk in arrays.split_batches(
                [excerpts.filter(is_hot)], "content", BYTES_PER_CALL // 8
            ):
                yield _explode_windows(chunk, data, window).drop_columns("at")

    by_doc = candidates.groupBy("doc", "variant").agg(
        collect_set(struct("*")).alias("excerpts")
    )
    joined, match = left_join_as_struct(texts, by_doc, document_keys())
    matched = joined.where(match.isNotNull()).select(
        "text", *(match[name].alias(name) for name in by_doc.columns)
    )
    return matched.sortWithinPartitions("doc", "variant").mapInArrow(
        extract_content, f"{EXCERPT_SCHEMA}, content binary"
    )


def _with_content(
    excerpts: pa.RecordBatch, data: np.ndarray, anchor_by_content: bool = False
) -> pa.RecordBatch:
    """Add each excerpt's ``content``, sliced from ``data`` at offset ``at``.

    Later duplicates get null content and an arbitrary anchor, since they can go to any shard.
    """
    locations = np.column_stack(
        [excerpts[name] for name in ("doc", "variant", "start")]
    )
    order = np.lexsort(locations.T[::-1])
    # A duplicate input row produces the same locations again and must not count as a duplicate of itself.
    excerpts = excerpts.take(
        order[np.diff(locations[order], axis=0, prepend=-1).any(axis=1)]
    )
    raw = data.tobytes()
    starts = excerpts["at"].to_numpy()
    stops = starts + excerpts["length"].to_numpy()
    content = pa.array(
        [raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )
    is_first = (
        np.diff(
            np.maximum.accumulate(content.dictionary_encode().indices.to_numpy()),
            prepend=-1,
        )
        > 0
    )
    anchor = (
        arrays.hash_strings(content).view(np.int64)
        if anchor_by_content
        else excerpts["anchor"]
    )
    anchor = np.where(
        is_first, anchor, excerpts["variant"].to_numpy() ^ excerpts["start"].to_numpy()
    )
    rekeyed = excerpts.set_column(0, "anchor", pa.array(anchor))
    return rekeyed.append_column("content", pc.if_else(is_first, content, None))


def _explode_windows(
    excerpts: pa.RecordBatch, data: np.ndarray, window: int
) -> pa.RecordBatch:
    """Explode ``excerpts`` into one excerpt per window, anchored by a hash of its full content."""
    counts = excerpts["length"].to_numpy() - window + 1
    columns = {
        name: np.repeat(np.asarray(excerpts[name]), counts)
        for name in excerpts.column_names[:-1]
    }
    columns["start"] += arrays.concat_ranges(0, counts)
    columns["at"] += arrays.concat_ranges(0, counts)
    columns["length"][:] = window
    return _with_content(pa.record_batch(columns), data, anchor_by_content=True)


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Null out ``content`` for duplicates across batches, and drop excerpts that have nothing left to match."""
    by_content = Window.partitionBy("anchor").orderBy(
        "content", "doc", "variant", "start"
    )
    full_frame = by_content.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = col("content")
    location = struct("doc", "variant", "start")
    flags = {
        "is_copy": content.isNull() | content.eqNullSafe(lag(content).over(by_content)),
        "is_repeated_row": location.eqNullSafe(lag(location).over(by_content)),
        "has_rival": first(content, ignorenulls=True).over(full_frame)
        != last(content).over(full_frame),
    }
    filtered = excerpts.withColumns(flags).where(
        "NOT is_repeated_row AND (is_copy OR has_rival OR periodic)"
    )
    return filtered.selectExpr(
        "doc", "variant", "start", "length", "if(is_copy, NULL, content) AS content"
    )


def _find_duplicate_spans_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, space: SpillContext
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans. Excerpts must arrive in corpus order and are concatenated into one text."""
    text = SpillableArray(space, np.uint8)
    bounds = SpillableArray(space, np.int64)
    locations = SpillableArray(space, np.int64)
    n_bytes = 0
    bounds.append(np.zeros(1))
    for batch in batches:
        batch_locations = np.column_stack(
            [batch[name] for name in ("doc", "variant", "start")]
        )
        is_duplicate = batch["content"].is_null().to_numpy(zero_copy_only=False)
        yield _build_span_batch(
            batch_locations[is_duplicate], 0, batch["length"].to_numpy()[is_duplicate]
        )
        data, offsets = arrays.from_strings(batch["content"].drop_null())
        text.append(data)
        bounds.append(n_bytes + offsets[1:])
        locations.append(batch_locations[~is_duplicate])
        n_bytes += len(data)

    bounds = bounds.finish()
    locations = locations.finish().reshape(-1, 3)
    for rows in _find_duplicate_windows(text.finish(), bounds, window, space).drain():
        runs = arrays.run_offsets(rows[:, 0] - np.arange(len(rows)))
        run_starts = rows[runs[:-1], 0]
        excerpt_idx = np.searchsorted(bounds, run_starts, "right") - 1
        yield _build_span_batch(
            locations[excerpt_idx],
            run_starts - bounds[excerpt_idx],
            np.diff(runs) + window - 1,
        )


def _find_duplicate_windows(
    text: np.ndarray, bounds: np.ndarray, window: int, space: SpillContext
) -> ExternalPriorityQueue:
    """Return the positions of windows that duplicate an earlier one, ignoring windows that cross excerpt boundaries."""
    duplicates = ExternalPriorityQueue(space)
    pending = np.empty(0, np.int64)
    for positions, lcp in iter_suffixes_descending(text, window, space):
        # Group 0 continues the previous block's last group, whose earliest window so far may still be a duplicate.
        groups = np.cumsum(lcp < window)
        may_match = (lcp >= window) | np.append(lcp[1:] >= window, True)
        positions, groups, last_group = (
            positions[may_match],
            groups[may_match],
            groups[-1],
        )
        in_bounds = (
            positions + window <= bounds[np.searchsorted(bounds, positions, "right")]
        )
        positions = np.append(pending, positions[in_bounds])
        groups = np.append(np.zeros_like(pending), groups[in_bounds])
        runs = arrays.run_offsets(groups)
        earliest = np.minimum.reduceat(positions, runs[:-1])
        duplicates.push(positions[positions != np.repeat(earliest, np.diff(runs))])
        pending = earliest[groups[runs[:-1]] == last_group]
    return duplicates


def _build_span_batch(
    locations: np.ndarray, offsets: np.ndarray | int, lengths: np.ndarray
) -> pa.RecordBatch:
    doc, variant, start = np.ascontiguousarray(locations.T)
    return pa.record_batch(
        {
            "doc": doc,
            "variant": variant,
            "start": start + offsets,
            "stop": start + offsets + lengths,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` into one sorted list per document."""
    by_start = Window.partitionBy("doc", "variant").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    )
    islands = flagged.withColumn("start", F.max("opens").over(by_start)).groupBy(
        "doc", "variant", "start"
    )
    merged = islands.agg(F.max("stop").alias("stop")).groupBy("doc", "variant")
    return merged.agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array | np.ndarray]:
    data, offsets = arrays.from_strings(texts)
    counts = arrays.value_lengths(spans)
    starts, stops = (
        bound.to_numpy() + np.repeat(offsets[:-1], counts)
        for bound in pc.list_flatten(spans).flatten()
    )
    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_before = arrays.lengths_to_offsets(stops - starts)[
        arrays.lengths_to_offsets(counts)
    ]
    return [np.diff(offsets), arrays.to_binary(kept_bytes, offsets - removed_before)]
