"""Fingerprints whose Hamming distance tracks edit distance (see ``walks``), and near-duplicate detection by edit distance."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    conv,
    expr,
    greatest,
    length,
    lit,
    md5,
    sequence,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from barloom.llm.arrays import (
    split_batches,
    byte_strings,
    is_unique,
    pack_records,
    splitmix64,
    to_binary,
    unpack_records,
)
from barloom.llm.documents import (
    BYTES_PER_CALL,
    left_join_as_struct,
    group_by_bucket,
    derive_columns,
    document_keys,
    id_from_sort_key,
    task_count,
)
from barloom.llm.edit_bands import EditBander
from barloom.llm.edit_blocks import link_near_duplicates_in_blocks
from barloom.llm.edit_distance import TextPair, allowed_edits, are_within_distance
from barloom.llm.walks import EditSketcher
from barloom.operators.graph import connected_components
from barloom.operators.joins import lookup_join, salted_lookup_join
from barloom.sources.scratch import (
    short_lived_shuffles,
    short_lived_tables,
    staged,
    create_work_folder,
    written,
)

# Walks are vectorized across the texts of a call, so larger batches amortize the cost of each step.
_BYTES_PER_CALL = 16 << 20
_DIGITS_PER_WORD = 15
_TEXTS_PER_TASK = 8_000
_PAIRS_PER_TASK = 4_000
_BAND_ENTRY_DTYPE = np.dtype([("band", "<i8"), ("variant", "<i8")])


def with_fingerprint(
    rows: DataFrame,
    column: str = "text",
    name: str = "fingerprint",
    *,
    walks: int = 2,
    digits_per_walk: int = 128,
    seed: int = 0,
    keep_text: bool = True,
    gather: bool = True,
) -> DataFrame:
    """Add a hexadecimal fingerprint of the full text in ``column``, without a shuffle.

    The fingerprint depends only on the text and the parameters. An empty or null text gives all zeros.
    ``gather`` coalesces Spark's batches into larger ones, which is faster. When it is disabled, this step shares
    its Python worker with a subsequent ``within_edit_distance``, so a task needs memory for only one worker.
    """
    sketcher = EditSketcher(walks, digits_per_walk, seed)

    def compute_hex_fingerprints(texts: pa.Array) -> list[pa.Array]:
        digits = np.frombuffer(b"0123456789abcdef", np.uint8).take(sketcher(texts))
        return [
            to_binary(digits.ravel(), np.arange(len(texts) + 1) * digits.shape[1]).view(
                pa.string()
            )
        ]

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return compute_hex_fingerprints(texts)[0]

    if gather:
        return derive_columns(
            rows,
            column,
            compute_hex_fingerprints,
            f"{name} string",
            keep=keep_text,
            per_call=_BYTES_PER_CALL,
            gather=True,
        )
    fingerprinted = rows.withColumn(name, fingerprint(column))
    return fingerprinted if keep_text or name == column else fingerprinted.drop(column)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a similarity score from 1 (equal fingerprints) to 0 (chance-level agreement, half of the bits)."""

    def add_hamming_distance(acc: Column, start: Column) -> Column:
        words = (
            conv(substr(side, start, lit(_DIGITS_PER_WORD)), 16, 10).cast("long")
            for side in (left, right)
        )
        return acc + bit_count(next(words).bitwiseXOR(next(words)))

    distance = aggregate(
        sequence(lit(1), length(left), lit(_DIGITS_PER_WORD)),
        lit(0),
        add_hamming_distance,
    )
    return greatest(1 - distance / (2 * length(left)), lit(0.0))


def passes_length_filter(
    left: Column, right: Column, similarity: float = 0.9
) -> Column:
    """Return whether texts of these two lengths could satisfy ``within_edit_distance``."""
    return F.abs(left - right) <= greatest(left, right) * (1 - similarity) + 1e-9


def within_edit_distance(
    left: Column, right: Column, similarity: float = 0.9
) -> Column:
    """Return whether the edit distance in code points is at most ``1 - similarity`` times the longer text's length.

    The result is null if either text is null. Null and equal pairs are not sent to Python. The built-in
    ``levenshtein`` is avoided because its runtime is quadratic in the text length, even with a threshold.
    """

    def build_text_pair(left_bytes: bytes, right_bytes: bytes) -> TextPair:
        texts = left_bytes.decode(errors="replace"), right_bytes.decode(
            errors="replace"
        )
        return TextPair(*texts, int(allowed_edits(max(map(len, texts)), similarity)))

    @arrow_udf("boolean")
    def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        is_valid = left_texts.is_valid().to_numpy(zero_copy_only=False)
        is_match = np.zeros(len(left_texts), bool)
        results = []
        for batch in split_batches(
            [pa.record_batch({"ours": left_texts, "theirs": right_texts})],
            "ours",
            2 * BYTES_PER_CALL,
        ):
            results.extend(
                are_within_distance(
                    list(
                        map(
                            build_text_pair,
                            *map(byte_strings, batch.drop_null().columns),
                        )
                    )
                )
            )
        is_match[is_valid] = results
        return pa.array(is_match, mask=~is_valid)

    return (left == right) | verify(
        when(left != right, left), when(left != right, right)
    )


def cluster_by_edit_distance(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id reachable through verified near duplicates.

    Two texts are a candidate pair if they share a band; see ``edit_bands`` for the small false-negative
    rate. Candidates are near duplicates if they satisfy ``within_edit_distance``. Identical texts, including
    empty ones, are always in the same cluster.

    Buckets are never capped or exploded into one row per pair. Each text is first verified against the text
    that represents most of its buckets. Buckets that still span several clusters are then searched
    exhaustively, in blocks of bounded size; see ``edit_blocks``.
    """
    keyed_docs = staged(
        _fill_null_text(docs).withColumns(text_key() | document_keys()).drop("text")
    )
    return lookup_join(
        keyed_docs,
        cluster_distinct_texts(docs, similarity),
        list(text_key()),
        salt_by="doc",
    ).select("doc_id", "class_id")


def text_key() -> dict[str, Column]:
    """Return the hash columns that together identify a distinct text."""
    return {"variant": xxhash64("text"), "digest": unhex(md5("text"))}


def cluster_distinct_texts(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Materialize one ``class_id`` per ``text_key``; see ``cluster_by_edit_distance``. Null text is treated as empty."""
    texts = _fill_null_text(docs).withColumns(text_key() | document_keys())
    node = struct("doc", "variant", "length").alias("node")
    spark = docs.sparkSession
    with short_lived_shuffles(spark), short_lived_tables(spark):
        representatives = staged(
            texts.groupBy(*text_key(), length("text").alias("length")).agg(
                F.min("doc").alias("doc")
            )
        )
        labels = _find_components(
            representatives.select("variant", node), texts, similarity
        )
        class_id = id_from_sort_key(coalesce("component.doc", "doc")).alias("class_id")
        clusters = (
            representatives.select("*", node)
            .join(labels, "node", "left")
            .select(*text_key(), class_id)
        )
        return written(clusters, f"{create_work_folder(spark, 'classes')}/rows")


def _fill_null_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", coalesce("text", lit("")).alias("text"))


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return the ``connected_components`` of the distinct texts, with verified near-duplicate pairs as edges."""
    bander = EditBander(similarity)
    band_entries = _find_shared_bands(
        _lookup_texts(nodes, texts),
        bander,
        task_count(nodes, nodes.count(), _TEXTS_PER_TASK),
    )
    with_shared_counts = band_entries.selectExpr(
        "*",
        "count(nullif(first, variant)) OVER (PARTITION BY variant, first) AS shared",
    )
    by_variant = with_shared_counts.groupBy("variant").agg(
        expr("min(first) AS area"),
        expr("max_by(nullif(first, variant), struct(shared, first)) AS partner"),
        expr("collect_list(struct(band, first, size)) AS buckets"),
    )
    # Skip buckets that contain only the text and its partner: verifying that pair already covers them.
    remaining_bands_expr = "filter(buckets, bucket -> bucket.size > 2 OR NOT bucket.first <=> partner).band AS bands"
    candidate_nodes = staged(
        by_variant.join(nodes, "variant").selectExpr(
            "node", "area", "partner", remaining_bands_expr
        ),
        "zstd",
    )
    partners = candidate_nodes.selectExpr("node.variant AS partner", "node AS b")
    pairs = lookup_join(
        candidate_nodes.selectExpr("partner", "node AS a"),
        partners,
        ["partner"],
        salt_by="a",
    ).select("a", "b")
    candidate_pairs = staged(
        pairs.where(passes_length_filter(col("a.length"), col("b.length"), similarity))
    )
    labels = connected_components(_verified(candidate_pairs, texts, similarity))
    return link_near_duplicates_in_blocks(
        candidate_nodes.where("size(bands) > 0"),
        labels,
        partial(_lookup_texts, texts=texts),
        similarity,
    )


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``text`` of each materialized ``node``. Duplicate input rows are preserved."""
    joined, match = left_join_as_struct(
        texts,
        nodes.select("node.doc", "node.variant", "node"),
        document_keys(),
        narrow=True,
    )
    return joined.where(match.isNotNull()).select(match["node"].alias("node"), "text")


def _find_shared_bands(nodes: DataFrame, bander: EditBander, tasks: int) -> DataFrame:
    """Return a (``band``, ``variant``) row for each text in a shared band. Singleton bands never become rows.

    Near duplicates share many bands, so each band is re-keyed by a hash of its members, which deduplicates
    bands with the same texts. Each row also has its bucket's ``size`` and ``first``, the minimum variant.
    """

    def partition_band_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BYTES_PER_CALL, _TEXTS_PER_TASK):
            keys = bander.keys_of(
                [raw.decode(errors="replace") for raw in byte_strings(batch["text"])]
            )
            entries = np.empty(sum(map(len, keys)), _BAND_ENTRY_DTYPE)
            entries["band"] = np.concatenate(keys)
            entries["variant"] = (
                batch["variant"].to_numpy().repeat(list(map(len, keys)))
            )
            yield pa.record_batch(pack_records(entries, entries["band"] % tasks))

    def extract_shared_bands(bucket: pa.Table) -> pa.Table:
        entries = unpack_records(bucket["parcel"], _BAND_ENTRY_DTYPE).values
        shared = entries[~is_unique(entries["band"])]
        bands, band_indices, sizes = np.unique(
            shared["band"], return_inverse=True, return_counts=True
        )
        member_hashes = np.zeros(len(bands), np.uint64)
        min_variants = np.full(len(bands), np.iinfo(np.int64).max)
        np.add.at(member_hashes, band_indices, splitmix64(shared["variant"]))
        np.minimum.at(min_variants, band_indices, shared["variant"])
        buckets = pa.table(
            {"band": member_hashes.view(np.int64), "first": min_variants, "size": sizes}
        )
        members = buckets.take(band_indices).append_column(
            "variant", [shared["variant"].copy()]
        )
        return members.filter(
            np.isin(band_indices, np.unique(member_hashes, return_index=True)[1])
        )

    packed_entries = nodes.select("node.variant", "text").mapInArrow(
        partition_band_entries, "bucket long, parcel binary"
    )
    members = group_by_bucket(packed_entries).applyInArrow(
        extract_shared_bands, "band long, first long, size long, variant long"
    )
    return members.repartition("variant").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Keep the pairs (``a``, ``b``) that are ``within_edit_distance``. A text can be a hot key, so the joins are salted."""
    endpoints = staged(pairs.selectExpr("explode(array(a, b)) AS node").distinct())
    node_texts = staged(
        _lookup_texts(endpoints, texts).dropDuplicates(["node"]), "zstd"
    )
    pairs = pairs.repartition(
        task_count(pairs, pairs.count(), _PAIRS_PER_TASK), "a", "b"
    )
    for side, other_side in ("a", "b"), ("b", "a"):
        pairs = salted_lookup_join(
            pairs,
            node_texts.selectExpr(f"node AS {side}", f"text AS text_{side}"),
            [side],
            salt_by=other_side,
        )
    return pairs.where(
        within_edit_distance(col("text_a"), col("text_b"), similarity)
    ).select("a", "b")
