"""Near-duplicate clustering with an exact Jaccard self-join over word shingles.

1. Documents with identical shingle sets are deduplicated into one node, and provably unmatchable nodes are pruned.
2. The remaining nodes are partitioned into blocks of bounded size, with similar nodes co-located, and each
   gets an adaptive prefix (see ``prefixes``).
3. A node probes its own block and the blocks that index one of its prefix shingles. A task emits only a
   spanning forest of the links it finds, rather than the full edge list.

For clustering, the first pass probes only the first block of each of a node's prefix shingles. This connects
a large group of near duplicates in linear time. A second pass probes the other blocks, but only for nodes
that are still outside the largest cluster of one of their shingles, so no link between clusters is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.llm import arrays, shingles
from barloom.llm.documents import (
    left_join_as_struct,
    derive_columns,
    document_keys,
    id_from_sort_key,
    unique_column_name,
)
from barloom.llm.prefixes import BlockIndex, with_prefixes
from barloom.operators.batches import register_pickle_by_value
from barloom.operators.graph import connected_components
from barloom.operators.joins import lookup_join
from barloom.operators.series import spread
from barloom.operators.tiles import spanning_roots
from barloom.sources.scratch import staged

SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 1 << 19

_NODE_TYPE = "struct<doc: long, variant: long>"
_INDEX_SCHEMA = f"""block long, node {_NODE_TYPE}, size long, copies long,
    shingles array<long>, prefix long, matches long, seat long"""


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two rows are linked if their sets of ``width``-word shingles (see ``shingles.build_shingle_sets``) have a
    Jaccard similarity of at least ``threshold``. A row without words has no links. Duplicate rows are linked
    to each other, while rows that share only their id are separate documents. Shingles are compared by
    their 64-bit hashes.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. This verifies every pair in a
    group of distinct near duplicates, in tiles, so the cost is quadratic in the group size.
    """
    link_count_cols = [zeroifnull("n_links").alias("n_links")] if count_links else []
    clusters = _assign_clusters(docs, width, threshold, count_links)
    component_id = id_from_sort_key(col("leader.doc")).alias("component_id")
    return clusters.select(
        "doc_id", col("size").alias("n_shingles"), component_id, *link_count_cols
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` cluster. Columns are unchanged.

    Exact duplicate rows are also deduplicated, and all rows without words count as duplicates of each other.
    """
    clusters = _assign_clusters(docs, width, threshold, count_links=False)
    first_empty_doc = clusters.where("size = 0").agg(F.min("leader")).scalar()
    is_representative = when(col("size") > 0, col("leader")).otherwise(
        first_empty_doc
    ) == struct("doc", "variant")
    counts = (
        clusters.withColumn("leads", is_representative)
        .groupBy("doc", "variant", "leads")
        .count()
    )
    joined, match = left_join_as_struct(
        docs,
        staged(counts.where("count > 1 OR NOT leads")),
        document_keys(),
        narrow=True,
    )
    row_number_col = unique_column_name(joined, "copy_no")
    dedup_window = Window.partitionBy(*document_keys().values()).orderBy(
        xxhash64(struct(docs["*"]).cast("string"))
    )
    ranked_duplicates = joined.where(match["leads"]).withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    return (
        joined.where(match.isNull())
        .union(ranked_duplicates.where(col(row_number_col) == 1).drop(row_number_col))
        .drop(match)
    )


def _assign_clusters(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return one narrow row per input row, with its cluster's representative in ``leader``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select("doc_id", "text").withColumns(document_keys())
    summary_schema = "size long, digest binary, least long"
    summaries = staged(
        derive_columns(
            texts,
            "text",
            partial(_summarize_shingle_sets, width=width),
            summary_schema,
            keep=False,
        )
    )

    unmatchable_sets = shingles.find_unmatchable_sets(
        texts, summaries.agg(F.sum("size")).first()[0], width, exact_threshold
    )
    representative = F.min(struct("doc", "variant")).alias("node")
    distinct_sets = (
        summaries.where("size > 0")
        .groupBy("digest", "size", "least")
        .agg(representative, count("*").alias("copies"))
    )
    nodes = staged(
        _assign_blocks(distinct_sets.join(unmatchable_sets, "digest", "left_anti"))
    )
    prefix_index = staged(_build_prefix_index(texts, nodes, width, exact_threshold))
    components = (
        _count_links(prefix_index, exact_threshold)
        if count_links
        else _find_components(prefix_index, exact_threshold)
    )

    by_set = nodes.join(components, "node", "left").withColumn(
        "leader", coalesce("component", "node")
    )
    if count_links:
        by_set = by_set.withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
    joined = lookup_join(
        summaries,
        staged(by_set.drop(*(set(nodes.columns) - {"digest"}), "component")),
        ["digest"],
        "doc",
    )
    return joined.withColumn("leader", coalesce("leader", struct("doc", "variant")))


def _summarize_shingle_sets(texts: pa.Array, width: int) -> list[pa.Array | np.ndarray]:
    """Return each set's size, digest and minimum shingle hash. Similar sets are likely to share that minimum."""
    sets = shingles.build_shingle_sets(texts, width)
    return [
        sets.lengths,
        pa.array(shingles.compute_set_digests(sets)),
        np.append(sets.values, 0)[sets.offsets[:-1]],
    ]


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Sort the nodes by minimum shingle hash and split them into blocks, so a large group spans many blocks.

    Blocks can cross partition boundaries, so they are full regardless of the number of sort partitions.
    This matters because the number of probes within a group is quadratic in its number of blocks.
    """

    def add_partition_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            offsets = running_total + arrays.lengths_to_offsets(
                batch["room"].to_numpy()
            )
            running_total = offsets[-1]
            yield batch.append_column(
                "slice", np.full(len(batch), partition_id)
            ).append_column("before", offsets[:-1])

    padded_size = greatest("size", lit(SHINGLES_PER_BLOCK // SETS_PER_BLOCK))
    sorted_nodes = nodes.withColumn("room", padded_size).orderBy("least", "digest")
    with_offsets = staged(
        sorted_nodes.mapInArrow(
            add_partition_offsets,
            sorted_nodes.selectExpr("*", "0L AS slice", "0L AS before").schema,
        )
    )
    partition_totals = with_offsets.groupBy("slice").agg(F.sum("room").alias("room"))
    partition_starts = broadcast(
        partition_totals.selectExpr(
            "slice", "sum(room) OVER (ORDER BY slice) - room AS start"
        )
    )
    block_expr = f"(start + before) DIV {SHINGLES_PER_BLOCK} AS block"
    return with_offsets.join(partition_starts, "slice").selectExpr(
        *nodes.columns, block_expr
    )


def _build_prefix_index(
    texts: DataFrame, nodes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each node's ordered shingles and prefix. Frequencies are pre-aggregated per block to avoid hot keys."""

    def pack_shingles(column: pa.Array) -> list[pa.Array]:
        return [arrays.to_binary(*shingles.build_shingle_sets(column, width))]

    def count_shingles(block: pa.Table) -> pa.Table:
        distinct, counts = np.unique(
            arrays.unpack_records(block["shingles"], np.int64).values,
            return_counts=True,
        )
        return pa.table(
            {
                "block": np.full(len(counts), block["block"][0].as_py()),
                "shingle": distinct,
                "here": counts,
            }
        )

    node_lookup = nodes.select("node.*", "block", "node", "size", "copies")
    joined, match = left_join_as_struct(
        texts, node_lookup, {key: texts[key] for key in document_keys()}, narrow=True
    )
    node_texts = (
        joined.where(match.isNotNull())
        .select(match.alias("wanted"), "text")
        .dropDuplicates(["wanted"])
    )
    node_texts = node_texts.select(
        "wanted.block", "wanted.node", "wanted.size", "wanted.copies", "text"
    )
    blocks = derive_columns(
        node_texts, "text", pack_shingles, "shingles binary", keep=False
    ).groupBy("block")

    counts = blocks.applyInArrow(count_shingles, "block long, shingle long, here long")
    cross_block_counts = counts.withColumn(
        "frequency", F.sum("here").over(Window.partitionBy("shingle"))
    ).where("frequency > here")
    return blocks.cogroup(cross_block_counts.groupBy("block")).applyInArrow(
        lambda block, frequencies: with_prefixes(block, frequencies, threshold),
        _INDEX_SCHEMA,
    )


def _postings_after_first_block(prefix_index: DataFrame) -> DataFrame:
    """Return the posting list (``seats``) per prefix ``shingle`` and ``block``, excluding the shingle's ``first`` block."""
    entries = prefix_index.select(
        "block", "seat", explode(F.slice("shingles", 1, col("prefix"))).alias("shingle")
    )
    postings = entries.groupBy("shingle", "block").agg(
        collect_list("seat").alias("seats")
    )
    first_block = F.min("block").over(Window.partitionBy("shingle"))
    return staged(postings.withColumn("first", first_block).where("block > first"))


def _find_components(prefix_index: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the ``component`` of each linked ``node`` in two probe passes."""
    postings = _postings_after_first_block(prefix_index)
    first_pass_links = _probe(
        prefix_index,
        postings.withColumnRenamed("first", "host"),
        threshold,
        at_home=True,
    )
    labels = connected_components(first_pass_links.select("a", "b"))

    labeled_nodes = prefix_index.select("block", "seat", "node").join(
        labels, "node", "left"
    )
    entries = postings.select("shingle", "block", explode("seats").alias("seat")).join(
        labeled_nodes, ["block", "seat"]
    )
    by_cluster = entries.groupBy(
        "shingle", "block", coalesce("component", "node").alias("class")
    )
    cluster_postings = by_cluster.agg(collect_list("seat").alias("seats"))
    weighted_postings = cluster_postings.withColumn(
        "weight", F.sum(size("seats")).over(Window.partitionBy("shingle", "class"))
    )
    largest_cluster = F.max(struct("weight", "class")).over(
        Window.partitionBy("shingle")
    )["class"]
    minority_postings = weighted_postings.withColumn("main", largest_cluster).where(
        "class <> main"
    )
    minority_postings = minority_postings.groupBy("shingle", "block").agg(
        flatten(collect_list("seats")).alias("seats")
    )
    target_blocks = postings.selectExpr("shingle", "block AS host")
    probe_requests = staged(
        _merge_block_probes(
            minority_postings.join(target_blocks, "shingle").where("host <> block")
        )
    )
    if probe_requests.isEmpty():
        return labels
    second_pass_links = _probe(prefix_index, probe_requests, threshold, at_home=False)
    return connected_components(second_pass_links.select("a", "b").union(labels))


def _count_links(prefix_index: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked ``node``'s ``component`` and ``n_links``. Each block pair sharing a shingle is compared once."""
    postings = _postings_after_first_block(prefix_index)
    target_blocks = postings.selectExpr(
        "shingle", "explode(array(first, block)) AS host"
    ).distinct()
    links = staged(
        _probe(
            prefix_index,
            postings.join(target_blocks, "shingle").where("host < block"),
            threshold,
            at_home=True,
        )
    )
    counts = links.groupBy(col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    return counts.join(connected_components(links.select("a", "b")), "node", "left")


def _merge_block_probes(probe_requests: DataFrame) -> DataFrame:
    """Merge probe requests across shingles into one deduplicated list of ``seats`` per ``block`` and ``host``."""
    return probe_requests.groupBy("block", "host").agg(
        array_distinct(flatten(collect_set("seats"))).alias("seats")
    )


def _probe(
    prefix_index: DataFrame,
    probe_requests: DataFrame,
    threshold: Fraction,
    at_home: bool,
) -> DataFrame:
    """Stream probe rows against the index of each target block (``host``). ``at_home`` also self-joins each block."""
    probe_keys = _merge_block_probes(probe_requests).select(
        "block", "host", explode("seats").alias("seat")
    )
    probe_side = prefix_index.join(probe_keys, ["block", "seat"]).withColumn(
        "visiting", lit(True)
    )
    build_side = (
        prefix_index
        if at_home
        else prefix_index.join(
            probe_requests.selectExpr("host AS block").distinct(), "block", "left_semi"
        )
    )
    combined = build_side.withColumns(
        {"host": col("block"), "visiting": lit(False)}
    ).unionByName(probe_side)
    batch_limits = SHINGLES_PER_BLOCK, SETS_PER_BLOCK
    register_pickle_by_value(spanning_roots.__module__)

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "shingles", *batch_limits):
            group_keys = 2 * batch["host"].to_numpy() + batch["visiting"].to_numpy(
                zero_copy_only=False
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise(arrays.run_offsets(group_keys))
            )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_probe_side), group in groupby(
            split_by_group(batches), _probe_group_key
        ):
            if is_probe_side:
                for probe_rows in map(pa.table, group):
                    yield from _build_link_rows(
                        probe_rows, block, index.links(probe_rows)
                    ).to_batches()
                continue
            block = pa.Table.from_batches(group)
            index = BlockIndex(block, threshold)
            if at_home:
                yield from _build_link_rows(
                    block, block, np.tril(index.links(block), -1)
                ).to_batches()

    # Use a total ordering so that a retried task forms the same batches and emits the same spanning forest.
    sorted_rows = spread(combined, "host").sortWithinPartitions(
        "host", "visiting", "block", "seat"
    )
    return sorted_rows.mapInArrow(
        probe_partition, f"a {_NODE_TYPE}, b {_NODE_TYPE}, links long"
    )


def _probe_group_key(rows: pa.RecordBatch) -> tuple[int, bool]:
    return rows["host"][0].as_py(), rows["visiting"][0].as_py()


def _build_link_rows(
    probe_rows: pa.Table, build_rows: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Return one row per linked node ``a``, with its local component's root ``b`` and its linked row count ``links``."""
    nodes = pa.chunked_array([*probe_rows["node"].chunks, *build_rows["node"].chunks])
    link_counts = np.concatenate(
        [
            adjacency @ build_rows["copies"].to_numpy(),
            probe_rows["copies"].to_numpy() @ adjacency,
        ]
    )
    keys = np.column_stack([field.to_numpy() for field in nodes.flatten()])
    _, first_row, node_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    probe_indices, build_indices = np.nonzero(adjacency)
    roots = spanning_roots(
        node_ids[probe_indices],
        node_ids[len(probe_rows) + build_indices],
        len(first_row),
    )
    return pa.table(
        {"a": nodes, "b": nodes.take(first_row[roots[node_ids]]), "links": link_counts}
    ).filter(link_counts > 0)
