"""Block-wise verification of all candidates in every LSH bucket, without materializing a row per pair.

Texts that share a bucket are partitioned into size-bounded blocks and ranked (``turn``), with those in large
clusters (``class``) first. A text probes each block (``host``) that holds an earlier-ranked candidate from another
cluster, once, regardless of how many candidates or bands match. Each task verifies one block against one
size-bounded batch (``party``) of probes (rows marked ``visiting``).

Probing runs in two passes. The first targets only the block holding each bucket's first-ranked text, which
links most near-duplicates. The second covers all remaining blocks for the clusters that are still separate.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from barloom.llm.arrays import (
    Ragged,
    byte_strings,
    from_lists,
    concat_ranges,
    run_offsets,
)
from barloom.llm.edit_distance import allowed_edits, are_within_distance_by_index
from barloom.operators.batches import register_pickle_by_value
from barloom.operators.graph import connected_components
from barloom.operators.joins import lookup_join
from barloom.operators.series import spread
from barloom.operators.tiles import spanning_roots
from barloom.sources.scratch import staged

TEXTS_PER_BLOCK = 256
CHARACTERS_PER_BLOCK = 1 << 20

# After checking this many of its top candidates, a probe skips those it is now transitively linked to.
_PAUSES = (1, 8)
_SUMMARIES_PER_STEP = 1024
# Summary of a subset of a bucket: rank range, first member's cluster, whether all share it, and length range.
_SUMMARY_SCHEMA = (
    "first long, last long, class long, pure boolean, shortest long, longest long"
)


def link_near_duplicates_in_blocks(
    nodes: DataFrame,
    labels: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    similarity: float,
) -> DataFrame:
    """Return ``labels`` from ``connected_components``, updated to link all near-duplicates that share a band.

    Each materialized ``node`` has its ``bands`` and a locality key, ``area``, that its candidates likely share.
    ``load_texts`` returns the ``text`` for materialized nodes.
    """
    if nodes.isEmpty():
        return labels
    blocked_nodes = _assign_blocks(nodes, labels)
    for is_first_pass in True, False:
        labelled = _with_cluster_label(blocked_nodes, labels)
        routes = _route_to_blocks(labelled, similarity, is_first_pass)
        if is_first_pass:
            routes = first_pass_routes = staged(routes)
        else:
            routes = staged(
                routes.join(
                    first_pass_routes.where("visiting"),
                    ["turn", "host", "visiting"],
                    "left_anti",
                )
            )
        if not routes.where("visiting").isEmpty():
            labels = connected_components(
                _verified(labelled, routes, load_texts, similarity).union(labels)
            )
    return labels


def _with_cluster_label(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(nodes, labels, ["node"], salt_by="node")
    return labelled.selectExpr(*nodes.columns, "coalesce(component, node) AS class")


def _assign_blocks(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node a ``block`` and a unique rank (``turn``). Blocks can span partitions of the sort."""
    cluster_sizes = staged(
        labels.groupBy(col("component").alias("class")).agg(
            expr("count(*) + 1 AS size")
        )
    )
    nodes = lookup_join(
        _with_cluster_label(nodes, labels), cluster_sizes, ["class"], salt_by="node"
    ).fillna(1, "size")
    sort_keys = "area", desc("size"), "class.length", "class", "node.length", "node"
    weight = greatest("node.length", lit(CHARACTERS_PER_BLOCK // TEXTS_PER_BLOCK))
    sorted_nodes = staged(
        nodes.orderBy(*sort_keys).withColumns(
            {"room": weight, "slice": spark_partition_id()}
        ),
        "zstd",
    )
    totals = sorted_nodes.groupBy("slice").agg(F.sum("room").alias("room"))
    partition_offsets = broadcast(
        totals.selectExpr("slice", "sum(room) OVER (ORDER BY slice) - room AS start")
    )
    offset = (
        col("start")
        + F.sum("room").over(Window.partitionBy("slice").orderBy(*sort_keys))
        - col("room")
    )
    with_offsets = sorted_nodes.join(partition_offsets, "slice").withColumn(
        "place", offset
    )
    block_and_rank = (
        f"place DIV {CHARACTERS_PER_BLOCK} AS block",
        "place - shiftleft(floor(log2(size)), 56) AS turn",
    )
    return staged(
        with_offsets.selectExpr("node", "bands", "room", *block_and_rank), "zstd"
    )


def _route_to_blocks(
    labelled: DataFrame, similarity: float, is_first_pass: bool
) -> DataFrame:
    """Return the target (``host``) blocks of each text, keyed by ``turn``, as a probe (``visiting``) or a member."""
    projected = labelled.select(
        "block",
        "turn",
        "room",
        "bands",
        "node.length",
        col("class.variant").alias("class"),
    )
    blocks = projected.groupBy("block")
    window = "OVER (PARTITION BY band)"
    summaries = blocks.applyInArrow(
        _summarize_bands, f"band long, host long, {_SUMMARY_SCHEMA}"
    ).selectExpr(
        "band",
        "host",
        "struct(first, last, class, pure, shortest, longest) AS part",
        f"first = min(first) {window} AS leads",
        f"pure AND class = min_by(class, first) {window} AS settled",
        f"""struct(min(first) {window} AS first, max(last) {window} AS last, min_by(class, first) {window} AS class,
            every(pure) {window} AND min(class) {window} = max(class) {window} AS pure,
            min(shortest) {window} AS shortest, max(longest) {window} AS longest) AS whole""",
    )
    summaries = staged(summaries.where("NOT whole.pure"))
    targets = (summaries.where("leads") if is_first_pass else summaries).select(
        "band", "settled", "host", "part"
    )
    # Never pair two blocks that hold only the bucket's leading cluster, however many blocks a large cluster spans.
    join_key = "explode(if(settled, array(false), array(false, true))) AS settled"
    probes = summaries.selectExpr(
        "band", "host AS block", "part.last AS latest", join_key
    )
    block_pairs = probes.join(targets.hint("merge"), ["band", "settled"]).where(
        "part.first < latest"
    )
    probe_targets = block_pairs.selectExpr(
        "block", "band", "host", "true AS visiting", "part.*"
    )
    all_targets = probe_targets.union(
        summaries.selectExpr(
            "host AS block", "band", "host", "false AS visiting", "whole.*"
        )
    )
    return blocks.cogroup(all_targets.groupBy("block")).applyInArrow(
        lambda block, block_targets: _find_target_blocks(
            block, block_targets, similarity
        ),
        "turn long, room long, host long, visiting boolean",
    )


def _build_postings(bands: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index: the sorted band keys and the row index of each."""
    order = np.argsort(bands.values, kind="stable")
    return bands.values[order], bands.owners[order]


def _summarize_bands(block: pa.Table) -> pa.Table:
    """Aggregate a block into one summary row per distinct band."""
    block = block.sort_by("turn")
    band_keys, posting_rows = _build_postings(from_lists(block["bands"]))
    starts = run_offsets(band_keys)[:-1]
    ranks, clusters, lengths = (
        block[name].to_numpy().astype(np.int64)[posting_rows]
        for name in ("turn", "class", "length")
    )
    return pa.table(
        {
            "band": band_keys[starts],
            "host": np.full(len(starts), block["block"][0].as_py()),
            "first": ranks[starts],
            "last": np.maximum.reduceat(ranks, starts),
            "class": clusters[starts],
            "pure": np.minimum.reduceat(clusters, starts)
            == np.maximum.reduceat(clusters, starts),
            "shortest": np.minimum.reduceat(lengths, starts),
            "longest": np.maximum.reduceat(lengths, starts),
        }
    )


def _find_target_blocks(
    block: pa.Table, summaries: pa.Table, similarity: float
) -> pa.Table:
    """Return the distinct routes for a block's texts, pruning targets whose summary rules out any candidate."""
    band_keys, posting_rows = _build_postings(from_lists(block["bands"]))
    routes = np.zeros(0, np.int64)
    for batch in summaries.to_batches(_SUMMARIES_PER_STEP):
        starts, ends = (
            band_keys.searchsorted(batch["band"].to_numpy(), side)
            for side in ("left", "right")
        )
        rows = posting_rows[concat_ranges(starts, ends - starts)]
        ranks, clusters, lengths = (
            block[name].to_numpy()[rows] for name in ("turn", "class", "length")
        )
        target = {
            name: np.repeat(batch[name].to_numpy(False), ends - starts)
            for name in batch.column_names
        }
        may_match = np.where(
            target["visiting"], target["first"] < ranks, target["last"] > ranks
        )
        may_match &= ~target["pure"] | (target["class"] != clusters)
        may_match &= (target["longest"] + 1 >= lengths * similarity) & (
            lengths + 1 >= target["shortest"] * similarity
        )
        routes = np.union1d(
            routes,
            ((2 * target["host"] + target["visiting"]) * len(block) + rows)[may_match],
        )
    packed_targets, rows = np.divmod(routes, len(block))
    ranks, weights = (
        block[name].take(rows).cast(pa.int64()) for name in ("turn", "room")
    )
    return pa.table(
        {
            "turn": ranks,
            "room": weights,
            "host": packed_targets // 2,
            "visiting": packed_targets % 2 == 1,
        }
    )


def _verified(
    labelled: DataFrame,
    routes: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    similarity: float,
) -> DataFrame:
    """Return verified edges (``a``, ``b``) between clusters. Block members are replicated for each probe batch."""
    probes = routes.where("visiting")
    batch_counts = staged(
        probes.groupBy("host").agg(
            expr(f"ceil(sum(room) / {CHARACTERS_PER_BLOCK}) AS parties")
        )
    )
    probe_routes = lookup_join(probes, batch_counts, ["host"], salt_by="turn")
    probe_routes = probe_routes.selectExpr(
        "turn", "host", "pmod(xxhash64(turn), parties) AS party", "true AS visiting"
    )
    member_routes = routes.where("NOT visiting").join(
        probe_routes.select("host", "party").distinct(), "host"
    )
    member_routes = member_routes.selectExpr(
        "turn", "host", "party", "false AS visiting"
    )
    routes_by_text = (
        probe_routes.union(member_routes)
        .groupBy("turn")
        .agg(expr("collect_list(struct(host, party, visiting)) AS stops"))
    )
    routed = staged(labelled.join(routes_by_text.hint("merge"), "turn"), "zstd")
    with_texts = (
        load_texts(routed).dropDuplicates(["node"]).join(routed.hint("merge"), "node")
    )
    exploded = with_texts.selectExpr("inline(stops)", "turn", "class", "bands", "text")
    register_pickle_by_value(spanning_roots.__module__)
    node_type = labelled.schema["class"].dataType.simpleString()
    groups = spread(exploded, "host", "party").groupBy("host", "party")
    return groups.applyInArrow(
        lambda group: _link_clusters(group, similarity), f"a {node_type}, b {node_type}"
    )


def _link_clusters(group: pa.Table, similarity: float) -> pa.Table:
    """Return one edge per cluster ``a`` that near-duplicates connect to a lower label; ``b`` is the lowest one."""
    texts = [
        raw.decode(errors="replace")
        for raw in byte_strings(group["text"].combine_chunks())
    ]
    lengths = np.array(list(map(len, texts)))
    keys = np.column_stack([field.to_numpy() for field in group["class"].flatten()])
    _, first_row, cluster_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    probes, candidates, candidate_ranks = _find_candidate_pairs(group, cluster_ids)
    roots = initial_roots = np.arange(len(first_row))
    for start, stop in pairwise((0, *_PAUSES, np.inf)):
        row_roots = roots[cluster_ids]
        to_verify = (
            (start <= candidate_ranks)
            & (candidate_ranks < stop)
            & (row_roots[probes] != row_roots[candidates])
        )
        left = probes[to_verify]
        right = candidates[to_verify]
        max_edits = allowed_edits(np.maximum(lengths[left], lengths[right]), similarity)
        is_match = are_within_distance_by_index(texts, left, right, max_edits)
        roots = spanning_roots(
            row_roots[left[is_match]], row_roots[right[is_match]], len(roots)
        )[roots]
    clusters = group["class"].take(first_row)
    return pa.table({"a": clusters, "b": clusters.take(roots)}).filter(
        roots != initial_roots
    )


def _find_candidate_pairs(
    group: pa.Table, cluster_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe with the earlier-ranked block members from other clusters that share a band with it.

    Returns the probe rows, the candidate rows, and each candidate's rank for its probe, most shared bands first.
    """
    bands = from_lists(group["bands"])
    ranks = group["turn"].to_numpy()
    is_probe = group["visiting"].to_numpy()
    band_keys, posting_rows = _build_postings(bands.where(~is_probe[bands.owners]))
    starts = band_keys.searchsorted(bands.values)
    counts = band_keys.searchsorted(bands.values, "right") - starts
    probes = np.flatnonzero(is_probe)
    candidates_per_probe = []
    for probe in probes:
        band_slice = slice(*bands.offsets[probe : probe + 2])
        shared_counts = np.bincount(
            posting_rows[concat_ranges(starts[band_slice], counts[band_slice])],
            minlength=len(group),
        )
        candidates = np.flatnonzero(
            (shared_counts > 0)
            & (ranks < ranks[probe])
            & (cluster_ids != cluster_ids[probe])
        )
        candidates_per_probe.append(candidates[np.argsort(-shared_counts[candidates])])
    sizes = np.array(list(map(len, candidates_per_probe)))
    return (
        probes.repeat(sizes),
        np.concatenate(candidates_per_probe),
        concat_ranges(0, sizes),
    )
