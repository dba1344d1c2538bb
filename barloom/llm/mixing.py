"""Mixing sources to target weights by upsampling and downsampling whole documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from barloom.llm.arrays import from_strings
from barloom.llm.documents import (
    left_join_as_struct,
    derive_columns,
    null_safe_key,
    document_keys,
    unique_column_name,
)
from barloom.llm.pivotal import round_probabilities
from barloom.operators.joins import lookup_join
from barloom.operators.ranking import with_position
from barloom.sources.scratch import staged


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(value) for value in cycle])[(col("position") - 1) % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and number of ``copies``.

    Sizes are word counts, split on ASCII whitespace. A budget of ``share`` times the total word count is
    allocated to the sources by ``weights`` (``source``, ``weight``). A target is capped at ``max_copies`` times
    its source's size, and the excess is redistributed to the other sources. All documents in a source have
    the same expected number of copies; pivotal rounding converts these to integers and misses the target
    by at most half of one document.

    Null is treated as its own source. Sources without a positive weight and documents without words get no
    copies. Duplicate rows all count and are rounded together. The plan is deterministic for a given ``seed``.
    """
    doc_sizes = _compute_document_sizes(docs)
    copy_counts = _assign_copy_counts(doc_sizes, weights, share, max_copies, seed)
    joined, match = left_join_as_struct(
        doc_sizes, copy_counts, {key: col(key) for key in _keys()}
    )
    plan_cols = (
        match[name].alias(name) for name in ("source_size", "target", "copies")
    )
    return joined.select("doc_id", "source", "size", *plan_cols)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by the number of ``copies`` that ``plan_mix`` assigns it."""
    copy_counts = staged(
        _assign_copy_counts(
            _compute_document_sizes(docs), weights, share, max_copies, seed
        ).select(*_keys(), "copies")
    )
    joined, match = left_join_as_struct(docs, copy_counts, _keys(), narrow=True)
    copy_col = unique_column_name(joined, "copy")
    return (
        joined.withColumn(copy_col, explode(array_repeat(lit(0), match["copies"])))
        .drop(copy_col)
        .drop(match)
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add the ``target`` word count to a materialized DataFrame with ``source_size`` and ``weight``.

    Uses water-filling: the words per unit of weight increase until no further source reaches its cap.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _keys() -> dict[str, Column]:
    return {**document_keys(), "group": null_safe_key("source")}


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select("doc_id", "source", "text").withColumns(_keys())
    return staged(
        derive_columns(keyed_docs, "text", _count_words, "size long", keep=False)
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = from_strings(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start_word = np.concatenate([[True], is_whitespace])
    can_start_word[offsets] = True
    return [
        np.diff(
            np.searchsorted(
                np.flatnonzero(can_start_word[:-1] & ~is_whitespace), offsets
            )
        )
    ]


def _assign_copy_counts(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return one row per distinct document, with its ``copies`` and its source's ``source_size`` and ``target``."""
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    source_weights = weights.groupBy(null_safe_key("source").alias("group")).agg(
        F.max("weight").alias("weight")
    )
    source_totals = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("group_items")
    )
    sources = staged(
        source_totals.join(source_weights, "group", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    targets = compute_source_targets(sources, share, max_copies).drop("weight")

    distinct_docs = doc_sizes.groupBy(*_keys()).agg(F.sum("size").alias("weight"))
    sampling_rate = when(
        col("weight") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    expected_counts = lookup_join(
        distinct_docs, targets, ["group"], salt_by="doc, variant"
    ).withColumns(
        {
            "whole": floor(sampling_rate),
            "chance": sampling_rate - floor(sampling_rate),
            "ticket": xxhash64(*_keys(), lit(seed)),
        }
    )
    rounded_counts = round_probabilities(
        expected_counts.where("chance > 0"),
        sources.agg(F.max("group_items")).first()[0] or 0,
        seed,
    )
    copy_counts = expected_counts.where("chance = 0").unionByName(rounded_counts)
    return copy_counts.selectExpr(
        *_keys(), "source_size", "target", "int(whole + chance) AS copies"
    )
