"""Similarity search and clustering of symbols by return correlation and chart shape."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barloom.operators.cells import find_approx_nearest_neighbors
from barloom.operators.graph import connected_components
from barloom.operators.joins import salted_lookup_join
from barloom.operators.neighbors import VectorBlocks
from barloom.operators.series import BY_DATE
from barloom.research.returns import (
    filter_priced_bars,
    build_recent_return_vectors,
    build_unit_vectors,
)
from barloom.sources.scratch import checkpoint

# Chart vectors have low intrinsic dimensionality, so nearest neighbors fall within a few small cells.
SHAPES_PER_CELL = 64


def _build_return_index(bars: DataFrame) -> VectorBlocks:
    """Index recent returns as unit vectors, for which correlation = 1 - distance^2 / 2."""
    return VectorBlocks(
        build_recent_return_vectors(bars).withColumnRenamed("symbol", "id")
    )


def find_correlated_peers(bars: DataFrame, count: int = 5) -> DataFrame:
    """Find each symbol's most correlated peers by recent returns, using an exact search over all symbols."""
    return (
        _build_return_index(bars)
        .nearest(count)
        .selectExpr(
            "id AS symbol",
            "bigint(position) AS position",
            "other AS peer",
            "1 - distance * distance / 2 AS correlation",
        )
    )


def cluster_by_correlation(bars: DataFrame, min_correlation: float = 0.8) -> DataFrame:
    """Cluster symbols by connected components of the correlation graph. A cluster's ID is its smallest symbol."""
    index = _build_return_index(bars)
    edges_df = checkpoint(index.within(math.sqrt(2 - 2 * min_correlation)))
    components_df = connected_components(
        edges_df.selectExpr("id AS a", "other AS b")
    ).withColumnRenamed("node", "id")
    members_df = (
        index.ids()
        .join(components_df, "id", "left")
        .join(
            edges_df.groupBy("id").agg(F.sum("partners").alias("n_links")), "id", "left"
        )
        .selectExpr(
            "id AS symbol",
            "coalesce(component, id) AS cluster_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    non_root_counts_df = components_df.groupBy(
        col("component").alias("cluster_id")
    ).agg(expr("count(*) AS followers"))
    return salted_lookup_join(
        members_df, non_root_counts_df, ["cluster_id"], "symbol"
    ).selectExpr(
        "symbol", "cluster_id", "coalesce(followers, 0) + 1 AS cluster_size", "n_links"
    )


def build_chart_vectors(bars: DataFrame, length: int = 60) -> DataFrame:
    """Build a unit vector from each symbol's latest ``length`` prices."""
    return build_unit_vectors(
        BY_DATE.newest(filter_priced_bars(bars), length), "adj_close", length
    )


def find_similar_charts(
    bars: DataFrame, count: int = 5, length: int = 60, recall: float = 0.95
) -> DataFrame:
    """Find each symbol's approximate nearest neighbors by recent chart shape.

    Distances are exact and measured between z-scored prices. About ``recall`` of the true neighbors are found.
    """
    vectors_df = build_chart_vectors(bars, length).withColumnRenamed("symbol", "id")
    return find_approx_nearest_neighbors(
        vectors_df, count, recall, SHAPES_PER_CELL
    ).selectExpr(
        "id AS symbol",
        "bigint(position) AS position",
        "other AS neighbor",
        f"distance * sqrt({length}) AS distance",
    )
