"""Chain resolution and connected components, in a number of iterations logarithmic in the path length.

Each iteration is materialized as a table. A checkpoint would also truncate the lineage, but it keeps the
planner's size estimate, which every join multiplies until computing it takes longer than the iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barloom.operators.joins import salted_lookup_join
from barloom.sources.scratch import staged

# Each iteration doubles the distance covered, so only a cycle can exceed this limit.
_MAX_ITERATIONS = 40


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``links`` (one ``target`` per ``node``, no cycles) to the final ``target``, counting ``steps``.

    Each iteration replaces a node's target with its target's target (pointer jumping). Many nodes may
    share a target, so the join is salted, and resolved nodes are not processed again.
    """
    pointers = staged(
        links.selectExpr("node", "target", "1L AS steps", "true AS moving")
    )
    for _ in range(_MAX_ITERATIONS):
        unresolved = pointers.where("moving")
        if unresolved.isEmpty():
            return pointers.drop("moving")
        next_hops = pointers.selectExpr(
            "node AS target",
            "target AS beyond",
            "steps AS further",
            "moving AS unfinished",
        )
        updated_pointers = salted_lookup_join(
            unresolved, next_hops, ["target"], "node"
        ).selectExpr(
            "node",
            "coalesce(beyond, target) AS target",
            "steps + coalesce(further, 0) AS steps",
            "coalesce(unfinished, false) AS moving",
        )
        pointers = staged(pointers.where("NOT moving").unionByName(updated_pointers))
    raise ValueError("the links form a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected ``edges`` (``a``, ``b``) with its connected ``component``.

    The label is the component's smallest node, which has no output row of its own. Edges are directed from
    the larger node to the smaller. Each iteration rewires them to smaller nodes, using the large-star and
    small-star steps of Kiveris et al. (SoCC 2014), until every component is a star.
    """
    edges = staged(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    while not _is_star_forest(edges):
        next_hops = (
            edges.groupBy("a")
            .agg(F.min("b").alias("beyond"))
            .withColumnRenamed("a", "b")
        )
        large_star_edges = (
            salted_lookup_join(edges, next_hops, ["b"], "a")
            .selectExpr("a", "coalesce(beyond, b) AS b")
            .distinct()
        )
        min_neighbors = large_star_edges.groupBy("a").agg(F.min("b").alias("lowest"))
        small_star_edges = (
            salted_lookup_join(large_star_edges, min_neighbors, ["a"], "b")
            .where("b <> lowest")
            .select("b", "lowest")
        )
        edges = staged(min_neighbors.union(small_star_edges).toDF("a", "b").distinct())
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a leaf (one edge, to a smaller node) or a root (only incoming edges)."""
    endpoints = edges.selectExpr(
        "inline(array(named_struct('node', a, 'points', 1), named_struct('node', b, 'points', 0)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("sum(points) + max(1 - points) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )
