"""Exact nearest-neighbor search and distance joins over vectors, without materializing a row per pair.

Spatial pruning is ineffective with many independent dimensions, so every pairwise distance is computed.
Vectors are hashed into blocks, and each pair of blocks forms one tile. A tile uses matrix products to
compare both directions and emits only the results. Each vector is shuffled once per block.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.operators import tiles
from barloom.operators.batches import register_pickle_by_value
from barloom.operators.matrices import as_matrix
from barloom.operators.series import spread
from barloom.sources.scratch import checkpoint

VECTORS_PER_BLOCK = 12_000


class VectorBlocks:
    """Vectors in blocks of about ``block_size``. Rows need a unique string ``id`` and a fixed-length ``vector``."""

    def __init__(self, vectors: DataFrame, block_size: int = VECTORS_PER_BLOCK):
        register_pickle_by_value(__name__, tiles.__name__, as_matrix.__module__)
        self._vectors = checkpoint(vectors.select("id", "vector"))
        self._blocks = max(-(-self._vectors.count() // block_size), 1)

    def ids(self) -> DataFrame:
        return self._vectors.select("id")

    def nearest(self, k: int) -> DataFrame:
        """Return the ``k`` nearest neighbors per ``id`` as ``position``, ``other`` and Euclidean ``distance``."""
        return top_k_neighbors(
            self._compare(partial(tiles.nearest, k), tiles.PAIR_SCHEMA), k
        )

    def within(self, radius: float) -> DataFrame:
        """Return the neighbors within ``radius`` as an edge list that stays compact for large, dense clusters.

        Summing ``partners`` per ``id`` gives its number of neighbors within the radius. The
        (``id``, ``other``) edges have the same connected components as the full neighbor graph.
        """
        return self._compare(
            partial(tiles.links, radius), "id string, other string, partners long"
        )

    def _compare(
        self, kernel: Callable[[tiles.Side, tiles.Side], pa.Table], schema: str
    ) -> DataFrame:
        def compare_both_directions(tile: pa.Table) -> pa.Table:
            sides = [
                tiles.side(tile.filter(pc.field("block") == block))
                for block in pc.unique(tile["block"])
            ]
            if len(sides) == 1 and tile["low"][0] != tile["high"][0]:
                return pa.table({})
            return pa.concat_tables(map(kernel, sides, sides[::-1]))

        replicated = self._vectors.selectExpr(
            "*",
            f"pmod(hash(id), {self._blocks}) AS block",
            f"explode(sequence(0, {self._blocks - 1})) AS partner",
        ).selectExpr(
            "id",
            "vector",
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        return (
            spread(replicated, "low", "high")
            .groupBy("low", "high")
            .applyInArrow(compare_both_directions, schema)
        )


def top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` closest pairs per ``id``, ranked in ``position``. Ties go to the smaller ``other``."""
    position_expr = (
        "row_number() OVER (PARTITION BY id ORDER BY distance, other) AS position"
    )
    return pairs.selectExpr("id", position_expr, "other", "distance").where(
        f"position <= {k}"
    )
