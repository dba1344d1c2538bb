"""Cogroup two sets of vectors by cell, in tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.operators.batches import register_pickle_by_value
from barloom.operators.joins import lookup_join
from barloom.operators.series import spread
from barloom.sources.scratch import staged

# Approximate number of (members, queries) per kernel call.
TILE_SHAPE = (4096, 16384)


def cogroup_in_tiles(
    members: DataFrame,
    queries: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Apply ``kernel(members, queries)`` per tile, covering each member-query pair in a cell exactly once.

    Both inputs are materialized DataFrames with ``id``, ``vector`` and a ``cells`` array. An oversized cell
    is split into a grid of tiles, with members by row and queries by column. The kernel receives each side
    sorted by id, and is skipped if either is empty.
    """
    register_pickle_by_value(__name__)
    combined_df = members.selectExpr(
        "id", "vector", "explode(cells) AS cell", "true AS is_member"
    ).unionByName(
        queries.selectExpr(
            "id", "vector", "explode(cells) AS cell", "false AS is_member"
        )
    )
    grid_shapes = combined_df.groupBy("cell").agg(
        expr(f"ceil(count_if(is_member) / {tile_shape[0]}) AS height"),
        expr(f"ceil(count_if(NOT is_member) / {tile_shape[1]}) AS width"),
    )
    tiled_df = (
        lookup_join(combined_df, staged(grid_shapes), ["cell"], salt_by="id")
        .where("height > 0 AND width > 0")
        .selectExpr(
            "*", "explode(sequence(0, if(is_member, width, height) - 1)) AS copy"
        )
        .selectExpr(
            *combined_df.columns,
            "if(is_member, pmod(hash(id, vector), height), copy) AS tile_row",
            "if(is_member, copy, pmod(hash(id, vector), width)) AS tile_column",
        )
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        masks = tile["is_member"], pc.invert(tile["is_member"])
        sides = [tile.filter(mask).select(["id", "vector"]) for mask in masks]
        return kernel(*sides) if all(map(len, sides)) else pa.table({})

    keys = ("cell", "tile_row", "tile_column")
    return spread(tiled_df, *keys).groupBy(*keys).applyInArrow(process_tile, schema)
