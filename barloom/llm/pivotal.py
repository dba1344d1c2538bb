"""Pivotal sampling: round the inclusion probabilities of weighted items to 0 or 1, preserving group totals.

Two undecided items transfer mass (probability times weight) until one reaches probability 0 or 1.
The direction is random, with odds that preserve both expected values. The remaining item is then
paired with the next. Tree reduction handles groups of any size: each node rounds all but a few of
its items and passes those to its parent.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, pmod

from barloom.sources.scratch import staged

ITEMS_PER_NODE = 4096
# Number of undecided items a node passes to its parent, giving the root several ways to match the total.
HANDED_UP = 32
# The root's last item is unpaired and rounded directly. Of this many draws, keep the one with the least error.
ROOT_DRAWS = 32


def round_probabilities(items: DataFrame, max_group_size: int, seed: int) -> DataFrame:
    """Return ``items`` with every ``chance`` rounded to 0 or 1.

    An item has a ``group``, the group size ``group_items``, a positive ``weight``, a probability ``chance``
    strictly between 0 and 1, and a 64-bit hash ``ticket`` that identifies it. A group's sum of probability
    times weight changes by at most half of one item's weight. The result depends on ``ticket`` and ``seed``,
    never on partitioning or row order, so task retries are deterministic.
    """
    fan_in = ITEMS_PER_NODE // HANDED_UP
    width = ceil(col("group_items") / ITEMS_PER_NODE)
    undecided = items.withColumns({"width": width, "node": pmod("ticket", width)})
    max_width = -(-max_group_size // ITEMS_PER_NODE)
    levels = []
    while True:
        level = _round_level(undecided, (seed, len(levels)))
        levels.append(level.where("chance IN (0, 1)"))
        if max_width <= 1:
            return reduce(DataFrame.unionByName, levels).select(*items.columns)
        parent_columns = {
            "width": ceil(col("width") / fan_in),
            "node": floor(col("node") / fan_in),
        }
        undecided = level.where("chance NOT IN (0, 1)").withColumns(parent_columns)
        max_width = -(-max_width // fan_in)


def pivot(
    probabilities: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Apply sequential pivotal sampling. At most one of the returned probabilities is fractional."""
    mass = (probabilities * weights).tolist()
    capacity = weights.tolist()
    pending = 0
    for current, draw in enumerate(rng.random(len(mass))[1:].tolist(), 1):
        total = mass[pending] + mass[current]
        max_mass = min(capacity[pending], total)
        min_mass = max(0.0, total - capacity[current])
        pending_receives = draw * (max_mass - min_mass) < mass[pending] - min_mass
        receiver, donor = (pending, current) if pending_receives else (current, pending)
        if total >= capacity[receiver]:
            mass[receiver], mass[donor], pending = (
                capacity[receiver],
                min(total - capacity[receiver], capacity[donor]),
                donor,
            )
        else:
            mass[receiver], mass[donor], pending = total, 0.0, receiver
    return np.array(mass) / weights


def _round_level(items: DataFrame, seed: tuple[int, int]) -> DataFrame:
    return staged(
        items.groupBy("group", "node").applyInArrow(
            lambda node: _round_node(node, seed), items.schema
        )
    )


def _round_node(node: pa.Table, seed: tuple[int, int]) -> pa.Table:
    """Round a node's items by descending weight, deferring the lightest to keep the final rounding error small."""
    node = node.sort_by([("weight", "descending"), ("ticket", "ascending")])
    probabilities, weights = node["chance"].to_numpy().copy(), node[
        "weight"
    ].to_numpy().astype(float)
    rng = np.random.default_rng([*seed, node["ticket"][0].as_py() % 2**64])
    if node["width"][0].as_py() > 1:
        probabilities[: 1 - HANDED_UP] = pivot(
            probabilities[: 1 - HANDED_UP], weights[: 1 - HANDED_UP], rng
        )
    else:
        draws = np.round(
            [pivot(probabilities, weights, rng) for _ in range(ROOT_DRAWS)]
        )
        probabilities = draws[
            np.argmin(np.abs(((draws - probabilities) * weights).sum(axis=1)))
        ]
    return node.set_column(
        node.column_names.index("chance"), node.field("chance"), [probabilities]
    )
