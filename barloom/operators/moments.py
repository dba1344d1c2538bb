"""Means, variances and covariances over trailing windows.

A sliding ``stddev`` or ``covar`` recomputes its frame for every row, which is expensive. As in
``operators.trailing``, the window is built by merging shorter blocks instead (Chan, Golub and
LeVeque, 1979). Large sums of squares are never subtracted, which avoids catastrophic cancellation.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from barloom.operators.series import Series, Steps

_BLOCKS_PER_STEP = 7


class Moments(NamedTuple):
    """SQL expressions for the moments of a window, valid in any step after ``blocks``.

    ``mean`` has one entry per column. ``products`` has one per column pair: the sum of products of
    their deviations from the mean. Dividing it by ``count - 1`` gives the sample covariance.
    """

    blocks: Steps
    count: str
    mean: dict[str, str]
    products: dict[tuple[str, str], str]


def trailing_moments(series: Series, columns: Sequence[str], length: int) -> Moments:
    """Build the moments of the last ``length`` rows. Constant values give products of exactly 0.

    Rows with null values are skipped. In each row, either all or none of ``columns`` must be null.
    """
    moments = Moments(
        [],
        f"double({columns[0]} IS NOT NULL)",
        {column: column for column in columns},
        {},
    )
    block_length, prefix = 1, "_" + "_".join(columns)
    for num_blocks in _factorize_length(length):
        prefix = f"{prefix}_x{num_blocks}"
        moments = _merge_block_moments(
            series, moments, range(0, num_blocks * block_length, block_length), prefix
        )
        block_length *= num_blocks
    return moments


def _factorize_length(length: int) -> list[int]:
    """Split ``length`` into factors, each at most ``_BLOCKS_PER_STEP`` where possible."""
    factor = max(
        (n for n in range(2, _BLOCKS_PER_STEP + 1) if length % n == 0), default=length
    )
    return (
        [factor] if factor == length else [factor, *_factorize_length(length // factor)]
    )


def _merge_block_moments(
    series: Series, block: Moments, offsets: range, prefix: str
) -> Moments:
    """Merge the blocks ending at the given lag ``offsets``: one step lags their moments, the next pools them.

    The pooled products are the sum of the within-block and between-block products. Block means are
    expressed as deltas from one of them, the pivot, to keep the terms small.
    """
    lag_step: dict[str, str] = {}

    def add_lag_columns(label: str, expr: str, default: str = "NULL") -> list[str]:
        columns = {
            f"{prefix}_{label}_at_{offset}": series.lag(expr, offset, default)
            for offset in offsets
        }
        lag_step.update(columns)
        return list(columns)

    counts = add_lag_columns("count", block.count, "0D")
    divisor = f"greatest({_sum_of_products(counts)}, 1D)"
    merge_step = {f"{prefix}_count": _sum_of_products(counts)}

    deltas, mean = {}, {}
    for column, expr in block.mean.items():
        block_means = add_lag_columns(column, expr)
        pivot = f"coalesce({', '.join(block_means)})"
        deltas[column] = [
            f"coalesce({block_mean} - {pivot}, 0D)" for block_mean in block_means
        ]
        mean[column] = f"{prefix}_mean_{column}"
        merge_step[mean[column]] = (
            f"{pivot} + {_sum_of_products(counts, deltas[column])} / {divisor}"
        )

    products = {}
    for x, y in combinations_with_replacement(block.mean, 2):
        within_block = (
            add_lag_columns(f"{x}_{y}", block.products[x, y], "0D")
            if block.products
            else []
        )
        shifted_products = _sum_of_products(counts, deltas[x], deltas[y])
        correction = f"{_sum_of_products(counts, deltas[x])} * {_sum_of_products(counts, deltas[y])} / {divisor}"
        products[x, y] = f"{prefix}_products_{x}_{y}"
        merge_step[products[x, y]] = " + ".join(
            [f"{shifted_products} - {correction}", *within_block]
        )

    return Moments(
        [*block.blocks, lag_step, merge_step], f"{prefix}_count", mean, products
    )


def _sum_of_products(*factors: list[str]) -> str:
    return "(" + " + ".join(" * ".join(term) for term in zip(*factors)) + ")"
