"""Sums and extrema over long trailing windows.

Spark recomputes a sliding frame for every row, so a 2,000-row frame costs 2,000 updates per row.
This module builds a long window from shorter blocks: five rows form a block of 5, eight of those a
block of 40, and five of those a window of 200, for a total of 15 ``lag`` calls. The cost is
logarithmic in the window length. Only built-in window functions are used, so column pruning and
predicate pushdown on the series key still apply.

Subtracting running totals would be cheaper, but a large price from years ago would reduce the
precision of small recent prices. With blocks, only rows inside the window affect the result.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from barloom.functions.numbers import double
from barloom.operators.series import Series, Steps

# An extra pass over the rows pays off once a step would combine more pieces than this.
_PIECES_PER_STEP = 7

# One piece of a window: (SQL expression, lag offset in rows).
_Piece = tuple[str, int]


class TrailingAggregate(NamedTuple):
    """A trailing window aggregate. ``value`` is its SQL expression, valid in any step after ``blocks``."""

    blocks: Steps
    value: str


def trailing_sum(
    series: Series, expr: str, length: int, label: str, decay: float = 1.0
) -> TrailingAggregate:
    """Build the sum of the last ``length`` values, weighting the value at lag i by ``decay ** i``.

    Nulls and rows before the start of the series count as 0. ``label`` names the intermediate columns.
    Windows with the same expression and decay may use the same label to share blocks.
    """

    def sum_pieces(pieces: list[_Piece]) -> str:
        terms = [
            (series.lag(piece, offset, "0D"), decay**offset) for piece, offset in pieces
        ]
        return (
            "("
            + " + ".join(
                term if weight == 1 else f"{double(weight)} * {term}"
                for term, weight in terms
            )
            + ")"
        )

    return _build_trailing_aggregate(f"coalesce({expr}, 0D)", length, label, sum_pieces)


def trailing_max(
    series: Series, expr: str, length: int, label: str
) -> TrailingAggregate:
    """Build the maximum of the last ``length`` values, ignoring nulls."""
    return _build_trailing_aggregate(
        expr, length, label, _make_extremum_combiner(series, "greatest")
    )


def trailing_min(
    series: Series, expr: str, length: int, label: str
) -> TrailingAggregate:
    """Build the minimum of the last ``length`` values, ignoring nulls."""
    return _build_trailing_aggregate(
        expr, length, label, _make_extremum_combiner(series, "least")
    )


def trailing_top_k(
    series: Series, expr: str, length: int, count: int, label: str
) -> TrailingAggregate:
    """Build a descending array of the ``count`` largest of the last ``length`` values. Nulls count as 0."""

    def merge_top_k(pieces: list[_Piece]) -> str:
        arrays = ", ".join(
            series.lag(piece, offset, "array()") for piece, offset in pieces
        )
        return f"slice(reverse(sort_array(concat({arrays}))), 1, {count})"

    return _build_trailing_aggregate(
        f"array(coalesce({expr}, 0D))", length, label, merge_top_k
    )


def _make_extremum_combiner(
    series: Series, sql_function: str
) -> Callable[[list[_Piece]], str]:
    def combine(pieces: list[_Piece]) -> str:
        terms = [series.lag(piece, offset) for piece, offset in pieces]
        return f"{sql_function}({', '.join(terms)})" if len(terms) > 1 else terms[0]

    return combine


def choose_block_lengths(length: int) -> list[int]:
    """Return ascending block lengths ending in ``length``, chosen to keep the number of pieces low."""
    lengths = [length]
    for steps_left in range(math.ceil(math.log(length, _PIECES_PER_STEP)) - 1, 0, -1):
        target = lengths[0]
        cost = {
            n: n + target % n + steps_left * (target // n) ** (1 / steps_left)
            for n in range(1, 2 * _PIECES_PER_STEP)
        }
        lengths.insert(0, target // min((n for n in cost if n <= target), key=cost.get))
    return lengths


def _build_trailing_aggregate(
    expr: str, length: int, label: str, combine: Callable[[list[_Piece]], str]
) -> TrailingAggregate:
    steps: Steps = []
    block, block_length, name = expr, 1, f"_{label}"
    for target in choose_block_lengths(length):
        covered = target - target % block_length
        pieces = [(block, lag) for lag in range(0, covered, block_length)] + [
            (expr, lag) for lag in range(covered, target)
        ]
        name = f"{name}_{target}"
        steps.append({name: combine(pieces)})
        block, block_length = name, target
    return TrailingAggregate(steps[:-1], steps[-1][name])
