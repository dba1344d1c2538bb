"""Compact overlapping downloads to one bar per key, with delivery and revision counts.

A revision is a delivery that differs from the previous one. Counting revisions requires each key's
deliveries in order, and a frequently polled bar may have far too many for one task. Each ``seq`` range
is therefore summarized by its first bar, last bar and counts, and adjacent summaries are merged.
Most symbols are merged in a single pass; hot symbols are first pre-aggregated over progressively wider ranges.
"""

from pyspark.sql import DataFrame

from barloom.loading.feeds import clean_feed_rows
from barloom.operators.joins import broadcast_if_small, find_hot_keys
from barloom.operators.series import Series
from barloom.settings import Interval

# Each merge group holds at most 2**SEQ_RANGE_BITS summaries.
SEQ_RANGE_BITS = 18
_SEQ_BITS = 64


def compact(
    feed: DataFrame, interval: Interval, range_bits: int = SEQ_RANGE_BITS
) -> DataFrame:
    """Return the latest bar per key, with ``n_deliveries``, ``n_revisions`` and ``first_close``."""
    key_cols = interval.key
    bar_struct = f"struct({', '.join(interval.values)})"
    summaries = clean_feed_rows(feed, interval).selectExpr(
        *key_cols,
        "seq AS stretch",
        f"{bar_struct} AS opening",
        f"{bar_struct} AS closing",
        "1L AS n_deliveries",
        "0L AS n_revisions",
    )
    hot_symbols = broadcast_if_small(find_hot_keys(feed, ["symbol"], 2**range_bits))
    if not hot_symbols.isEmpty():
        hot_summaries = summaries.join(hot_symbols, "symbol", "left_semi").distinct()
        for _ in range(range_bits, _SEQ_BITS, range_bits):
            hot_summaries = _merge_range_summaries(
                hot_summaries, key_cols, f"shiftright(stretch, {range_bits})"
            )
        summaries = summaries.join(hot_symbols, "symbol", "left_anti").unionByName(
            hot_summaries
        )
    merged = _merge_range_summaries(summaries, key_cols, "0L")
    return merged.selectExpr(
        *key_cols,
        "closing.*",
        "n_deliveries",
        "n_revisions",
        "opening.close AS first_close",
    )


def _merge_range_summaries(
    summaries: DataFrame, key_cols: list[str], parent_range_sql: str
) -> DataFrame:
    """Merge each key's summaries that share a value of ``parent_range_sql``, which becomes their ``stretch``.

    Differing bars at a range boundary add one revision. Duplicate summaries are counted once.
    """
    series = Series("stretch", (*key_cols, "wider"))
    with_boundary_flags = summaries.selectExpr(
        "*", f"{parent_range_sql} AS wider"
    ).selectExpr(
        "*",
        f"stretch <=> {series.lag('stretch')} AS repeated",
        f"opening <> {series.lag('closing')} AS revised",
        f"{series.lead('stretch')} IS NULL AS is_last",
    )
    running_totals = with_boundary_flags.selectExpr(
        *key_cols,
        "wider",
        f"first(opening) {series.so_far} AS opening",
        "closing",
        f"sum(if(repeated, 0, n_deliveries)) {series.so_far} AS n_deliveries",
        f"sum(n_revisions + if(revised, 1, 0)) {series.so_far} AS n_revisions",
        "is_last",
    )
    return (
        running_totals.where("is_last")
        .drop("is_last")
        .withColumnRenamed("wider", "stretch")
    )
