"""Infer splits and dividends and repair stale prices using the adjustment factor, ``adj_close / close``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barloom.functions.numbers import double
from barloom.loading.feeds import get_latest_bars
from barloom.operators.series import BY_DATE
from barloom.settings import DAILY
from barloom.sources.scratch import checkpoint
from barloom.sources.store import Store

STALE_TOLERANCE = 0.0001
MIN_STEP = 0.001
SPLIT_RATIO = 1.2
REVERSE_SPLIT_RATIO = 0.8


def with_adjustment_factors(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive ``close`` and ``adj_close``, and add their adjustment ``factor``."""
    return bars.where("close > 0 AND adj_close > 0").selectExpr(
        "*", "try_divide(adj_close, close) AS factor"
    )


def _compute_revision_ratios(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the ``ratio`` of the feed factor to the stored factor for bars that have both."""
    feed_factors = with_adjustment_factors(get_latest_bars(feed, DAILY)).selectExpr(
        *DAILY.key, "factor AS fresh"
    )
    return (
        with_adjustment_factors(bars)
        .join(feed_factors, DAILY.key)
        .selectExpr(*DAILY.key, "try_divide(fresh, factor) AS ratio")
    )


def find_stale_symbols(
    bars: DataFrame, feed: DataFrame, tolerance: float = STALE_TOLERANCE
) -> DataFrame:
    """Return symbols whose stored factors the vendor has since revised, with the number of bars to reload."""
    stale_filter = f"FILTER (WHERE abs(ratio - 1) > {double(tolerance)})"
    stale_symbols = (
        _compute_revision_ratios(bars, feed)
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_compared"),
            expr(f"count(*) {stale_filter} AS n_stale"),
            expr(f"max(date) {stale_filter} AS last_stale_date"),
            expr(f"max_by(ratio, date) {stale_filter} AS ratio"),
        )
        .where("n_stale > 0")
    )
    bars_to_reload = stale_symbols.join(bars.select(*DAILY.key), "symbol").where(
        "date <= last_stale_date"
    )
    return bars_to_reload.groupBy(*stale_symbols.columns).agg(
        expr("count(*) AS n_to_reload")
    )


def restate_adjusted_closes(
    store: Store, feed: DataFrame, tolerance: float = STALE_TOLERANCE
) -> DataFrame:
    """Correct stale adjusted closes using the landed feed, upsert them, and return the changes.

    A split or dividend rescales all earlier bars equally, so a few overlapping days give the ratio for
    the full history without downloading it again. A bar missing from the feed uses the ratio of the next
    overlapping bar only if an adjacent ratio confirms it, so one bad tick cannot rescale the whole history.
    """
    bars = store.read(DAILY.table)
    tolerance_sql = double(tolerance)
    adjacent_ratios = (BY_DATE.lag("ratio"), BY_DATE.lead("ratio"))
    is_confirmed = " OR ".join(
        f"abs({adjacent} - ratio) <= {tolerance_sql} * ratio"
        for adjacent in adjacent_ratios
    )
    revisions = checkpoint(
        _compute_revision_ratios(bars, feed)
        .selectExpr(
            "*",
            f"if({is_confirmed}, ratio, 1D) AS confirmed",
            f"max(abs(ratio - 1)) {BY_DATE.whole} AS worst",
        )
        .where(f"worst > {tolerance_sql}")
    )
    restated = checkpoint(
        store.bars(DAILY)
        .read()
        .join(revisions.select("symbol").distinct(), "symbol")
        .join(revisions, DAILY.key, "left")
        .withColumn(
            "ratio",
            expr(f"coalesce(ratio, lead(confirmed) IGNORE NULLS {BY_DATE.ordered})"),
        )
        .where(f"adj_close > 0 AND abs(ratio - 1) > {tolerance_sql}")
        .withColumns(
            {"old_adj_close": col("adj_close"), "adj_close": expr("adj_close * ratio")}
        )
    )
    store.bars(DAILY).upsert(restated)
    return restated.select(*DAILY.key, "old_adj_close", "adj_close", "ratio")


def infer_corporate_actions(bars: DataFrame) -> DataFrame:
    """Classify each change in a symbol's factor as a split, reverse split, dividend (with cash amount) or other."""
    factor_changes = with_adjustment_factors(bars).selectExpr(
        *DAILY.key,
        f"try_divide(factor, {BY_DATE.lag('factor')}) AS ratio",
        f"{BY_DATE.lag('close')} AS close_before",
    )
    kind_expr = f"""CASE WHEN ratio >= {double(SPLIT_RATIO)} THEN 'split' WHEN ratio > 1 THEN 'dividend'
                    WHEN ratio <= {double(REVERSE_SPLIT_RATIO)} THEN 'reverse_split' ELSE 'other' END"""
    actions = factor_changes.where(f"abs(ratio - 1) > {double(MIN_STEP)}").selectExpr(
        "*", f"{kind_expr} AS kind"
    )
    cash_expr = "if(kind = 'dividend', close_before * (1 - 1 / ratio), NULL)"
    return actions.selectExpr(
        *DAILY.key, "kind", "ratio", f"{cash_expr} AS cash_amount"
    )
