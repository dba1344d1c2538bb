"""The oversold screen: a sharp recent pullback within a long-term uptrend."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.indicators.sets import DEFAULT_LOOKBACKS, daily_indicators
from barloom.indicators.signals import RSI_BOUNDS
from barloom.operators.calendar import newest_day
from barloom.operators.joins import broadcast_if_small
from barloom.operators.series import BY_DATE

OVERSOLD_IN_UPTREND = """
SELECT symbol, adj_close, rsi_14, sma_200
FROM {indicators}
WHERE date = :day AND rsi_14 < :max_rsi AND above_sma_200
"""


def screen(bars: DataFrame, max_rsi: float = RSI_BOUNDS[0]) -> DataFrame:
    """Return symbols with RSI below ``max_rsi`` and price above the 200-bar SMA on the latest date, sorted by RSI.

    Runs SQL over the daily indicator view. A prefilter on a few weeks of bars excludes most symbols, and a
    private copy of the view is built for the remaining ones, leaving the session's views unchanged.
    """
    latest_date = newest_day(bars) or date(1970, 1, 1)
    candidates_df = bars.join(
        broadcast_if_small(_find_oversold_candidates(bars, latest_date, max_rsi)),
        "symbol",
        "left_semi",
    )
    sql_params = {"day": latest_date, "max_rsi": max_rsi}
    matches_df = bars.sparkSession.sql(
        OVERSOLD_IN_UPTREND, sql_params, indicators=daily_indicators(candidates_df)
    )
    # A sort samples its input. Shuffle first so sampling reads the few matches instead of recomputing the view.
    return matches_df.hint("rebalance").orderBy("rsi_14", "symbol")


def _find_oversold_candidates(
    bars: DataFrame, as_of: date, max_rsi: float
) -> DataFrame:
    """Return symbols with a bar on ``as_of`` and either a low RSI or too few recent bars to compute it."""
    recent_df = bars.where(
        col("date") > as_of - timedelta(days=3 * DEFAULT_LOOKBACKS.rsi)
    )
    rsi_df = DAILY_FORMULAS.apply(
        recent_df, DAILY_FORMULAS.rsi(), [{"bar_no": f"row_number() {BY_DATE.ordered}"}]
    )
    is_candidate = (col("rsi_14") < max_rsi) | (col("bar_no") <= DEFAULT_LOOKBACKS.rsi)
    return rsi_df.where((col("date") == as_of) & is_candidate).select("symbol")
