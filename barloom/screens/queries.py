"""Predefined screen queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from barloom.screens import oversold, reports, trend
from barloom.sources.dataset import daily_bars, securities
from barloom.sources.scratch import new_output_path

WATCHLIST_RULES = trend.TrendRules(
    months=12, min_pct=90, min_slope=25, stocks_only=False
)

# The latest row is the one where lead(date) is null. This reuses the sort that the views already
# require, whereas a join to max(date) would shuffle both views again.
LATEST_SNAPSHOT = """
WITH windows AS (
    SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM v_indicators_daily
), averages AS (
    SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM v_ema_daily
)
SELECT s.symbol, s.name, s.security_type, w.date, w.adj_close, w.sma_200, w.rsi_14, w.atr_14, w.hi_252,
       a.ema_50, a.ema_200, a.macd_hist
FROM securities s
LEFT JOIN windows w ON w.symbol = s.symbol AND w.next_date IS NULL
LEFT JOIN averages a ON a.symbol = s.symbol AND a.next_date IS NULL
WHERE s.is_active
"""


def strong_trend(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Return ranked common stocks in a strong six-month uptrend, and export them as CSV and text."""
    ranked_df = trend.screen(daily_bars(spark, data_dir), securities(spark, data_dir))
    reports.write_screen_results(
        ranked_df, csv_path or new_output_path(spark, "strong-trend")
    )
    return ranked_df


def screen_watchlist(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return a one-row watchlist from a stricter 12-month screen that includes non-stocks. ``limit=0`` keeps all."""
    ranked_df = trend.screen(
        daily_bars(spark, data_dir), securities(spark, data_dir), WATCHLIST_RULES, limit
    )
    return reports.build_watchlist(ranked_df)


def strong_trend_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active security's trend metrics and the first screen criterion it fails, if any."""
    return trend.build_funnel(daily_bars(spark, data_dir), securities(spark, data_dir))


def strong_trend_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend screen for 27 parameter combinations as a sensitivity analysis."""
    return trend.sweep_parameters(
        daily_bars(spark, data_dir), securities(spark, data_dir)
    )


def strong_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend screen as of each past month end, including delisted stocks and without look-ahead."""
    return trend.history(daily_bars(spark, data_dir), securities(spark, data_dir))


def oversold_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return securities that are oversold but above their 200-bar SMA on the latest date, lowest RSI first."""
    return oversold.screen(daily_bars(spark, data_dir))
