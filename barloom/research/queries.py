"""Predefined research queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barloom.research import (
    backtests,
    factors,
    market,
    risk,
    rollups,
    similarity,
    walk_forward,
)
from barloom.research.returns import build_recent_return_vectors
from barloom.screens import trend
from barloom.sources.dataset import daily_bars, hourly_bars, securities


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into adjusted weekly and monthly bars."""
    return rollups.resample(daily_bars(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trading turnover by exchange and security type, with subtotals."""
    return rollups.compute_monthly_turnover(
        daily_bars(spark, data_dir), securities(spark, data_dir)
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution by hour of the trading day."""
    return rollups.compute_volume_profile(hourly_bars(spark, data_dir))


def hourly_daily_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hourly bar to the daily trend indicators known before its session, avoiding look-ahead bias."""
    return rollups.with_daily_context(
        hourly_bars(spark, data_dir), daily_bars(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, new highs and lows, and the share above the 200-bar SMA."""
    return market.breadth(daily_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers among liquid securities."""
    return market.find_top_movers(daily_bars(spark, data_dir))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cross-sectional return quantiles for each day."""
    return market.compute_return_quantiles(daily_bars(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily equal-weight index for each security type, including delisted constituents."""
    return market.build_equal_weight_indexes(
        daily_bars(spark, data_dir), securities(spark, data_dir)
    )


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much annual market returns are overstated by including only currently listed securities."""
    return market.compute_survivorship_bias(
        daily_bars(spark, data_dir), securities(spark, data_dir)
    )


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily deciles of 120-bar momentum and each decile's mean 20-bar forward return."""
    return market.compute_momentum_deciles(daily_bars(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return, volatility and maximum drawdown over its full history."""
    return risk.compute_risk_summary(daily_bars(spark, data_dir))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol's one-day value at risk and expected shortfall, estimated daily from the trailing year."""
    return risk.value_at_risk(daily_bars(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best moving-average rule on prior data and test it out of sample, quarter by quarter."""
    return walk_forward.backtest(daily_bars(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 60-bar beta, alpha and correlation against the benchmark."""
    return risk.compute_rolling_beta(daily_bars(spark, data_dir))


def strong_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an equal-weight portfolio of trend screen matches, rebalanced monthly, against the benchmark."""
    return backtests.backtest_trend_portfolio(
        daily_bars(spark, data_dir), securities(spark, data_dir)
    )


def cross_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades from buying at each golden cross and selling at the next death cross."""
    return backtests.backtest_crossovers(daily_bars(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades from a 20-bar breakout entry with a trailing stop of three average true ranges."""
    return backtests.backtest_trailing_stop(daily_bars(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 5-, 20- and 60-bar forward returns per signal, with all bars as the baseline."""
    return backtests.summarize_forward_returns(daily_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers across the market over the last 120 trading days."""
    return similarity.find_correlated_peers(daily_bars(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities linked directly or transitively by high correlation to identify redundant exposure."""
    return similarity.cluster_by_correlation(daily_bars(spark, data_dir))


def similar_charts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors based on its last 60 prices."""
    return similarity.find_similar_charts(daily_bars(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the leading market factor over the last 120 trading days."""
    return factors.compute_leading_factor(
        build_recent_return_vectors(daily_bars(spark, data_dir))
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio weights that give each trend screen match an equal risk contribution."""
    bars = daily_bars(spark, data_dir)
    matches = trend.matches(bars, securities(spark, data_dir))
    return factors.compute_risk_parity_weights(
        build_recent_return_vectors(bars).join(matches, "symbol", "left_semi")
    )
