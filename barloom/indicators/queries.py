"""Predefined indicator queries over a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.indicators import signals
from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.indicators.latest import latest_macd
from barloom.indicators.sets import DEFAULT_LOOKBACKS, Lookbacks
from barloom.indicators.wilder import recursive_indicators
from barloom.loading.loads import Landing, plan_refresh
from barloom.operators.series import Steps
from barloom.settings import AS_OF, DAILY
from barloom.sources.dataset import (
    daily_bars,
    read_table,
    securities,
    create_working_copy,
)
from barloom.sources.scratch import new_output_path, written

log = logging.getLogger(__name__)


def _select_daily_indicators(
    spark: SparkSession, data_dir: str, calculations: list[Steps], *columns: str
) -> DataFrame:
    return DAILY_FORMULAS.apply(daily_bars(spark, data_dir), *calculations).selectExpr(
        "symbol", "date", *columns
    )


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split- and dividend-adjusted daily bars with a row number per symbol."""
    return signals.adjusted_bars(daily_bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-, 50- and 200-bar simple moving averages with trend and crossover flags."""
    columns = (
        "sma_20",
        "sma_50",
        "sma_200",
        "above_sma_200",
        "golden_cross",
        "death_cross",
    )
    return _select_daily_indicators(
        spark, data_dir, [DAILY_FORMULAS.sma(20), DAILY_FORMULAS.trend()], *columns
    )


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily return, the rates of change over 20, 60 and 120 bars, and the 52-week range."""
    calculations = [
        DAILY_FORMULAS.bar_return(),
        *map(DAILY_FORMULAS.roc, DEFAULT_LOOKBACKS.roc),
        DAILY_FORMULAS.price_range(),
    ]
    return _select_daily_indicators(
        spark,
        data_dir,
        calculations,
        "ret_1d",
        "roc_20",
        "roc_60",
        "roc_120",
        "hi_252",
        "lo_252",
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Cutler's 14-bar relative strength index."""
    return _select_daily_indicators(spark, data_dir, [DAILY_FORMULAS.rsi()], "rsi_14")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20-bar Bollinger Bands at two standard deviations, with %B and bandwidth."""
    columns = ("bb_mid", "bb_upper", "bb_lower", "bb_pctb", "bb_bandwidth")
    return _select_daily_indicators(
        spark, data_dir, [DAILY_FORMULAS.bollinger()], *columns
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true range and its 14-bar moving average, using adjusted prices."""
    return _select_daily_indicators(
        spark, data_dir, [DAILY_FORMULAS.atr()], "true_range", "atr_14"
    )


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-bar %K and its 3-bar moving average %D, using adjusted prices."""
    return _select_daily_indicators(
        spark, data_dir, [DAILY_FORMULAS.stochastic()], "stoch_k", "stoch_d"
    )


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-bar average volume and on-balance volume."""
    return _select_daily_indicators(
        spark,
        data_dir,
        [DAILY_FORMULAS.volume_mean(), DAILY_FORMULAS.obv()],
        "vol_sma_20",
        "obv",
    )


def wilder_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RSI, ATR and EMA using their standard recursive definitions."""
    return recursive_indicators(daily_bars(spark, data_dir))


def cross_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical golden and death crosses for every symbol."""
    return signals.find_sma_crosses(daily_bars(spark, data_dir))


def oscillator_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as overbought, oversold or neutral, and add the sign of its MACD histogram."""
    return signals.label_oscillator_zones(daily_bars(spark, data_dir))


def macd_latest(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the latest 20 MACD values per symbol, optionally filtered to one symbol."""
    return latest_macd(daily_bars(spark, data_dir, symbol))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all MACD signal line crossovers."""
    return signals.find_macd_crosses(daily_bars(spark, data_dir))


def breakout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that close at a new 52-week high on more than twice the average volume."""
    return signals.find_breakouts(daily_bars(spark, data_dir))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's streaks of consecutive bars that meet the trend screen's daily condition."""
    return signals.find_uptrend_streaks(daily_bars(spark, data_dir))
