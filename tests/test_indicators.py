"""Tests for indicator values, invariants and query plans, and for the views and table built on them."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from barloom.indicators import queries
from barloom.indicators.latest import latest_indicators
from barloom.indicators.sets import Lookbacks, daily_indicators, exponential_averages
from barloom.quality.audits import find_rule_violations
from barloom.screens.queries import oversold_screen
from barloom.settings import DAILY
from barloom.sources.store import Layout, Store
from tests.support import (
    LAST_DAY,
    assert_same_rows,
    count_nodes,
    daily_series,
    get_executed_plan,
    random_walk,
    table,
    collect_sorted_tuples,
)


def compute_indicators(
    spark, indicators, prices, *lookbacks, **overrides
) -> pd.DataFrame:
    bars = table(spark, DAILY.table, daily_series("A", prices, **overrides))
    return (
        indicators(bars, *lookbacks).toPandas().sort_values("date", ignore_index=True)
    )


def test_indicators_match_expected_values_with_three_bar_lookbacks(spark):
    rows = [
        bar | {"volume": 100 * (n + 1)}
        for n, bar in enumerate(daily_series("A", [10, 11, 10.5, 10.5, 12]))
    ]
    windows = {
        "sma": (3,),
        "roc": (3,),
        "rsi": 3,
        "bollinger": 3,
        "atr": 3,
        "stochastic": 3,
        "volume": 3,
    }
    lookbacks = Lookbacks(**windows, ema=(3,), macd_fast=2, macd_slow=3, macd_signal=2)
    bars = table(spark, DAILY.table, rows)
    joined = daily_indicators(bars, lookbacks).join(
        exponential_averages(bars, lookbacks).drop("adj_close"), DAILY.key
    )
    result = joined.toPandas().sort_values("date")
    expected = {
        "sma_3": [None, None, 10.5, 10.666667, 11],
        "bb_upper": [None, None, 11.5, 11.244017, 12.732051],
        "roc_3": [None, None, None, 5, 9.090909],
        "rsi_3": [100, 100, 66.666667, 66.666667, 75],
        "atr_3": [2, 2, 2, 2, 2.166667],
        "stoch_k": [50, 66.666667, 50, 40, 71.428571],
        "stoch_d": [50, 58.333333, 55.555556, 52.222222, 53.809524],
        "vol_sma_3": [100, 150, 200, 300, 400],
        "obv": [0, 200, -100, -100, 400],
        "ema_3": [10, 10.666667, 10.571429, 10.533333, 11.290323],
        "macd": [0, 0.083333, 0.005495, -0.008333, 0.222074],
        "macd_signal": [0, 0.0625, 0.023035, 0.001861, 0.149276],
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            result[name], np.array(values, dtype=float), atol=1e-6, err_msg=name
        )


def test_halted_stock_has_exact_averages_and_no_signals(spark):
    result = compute_indicators(
        spark,
        daily_indicators,
        [10.1] * 230 + [None] + [10.1] * 30,
        high=10.1,
        low=10.1,
    )[200:]
    assert (
        result[["sma_20", "sma_50", "sma_200", "bb_upper", "bb_lower"]] == 10.1
    ).all(axis=None)
    assert not result[["golden_cross", "death_cross", "above_sma_200"]].any(axis=None)
    assert result[["stoch_k", "bb_pctb"]].isna().all(axis=None)
    assert (result[["rsi_14", "atr_14", "obv", "bb_bandwidth"]] == [100, 0, 0, 0]).all(
        axis=None
    )


def test_crossover_flags_are_null_during_sma_warmup(spark):
    result = compute_indicators(spark, daily_indicators, range(1, 202))
    assert list(result["golden_cross"][198:]) == [None, None, False]
    assert list(result["death_cross"][198:]) == [None, False, False]


def test_sma_precision_is_unaffected_by_large_prices_outside_window(spark):
    prices = np.geomspace(1e13, 0.01, 900)
    expected = np.lib.stride_tricks.sliding_window_view(prices, 50).mean(axis=1)
    np.testing.assert_allclose(
        compute_indicators(spark, daily_indicators, prices)["sma_50"][49:],
        expected,
        rtol=1e-13,
    )


def test_ema_matches_pandas_on_long_series(spark):
    prices = random_walk(7000, seed=0, noise=0.005)
    result = compute_indicators(spark, exponential_averages, prices)
    for span in (12, 26, 50, 200):
        np.testing.assert_allclose(
            result[f"ema_{span}"], pd.Series(prices).ewm(span=span).mean(), rtol=1e-8
        )


def test_ema_treats_null_price_as_zero_unless_entire_window_is_null(spark):
    result = compute_indicators(
        spark, exponential_averages, [4, None, 6] + [None] * 30, Lookbacks(ema=(1, 3))
    )
    np.testing.assert_allclose(result["ema_3"][:3], [4, 4 / 3, 4])
    np.testing.assert_allclose(result["ema_1"][:3], [4, 0, 6])
    assert list(result["ema_3"][-2:].isna()) == [False, True]


def test_indicators_are_independent_of_future_bars_and_other_symbols(spark):
    rows = daily_series("A", random_walk(400, seed=1))
    baseline = daily_indicators(table(spark, DAILY.table, rows[:300]))
    extended = daily_indicators(
        table(
            spark, DAILY.table, daily_series("B", random_walk(400, seed=2)) + rows[::-1]
        )
    )
    assert collect_sorted_tuples(extended)[:300] == collect_sorted_tuples(baseline)


def test_lookbacks_must_be_positive():
    with pytest.raises(ValueError):
        Lookbacks(sma=(20, 0))


@pytest.mark.parametrize("indicators", [daily_indicators, exponential_averages])
def test_indicator_plan_has_one_shuffle_one_sort_and_symbol_filter_pushdown(
    spark, store, indicators
):
    store.bars(DAILY).replace(table(spark, DAILY.table, daily_series("A", [1, 2])))
    result = indicators(store.read(DAILY.table))
    assert (count_nodes(result, "Exchange"), count_nodes(result, "Sort")) == (1, 1)
    assert count_nodes(result, "Window") <= 6
    assert "Python" not in get_executed_plan(result)
    assert "EqualTo(symbol,A)" in get_executed_plan(result.where("symbol = 'A'"))
    assert count_nodes(result.select("symbol", "adj_close"), "Window") == 0


def test_macd_latest_prunes_buckets_for_single_symbol(spark, tmp_path):
    store = Store(spark, str(tmp_path), Layout(buckets=4))
    store.bars(DAILY).replace(
        table(
            spark, DAILY.table, [daily_series(symbol, [1])[0] for symbol in "ABCDEFGH"]
        )
    )
    result = queries.macd_latest(spark, store.path, symbol="B")
    assert collect_sorted_tuples(result, "symbol", "date") == [("B", LAST_DAY)]
    assert len(result.inputFiles()) == 1 < len(store.read(DAILY.table).inputFiles())


def test_latest_indicators_match_full_history_computation(spark):
    prices = list(random_walk(900, seed=8))
    prices[555], prices[-1] = 1e9, None
    bars = table(
        spark,
        DAILY.table,
        daily_series("A", prices) + daily_series("B", random_walk(201, seed=9)),
    )
    full = daily_indicators(bars).join(
        exponential_averages(bars).drop("adj_close"), DAILY.key
    )
    latest = latest_indicators(bars).drop("n_bars")
    assert_same_rows(
        latest.toArrow(),
        full.where(col("date") == LAST_DAY).select(*latest.columns).toArrow(),
        1e-13,
    )
