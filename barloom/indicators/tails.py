"""NumPy implementation of ``latest.anchored_indicators``: one row per series, in one pass over its sorted bars.

The definitions match ``formulas``. Window functions would evaluate each indicator for hundreds of bars
per symbol when only the latest value is needed.
"""

import math

import numpy as np
import pandas as pd

from barloom.indicators.sets import DEFAULT_LOOKBACKS
from barloom.operators.trailing import choose_block_lengths

SUMMARY_SCHEMA = """symbol string, day int, n_bars long, adj_close double, rsi_14 double, obv long,
    sma_50 double, sma_200 double, gap_before double, macd double, macd_signal double,
    anchor_day int, anchor_bars long, anchor_obv long"""

_FAST = DEFAULT_LOOKBACKS.macd_fast
_SLOW = DEFAULT_LOOKBACKS.macd_slow
_SIGNAL = DEFAULT_LOOKBACKS.macd_signal
_REACH = DEFAULT_LOOKBACKS.ema_reach
_LEAD_IN = DEFAULT_LOOKBACKS.macd_lead_in
_RSI = DEFAULT_LOOKBACKS.rsi
_EMA_BLOCK_LENGTHS = {
    span: choose_block_lengths(_REACH * span) for span in (_FAST, _SLOW, _SIGNAL)
}
_SERIES_PER_MATRIX = 256


def summarize(bars: pd.DataFrame) -> pd.DataFrame:
    """Return one ``SUMMARY_SCHEMA`` row per symbol.

    ``bars`` must hold complete series sorted by ``symbol`` and ``day``, with null ``volume`` replaced by 0.
    """
    symbols = bars["symbol"].to_numpy()
    days = bars["day"].to_numpy()
    prices = bars["adj_close"].to_numpy(float)
    first_idx = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    last_idx = np.append(first_idx[1:], len(bars)) - 1
    anchor_idx = np.maximum(last_idx - _LEAD_IN, first_idx)
    obv = _on_balance_volume(
        prices,
        bars["volume"].to_numpy(np.int64),
        first_idx.repeat(last_idx - first_idx + 1),
    )
    batches = (
        slice(start, start + _SERIES_PER_MATRIX)
        for start in range(0, len(first_idx), _SERIES_PER_MATRIX)
    )
    return pd.concat(
        (
            _price_indicators(prices, first_idx[batch], last_idx[batch])
            for batch in batches
        ),
        ignore_index=True,
    ).assign(
        symbol=symbols[last_idx],
        day=days[last_idx],
        n_bars=last_idx - first_idx + 1,
        obv=obv[last_idx],
        anchor_day=days[anchor_idx],
        anchor_bars=anchor_idx - first_idx + 1,
        anchor_obv=obv[anchor_idx],
    )


def _on_balance_volume(
    prices: np.ndarray, volumes: np.ndarray, first_idx: np.ndarray
) -> pd.arrays.IntegerArray:
    """Compute each bar's OBV from the start of its series at ``first_idx``; null from the first int64 overflow."""
    prev_prices = np.where(
        first_idx == np.arange(len(first_idx)), np.nan, np.roll(prices, 1)
    )
    signed_volumes = volumes * (prices > prev_prices) - volumes * (prices < prev_prices)
    totals = signed_volumes.cumsum()
    totals -= totals[first_idx]
    # An addition has overflowed if the result's sign differs from that of both operands.
    overflow_counts = (
        (((totals - signed_volumes) ^ totals) & (signed_volumes ^ totals)) < 0
    ).cumsum()
    return pd.arrays.IntegerArray(totals, overflow_counts > overflow_counts[first_idx])


def _price_indicators(
    prices: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
) -> pd.DataFrame:
    """Compute the latest price indicators using a matrix with one row per series, latest price first."""
    indices = last_idx[:, None] - np.arange(_LEAD_IN + 1)
    bar_no = indices - first_idx[:, None] + 1
    recent_prices = np.where(bar_no > 0, prices.take(indices, mode="clip"), np.nan)
    price_changes = recent_prices[:, :_RSI] - recent_prices[:, 1 : _RSI + 1]
    gains = np.fmax(price_changes, 0).sum(axis=1)
    losses = np.fmax(-price_changes, 0).sum(axis=1)
    fast_ema, slow_ema = (
        _latest_emas(recent_prices, bar_no, span, _REACH * _SIGNAL)
        for span in (_FAST, _SLOW)
    )
    lagged_inputs = recent_prices[:, 1:], bar_no[:, 1:]
    return pd.DataFrame(
        {
            "adj_close": recent_prices[:, 0],
            "rsi_14": 100
            * np.divide(
                gains, gains + losses, out=np.ones(len(gains)), where=losses != 0
            ),
            "sma_50": _mean(recent_prices, bar_no, 50),
            "sma_200": _mean(recent_prices, bar_no, 200),
            "gap_before": _mean(*lagged_inputs, 50) - _mean(*lagged_inputs, 200),
            "macd": (fast_ema - slow_ema)[:, 0],
            "macd_signal": _latest_emas(fast_ema - slow_ema, bar_no, _SIGNAL, 1)[:, 0],
        }
    )


def _mean(recent_prices: np.ndarray, bar_no: np.ndarray, length: int) -> np.ndarray:
    """Return the latest SMA per series. If all prices in the window are equal, return exactly that price."""
    window = recent_prices[:, :length]
    low = np.fmin.reduce(window, axis=1)
    high = np.fmax.reduce(window, axis=1)
    mean = np.nansum(window, axis=1) / np.maximum((~np.isnan(window)).sum(axis=1), 1)
    return np.where(bar_no[:, 0] < length, np.nan, np.where(low < high, mean, low))


def _latest_emas(
    recent_values: np.ndarray, bar_no: np.ndarray, span: int, count: int
) -> np.ndarray:
    """Return the latest ``count`` EMAs per series. Nulls are treated as 0 unless the entire window is null.

    Values are summed in the same blocks as ``trailing_sum`` so that floating-point rounding matches the views.
    """
    length = _REACH * span
    decay = (span - 1) / (span + 1)
    not_null = ~np.isnan(recent_values)
    filled_values = weighted_sums = np.where(not_null, recent_values, 0)
    for prev_block_length, block_length in zip(
        [1, *_EMA_BLOCK_LENGTHS[span]], _EMA_BLOCK_LENGTHS[span]
    ):
        aligned_length, width = (
            block_length - block_length % prev_block_length,
            count + length - block_length,
        )
        terms = [
            (weighted_sums, n) for n in range(0, aligned_length, prev_block_length)
        ] + [(filled_values, n) for n in range(aligned_length, block_length)]
        weighted_sums = sum(
            decay**lag * term[:, lag : lag + width] for term, lag in terms
        )
    warmup_factors = [-math.expm1(n * math.log(decay)) for n in range(1, length)] + [
        1 - decay**length
    ]
    emas = weighted_sums / (
        np.take(warmup_factors, bar_no[:, :count] - 1, mode="clip") / (1 - decay)
    )
    non_null_counts = np.pad(not_null.cumsum(axis=1), ((0, 0), (1, 0)))
    return np.where(
        non_null_counts[:, length : length + count] > non_null_counts[:, :count],
        emas,
        np.nan,
    )
