"""Indicator definitions, expressed as steps for ``operators.series.apply_calculations``.

Lookbacks are measured in rows per symbol and include the current row. Simple moving averages and
rates of change are null until their window is full; the other indicators use partial windows.
Division by zero returns null.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.numbers import double
from barloom.operators.moments import trailing_moments
from barloom.operators.series import (
    BY_DATE,
    BY_HOUR,
    Series,
    Steps,
    apply_calculations,
    merge_steps,
)
from barloom.operators.trailing import trailing_max, trailing_min, trailing_sum

# Multiplier that adjusts a raw price for splits and dividends.
ADJUSTMENT_FACTOR = "try_divide(adj_close, close)"

# EMA windows are truncated to this many spans; older rows would have a combined weight below 3e-9.
EMA_LOOKBACK_SPANS = 10


@dataclass(frozen=True)
class IndicatorFormulas:
    """Indicator formulas for one bar interval. ``price`` is a column; ``high`` and ``low`` are SQL expressions."""

    series: Series
    price: str
    high: str
    low: str

    def apply(self, bars: DataFrame, *calculations: Steps) -> DataFrame:
        """Repartition the bars by symbol and add the given indicators."""
        return apply_calculations(self.series.spread(bars), *calculations)

    @property
    def _bar_no(self) -> dict[str, str]:
        return {"_bar_no": f"row_number() {self.series.ordered}"}

    @property
    def _previous(self) -> dict[str, str]:
        return {"_previous": self.series.lag(self.price)}

    def sma(self, length: int) -> Steps:
        """Compute ``sma_<length>``, the simple moving average of the non-null prices.

        If all prices in the window are equal, the result is exactly that price. Floating-point
        error would otherwise cause spurious crossovers for a halted stock.
        """
        series, price = self.series, self.price
        rolling_sum = trailing_sum(series, price, length, "price_sum")
        helper_steps = [
            {
                **self._bar_no,
                "_priced": f"count({price}) {series.so_far}",
                "_held": f"lag({price}) IGNORE NULLS {series.ordered}",
            },
            {
                "_unchanged": f"_priced + 1 - max(if({price} <> _held, _priced, 1)) {series.so_far}"
            },
        ]
        count_col = f"_priced_{length}"
        count_steps = [
            {},
            {count_col: f"_priced - {series.lag('_priced', length, '0')}"},
        ]
        mean_expr = f"""CASE WHEN _bar_no < {length} OR {count_col} = 0 THEN NULL
                        WHEN _unchanged >= {count_col} THEN coalesce({price}, _held)
                        ELSE {rolling_sum.value} / {count_col} END"""
        return [
            *merge_steps(rolling_sum.blocks, helper_steps, count_steps),
            {f"sma_{length}": mean_expr},
        ]

    def trend(self, fast: int = 50, slow: int = 200) -> Steps:
        """Compute the fast and slow SMAs and their ``trend_flags``."""
        return [
            *merge_steps(self.sma(fast), self.sma(slow)),
            *self.trend_flags(fast, slow),
        ]

    def trend_flags(self, fast: int = 50, slow: int = 200) -> Steps:
        """Compute ``golden_cross``, ``death_cross`` and ``above_sma_<slow>`` from existing SMA columns.

        The flags follow SQL's three-valued logic: null means there is not enough data yet.
        """
        sma_diff = f"sma_{fast} - sma_{slow}"
        flags = {
            "golden_cross": f"{sma_diff} > 0 AND {self.series.lag(sma_diff)} <= 0",
            "death_cross": f"{sma_diff} < 0 AND {self.series.lag(sma_diff)} >= 0",
            f"above_sma_{slow}": f"{self.price} > sma_{slow}",
        }
        return [flags]

    def bar_return(self, output_col: str = "ret_1d") -> Steps:
        """Compute the simple return since the previous row, as a fraction."""
        return [
            self._previous,
            {output_col: f"try_divide({self.price}, _previous) - 1"},
        ]

    def roc(self, length: int) -> Steps:
        """Compute ``roc_<length>``, the percentage rate of change over ``length`` rows."""
        return [
            {
                f"roc_{length}": f"100 * (try_divide({self.price}, {self.series.lag(self.price, length)}) - 1)"
            }
        ]

    def price_range(self, length: int = 252) -> Steps:
        """Compute ``hi_<length>`` and ``lo_<length>``, the rolling maximum and minimum closing price."""
        rolling_max = trailing_max(self.series, self.price, length, "price_max")
        rolling_min = trailing_min(self.series, self.price, length, "price_min")
        return [
            *merge_steps(rolling_max.blocks, rolling_min.blocks),
            {f"hi_{length}": rolling_max.value, f"lo_{length}": rolling_min.value},
        ]

    def prior_range(self, length: int = 252) -> Steps:
        """Compute ``prior_high`` and ``prior_low`` over the preceding ``length`` rows; null if there are fewer."""
        lagged_exprs = {
            name: f"if(_bar_no > {length}, {self.series.lag(f'{prefix}_{length}')}, NULL)"
            for name, prefix in (("prior_high", "hi"), ("prior_low", "lo"))
        }
        return [*merge_steps(self.price_range(length), [self._bar_no]), lagged_exprs]

    def rsi(self, length: int = 14) -> Steps:
        """Compute Cutler's ``rsi_<length>``: gains as a percentage of gains plus losses, or 100 with no losses."""
        frame = self.series.last(length)
        gains_col = f"_gains_{length}"
        losses_col = f"_losses_{length}"
        return [
            self._previous,
            {
                gains_col: f"sum(greatest({self.price} - _previous, 0D)) {frame}",
                losses_col: f"sum(greatest(_previous - {self.price}, 0D)) {frame}",
            },
            {
                f"rsi_{length}": f"if({losses_col} = 0, 100D, 100 * ({gains_col} / ({gains_col} + {losses_col})))"
            },
        ]

    def bollinger(self, length: int = 20, width: float = 2) -> Steps:
        """Compute Bollinger Bands ``width`` sample standard deviations from the SMA, plus %B and bandwidth."""
        moments = trailing_moments(self.series, [self.price], length)
        variance = f"try_divide({moments.products[self.price, self.price]}, {moments.count} - 1)"
        sma_col = f"sma_{length}"
        band_offset = f"{double(width)} * sqrt({variance})"
        return [
            *merge_steps(self.sma(length), moments.blocks),
            {
                "bb_mid": sma_col,
                "bb_upper": f"{sma_col} + {band_offset}",
                "bb_lower": f"{sma_col} - {band_offset}",
            },
            {
                "bb_pctb": f"try_divide({self.price} - bb_lower, bb_upper - bb_lower)",
                "bb_bandwidth": "try_divide(bb_upper - bb_lower, bb_mid)",
            },
        ]

    def true_range(self) -> Steps:
        """Compute ``true_range``, the high-low range extended to include the previous close."""
        high = self.high
        low = self.low
        prev_close = self.series.lag(self.price)
        return [
            {
                "true_range": f"greatest({high} - {low}, abs({high} - {prev_close}), abs({low} - {prev_close}))"
            }
        ]

    def atr(self, length: int = 14) -> Steps:
        """Compute ``true_range`` and its simple moving average, ``atr_<length>``."""
        return [
            *self.true_range(),
            {f"atr_{length}": f"avg(true_range) {self.series.last(length)}"},
        ]

    def stochastic(self, length: int = 14, smoothing: int = 3) -> Steps:
        """Compute ``stoch_k``, the close's position in the rolling range (0 to 100), and its SMA ``stoch_d``.

        %K is null when the range is zero, and 0 when the price or the range is null.
        """
        frame = self.series.last(length)
        raw_k = f"try_divide(100 * ({self.price} - _lowest), _highest - _lowest)"
        clamped_k = f"if(_highest = _lowest, NULL, least(greatest({raw_k}, 0D), 100D))"
        return [
            {"_high": self.high, "_low": self.low},
            {"_highest": f"max(_high) {frame}", "_lowest": f"min(_low) {frame}"},
            {
                "stoch_k": clamped_k,
                "stoch_d": f"avg({clamped_k}) {self.series.last(smoothing)}",
            },
        ]

    def volume_mean(self, length: int = 20) -> Steps:
        """Compute ``vol_sma_<length>``, the moving average of the non-null, unadjusted volumes."""
        return [{f"vol_sma_{length}": f"avg(volume) {self.series.last(length)}"}]

    def obv(self) -> Steps:
        """Compute ``obv``, the cumulative up-bar volume minus down-bar volume; null on 64-bit overflow."""
        signed_volume = f"CASE WHEN {self.price} > _previous THEN volume WHEN {self.price} < _previous THEN -volume END"
        return [
            self._previous,
            {"obv": f"try_sum(coalesce({signed_volume}, 0)) {self.series.so_far}"},
        ]

    def ema(self, span: int, lookback_spans: int = EMA_LOOKBACK_SPANS) -> Steps:
        """Compute ``ema_<span>``, the exponential moving average of the price."""
        return self._exponential_mean(
            self.price, "price", span, lookback_spans, f"ema_{span}"
        )

    def macd(
        self,
        fast: int = 12,
        slow: int = 26,
        signal: int = 9,
        lookback_spans: int = EMA_LOOKBACK_SPANS,
    ) -> Steps:
        """Compute the fast and slow EMAs and their ``macd_lines``."""
        ema_steps = merge_steps(
            self.ema(fast, lookback_spans), self.ema(slow, lookback_spans)
        )
        return [*ema_steps, *self.macd_lines(fast, slow, signal, lookback_spans)]

    def macd_lines(
        self,
        fast: int = 12,
        slow: int = 26,
        signal: int = 9,
        lookback_spans: int = EMA_LOOKBACK_SPANS,
    ) -> Steps:
        """Compute ``macd`` (fast minus slow), its EMA ``macd_signal``, and ``macd_hist`` from existing EMA columns."""
        macd_expr = f"(ema_{fast} - ema_{slow})"
        signal_steps = self._exponential_mean(
            macd_expr, "macd", signal, lookback_spans, "macd_signal"
        )
        return [
            *signal_steps,
            {"macd": macd_expr, "macd_hist": f"{macd_expr} - macd_signal"},
        ]

    def _exponential_mean(
        self,
        value_expr: str,
        label: str,
        span: int,
        lookback_spans: int,
        output_col: str,
    ) -> Steps:
        """Compute the exponentially weighted mean of up to ``lookback_spans * span`` trailing values.

        Nulls are treated as 0 and keep their weight; the result is null only if the entire window is null.
        """
        length = lookback_spans * span
        decay = (span - 1) / (span + 1)
        weighted_sum = trailing_sum(self.series, value_expr, length, output_col, decay)
        # The weights are a geometric series, whose sum is a constant once the window is full.
        warmup_factor = (
            f"-expm1(_bar_no * {double(math.log(decay))})" if decay else "1D"
        )
        total_weight = f"if(_bar_no < {length}, {warmup_factor}, {double(1 - decay**length)}) / {double(1 - decay)}"
        count_col = f"_known_{label}"
        count_steps = [
            {**self._bar_no, count_col: f"count({value_expr}) {self.series.so_far}"}
        ]
        mean_expr = f"if({count_col} > {self.series.lag(count_col, length, '0')}, {weighted_sum.value} / ({total_weight}), NULL)"
        return [*merge_steps(weighted_sum.blocks, count_steps), {output_col: mean_expr}]


DAILY_FORMULAS = IndicatorFormulas(
    BY_DATE,
    "adj_close",
    f"(high * {ADJUSTMENT_FACTOR})",
    f"(low * {ADJUSTMENT_FACTOR})",
)
HOURLY_FORMULAS = IndicatorFormulas(BY_HOUR, "close", "high", "low")
