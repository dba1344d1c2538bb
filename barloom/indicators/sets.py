"""The two published indicator sets: window indicators, and exponential moving averages with MACD."""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame

from barloom.indicators.formulas import (
    EMA_LOOKBACK_SPANS,
    DAILY_FORMULAS,
    HOURLY_FORMULAS,
    IndicatorFormulas,
)
from barloom.operators.series import (
    BY_HOUR,
    Series,
    Steps,
    apply_calculations,
    merge_steps,
)
from barloom.operators.slicing import calculate_sliced


@dataclass(frozen=True)
class Lookbacks:
    """Indicator lookback periods in bars. Output column names include the period, as in ``rsi_14``."""

    sma: tuple[int, ...] = (20, 50, 200)
    trend_fast: int = 50
    trend_slow: int = 200
    rsi: int = 14
    roc: tuple[int, ...] = (20, 60, 120)
    bollinger: int = 20
    bollinger_width: float = 2
    atr: int = 14
    stochastic: int = 14
    stochastic_smoothing: int = 3
    volume: int = 20
    price_range: int = 252
    ema: tuple[int, ...] = (12, 26, 50, 200)
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    ema_reach: int = EMA_LOOKBACK_SPANS

    def __post_init__(self) -> None:
        for setting in astuple(self):
            if any(
                length <= 0
                for length in (setting if isinstance(setting, tuple) else (setting,))
            ):
                raise ValueError(f"lookbacks must be positive, not {setting}")

    @property
    def lead_in(self) -> int:
        """Number of preceding rows the window indicators need, excluding on-balance volume."""
        return max(
            *self.sma,
            *self.roc,
            self.trend_fast,
            self.trend_slow,
            self.price_range,
            self.short_lead_in,
        )

    @property
    def short_lead_in(self) -> int:
        """Number of preceding rows needed when the ``long_steps`` columns are already computed."""
        return max(
            self.rsi,
            self.bollinger,
            self.atr,
            self.stochastic + self.stochastic_smoothing,
            self.volume,
        )

    @property
    def signal_lead_in(self) -> int:
        """Number of preceding MACD values needed to compute the signal line."""
        return self.ema_reach * self.macd_signal

    @property
    def macd_lead_in(self) -> int:
        """Number of preceding prices needed to compute the MACD signal line."""
        return (
            self.ema_reach * max(self.macd_fast, self.macd_slow) + self.signal_lead_in
        )

    def long_steps(self, formulas: IndicatorFormulas) -> Steps:
        """Build the steps for the window indicators with long lookbacks."""
        return merge_steps(
            *map(formulas.sma, (*self.sma, self.trend_fast, self.trend_slow)),
            *map(formulas.roc, self.roc),
            formulas.obv(),
            formulas.price_range(self.price_range),
        )

    def window_steps(
        self, formulas: IndicatorFormulas, return_col: str = "ret_1d"
    ) -> Steps:
        """Build the steps for all window indicators."""
        return merge_steps(
            self.long_steps(formulas),
            formulas.trend(self.trend_fast, self.trend_slow),
            formulas.rsi(self.rsi),
            formulas.bar_return(return_col),
            formulas.bollinger(self.bollinger, self.bollinger_width),
            formulas.atr(self.atr),
            formulas.stochastic(self.stochastic, self.stochastic_smoothing),
            formulas.volume_mean(self.volume),
        )

    def window_columns(self, return_col: str = "ret_1d") -> list[str]:
        return [
            *(f"sma_{length}" for length in self.sma),
            f"rsi_{self.rsi}",
            *(f"roc_{length}" for length in self.roc),
            return_col,
            *("bb_mid", "bb_upper", "bb_lower", "bb_pctb", "bb_bandwidth"),
            f"atr_{self.atr}",
            *("stoch_k", "stoch_d"),
            *(f"vol_sma_{self.volume}", "obv"),
            *(f"hi_{self.price_range}", f"lo_{self.price_range}"),
            *("golden_cross", "death_cross", f"above_sma_{self.trend_slow}"),
        ]

    def macd_steps(self, formulas: IndicatorFormulas) -> Steps:
        return formulas.macd(
            self.macd_fast, self.macd_slow, self.macd_signal, self.ema_reach
        )


DEFAULT_LOOKBACKS = Lookbacks()
# The daily bar columns used as indicator inputs.
INPUT_COLUMNS = ("high", "low", "close", "adj_close", "volume")
MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")


def _repartition_by_symbol(bars: DataFrame, shared: bool) -> DataFrame:
    """Repartition daily bars by symbol. The task count scales with data size, so one symbol uses one task.

    Spark reuses a shuffle only if it has the same columns. With ``shared``, sorting by every input column
    prevents column pruning, so the shuffle is identical for both indicator sets whatever a query selects.
    """
    partitioned_df = bars.repartition("symbol")
    return (
        partitioned_df.sortWithinPartitions("symbol", "date", *INPUT_COLUMNS)
        if shared
        else partitioned_df
    )


def daily_indicators(
    bars: DataFrame, lookbacks: Lookbacks = DEFAULT_LOOKBACKS, shared: bool = False
) -> DataFrame:
    """Compute the window indicators for each daily bar using adjusted prices."""
    indicators_df = apply_calculations(
        _repartition_by_symbol(bars, shared), lookbacks.window_steps(DAILY_FORMULAS)
    )
    return indicators_df.selectExpr(
        "symbol", "date", "adj_close", "volume", *lookbacks.window_columns()
    )


def hourly_indicators(
    bars: DataFrame,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
    max_series_length: int | None = None,
) -> DataFrame:
    """Compute the window indicators for each hourly bar using unadjusted prices. Windows span trading sessions.

    If ``max_series_length`` is not provided, the bars are counted first.
    """

    def build_steps(series: Series) -> Steps:
        return lookbacks.window_steps(replace(HOURLY_FORMULAS, series=series), "ret_1h")

    indicators_df = calculate_sliced(
        bars,
        BY_HOUR,
        build_steps,
        before=lookbacks.lead_in,
        running=["obv"],
        longest=max_series_length,
    )
    return indicators_df.selectExpr(
        "symbol", "ts", "close", "volume", *lookbacks.window_columns("ret_1h")
    )


def exponential_averages(
    bars: DataFrame, lookbacks: Lookbacks = DEFAULT_LOOKBACKS, shared: bool = False
) -> DataFrame:
    """Compute the exponential moving averages and MACD for each daily bar."""
    ema_calculations = [
        DAILY_FORMULAS.ema(span, lookbacks.ema_reach) for span in lookbacks.ema
    ]
    indicators_df = apply_calculations(
        _repartition_by_symbol(bars, shared),
        *ema_calculations,
        lookbacks.macd_steps(DAILY_FORMULAS),
    )
    return indicators_df.selectExpr(
        "symbol",
        "date",
        "adj_close",
        *(f"ema_{span}" for span in lookbacks.ema),
        *MACD_COLUMNS,
    )
