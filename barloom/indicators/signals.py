"""Signal events and labels derived from the daily indicators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.functions.numbers import double
from barloom.indicators.formulas import ADJUSTMENT_FACTOR, DAILY_FORMULAS
from barloom.operators.series import BY_DATE, apply_calculations

# Values this close to a threshold are treated as equal to it, so floating-point error never changes a label.
TOLERANCE = 1e-9

# The (oversold, overbought) thresholds for each oscillator.
RSI_BOUNDS = (30, 70)
STOCHASTIC_BOUNDS = (20, 80)

# Daily uptrend condition: the price is above the fast SMA, which is above the slow SMA.
IS_UPTREND = "adj_close > sma_50 AND sma_50 > sma_200"


def zone(oscillator: str, bounds: tuple[float, float]) -> str:
    """Build SQL that labels an oscillator ``oversold``, ``overbought`` or ``neutral``, preserving nulls."""
    lower_bound, upper_bound = bounds
    return f"""CASE WHEN {oscillator} > {double(upper_bound + TOLERANCE)} THEN 'overbought'
                    WHEN {oscillator} < {double(lower_bound - TOLERANCE)} THEN 'oversold'
                    WHEN {oscillator} IS NOT NULL THEN 'neutral' END"""


def adjusted_bars(bars: DataFrame) -> DataFrame:
    """Return each bar's adjusted prices, row number within its symbol, and previous adjusted close."""
    return bars.selectExpr(
        "symbol",
        "date",
        f"CAST(row_number() {BY_DATE.ordered} AS BIGINT) AS bar_no",
        f"{ADJUSTMENT_FACTOR} AS factor",
        f"{DAILY_FORMULAS.high} AS adj_high",
        f"{DAILY_FORMULAS.low} AS adj_low",
        "adj_close",
        f"{BY_DATE.lag('adj_close')} AS prev_adj_close",
    )


def find_sma_crosses(bars: DataFrame) -> DataFrame:
    """Find bars where the 50-bar SMA crosses the 200-bar SMA, labelled ``golden`` or ``death``."""
    crosses_df = DAILY_FORMULAS.apply(bars, DAILY_FORMULAS.trend()).where(
        "golden_cross OR death_cross"
    )
    return crosses_df.selectExpr(
        "symbol", "date", "adj_close", "if(golden_cross, 'golden', 'death') AS kind"
    )


def label_oscillator_zones(bars: DataFrame) -> DataFrame:
    """Label each bar's RSI zone, stochastic zone and MACD histogram sign, matching oscillator chart colours."""
    return DAILY_FORMULAS.apply(
        bars, DAILY_FORMULAS.rsi(), DAILY_FORMULAS.stochastic(), DAILY_FORMULAS.macd()
    ).selectExpr(
        "symbol",
        "date",
        f"{zone('rsi_14', RSI_BOUNDS)} AS rsi_zone",
        f"{zone('stoch_k', STOCHASTIC_BOUNDS)} AS stoch_zone",
        f"if(macd_hist < {double(-TOLERANCE)}, 'negative', 'positive') AS hist_sign",
    )


def find_macd_crosses(bars: DataFrame) -> DataFrame:
    """Find bars where MACD crosses its signal line. Touching the line does not count as a crossover."""
    nonzero_hist_df = DAILY_FORMULAS.apply(bars, DAILY_FORMULAS.macd()).where(
        f"abs(macd_hist) > {double(TOLERANCE)}"
    )
    flagged_df = nonzero_hist_df.selectExpr(
        "*", f"(macd_hist > 0) <> {BY_DATE.lag('macd_hist > 0')} AS turned"
    )
    return flagged_df.where("turned").selectExpr(
        "symbol",
        "date",
        "if(macd_hist > 0, 'bullish', 'bearish') AS kind",
        "adj_close",
        "macd",
    )


def find_breakouts(
    bars: DataFrame, length: int = 252, volume_multiple: float = 2
) -> DataFrame:
    """Find high-volume bars that close above the previous ``length`` closes.

    Volume must exceed ``volume_multiple`` times the average of the previous 20 bars.
    """
    baseline_volume_steps = [
        *DAILY_FORMULAS.volume_mean(20),
        {"usual_volume": BY_DATE.lag("vol_sma_20")},
    ]
    return (
        DAILY_FORMULAS.apply(
            bars, DAILY_FORMULAS.prior_range(length), baseline_volume_steps
        )
        .where(
            f"adj_close > prior_high AND usual_volume > 0 AND volume > {double(volume_multiple)} * usual_volume"
        )
        .selectExpr(
            "symbol",
            "date",
            "adj_close",
            "prior_high",
            "volume / usual_volume AS volume_ratio",
        )
    )


def find_uptrend_streaks(bars: DataFrame) -> DataFrame:
    """Find each symbol's streaks of consecutive uptrend bars and compute the return of each streak."""
    streak_steps = [
        {
            "strong": f"coalesce({IS_UPTREND}, false)",
            "is_newest": f"{BY_DATE.lead('date')} IS NULL",
        },
        {"breaks": f"count_if(NOT strong) {BY_DATE.so_far}"},
    ]
    return (
        apply_calculations(
            DAILY_FORMULAS.apply(bars, DAILY_FORMULAS.sma(50), DAILY_FORMULAS.sma(200)),
            streak_steps,
        )
        .where("strong")
        .groupBy("symbol", "breaks")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("count(*) AS n_bars"),
            expr(
                "try_divide(max_by(adj_close, date), min_by(adj_close, date)) - 1 AS streak_return"
            ),
            expr("bool_or(is_newest) AS is_current"),
        )
        .drop("breaks")
    )
