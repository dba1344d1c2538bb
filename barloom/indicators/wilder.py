"""The recursive textbook forms of RSI, ATR and EMA (Wilder, 1978).

Each value depends on the previous result, which a window frame cannot express. Spark computes the
gains, true ranges and seed means; pandas runs the recurrence, for many symbols per call.
"""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame

from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.operators.batches import map_series, register_pickle_by_value
from barloom.operators.series import BY_DATE


def recursive_indicators(
    bars: DataFrame, length: int = 14, spans: tuple[int, ...] = (12, 26)
) -> DataFrame:
    """Compute Wilder's RSI and ATR and the recursive EMAs for every bar with positive prices."""
    register_pickle_by_value(__name__)
    change = f"adj_close - {BY_DATE.lag('adj_close')}"
    stages = [
        {
            "_bar_no": f"row_number() {BY_DATE.ordered}",
            "_change": change,
            **DAILY_FORMULAS.true_range()[0],
        },
        {
            "gain": _seed_with_mean_sql("greatest(_change, 0D)", length, first_row=2),
            "loss": _seed_with_mean_sql("greatest(-_change, 0D)", length, first_row=2),
            "atr": _seed_with_mean_sql("true_range", length, first_row=1),
        },
    ]
    ema_columns = [f"ema_{span}" for span in spans]
    rates = {name: (name, 1 / length) for name in ("gain", "loss", "atr")}
    rates |= {
        name: ("adj_close", 2 / (span + 1)) for name, span in zip(ema_columns, spans)
    }
    valid_bars = bars.where("high > 0 AND low > 0 AND close > 0 AND adj_close > 0")
    smoothed = map_series(
        DAILY_FORMULAS.apply(valid_bars, stages).select(
            "symbol", "date", "adj_close", "gain", "loss", "atr"
        ),
        partial(_smooth, rates=rates),
        "symbol string, date date, " + ", ".join(f"{name} double" for name in rates),
    )
    rsi = f"if(loss = 0, 100D, 100 * (gain / (gain + loss))) AS rsi_{length}"
    return smoothed.selectExpr(
        "symbol", "date", rsi, f"atr AS atr_{length}", *ema_columns
    )


def _seed_with_mean_sql(expr: str, length: int, first_row: int) -> str:
    """Build SQL that collapses the first ``length`` values of ``expr`` into their mean, which seeds the smoothing."""
    seed_row = first_row + length - 1
    mean = f"sum({expr}) {BY_DATE.so_far} / {length}"
    return f"CASE WHEN _bar_no > {seed_row} THEN {expr} WHEN _bar_no = {seed_row} THEN {mean} END"


def _smooth(rows: pd.DataFrame, rates: dict[str, tuple[str, float]]) -> pd.DataFrame:
    """Exponentially smooth each symbol's series at the given rate, starting from its first non-null value."""
    by_symbol = rows.groupby("symbol", sort=False)
    smoothed = {
        name: by_symbol[col].ewm(alpha=rate, adjust=False).mean().to_numpy()
        for name, (col, rate) in rates.items()
    }
    return rows[["symbol", "date"]].assign(**smoothed)
