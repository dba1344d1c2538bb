"""Indicators for only the latest bars, matching the results of a full-history computation.

Each moving average is computed only over the bars the next one needs, so each stage processes fewer rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, expr, try_add

from barloom.indicators import tails
from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.indicators.sets import MACD_COLUMNS, DEFAULT_LOOKBACKS
from barloom.operators.batches import map_series, register_pickle_by_value
from barloom.operators.joins import broadcast_if_small
from barloom.operators.series import BY_DATE, apply_calculations
from barloom.settings import DAILY
from barloom.sources import schemas
from barloom.sources.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING
from barloom.sources.store import Store

LATEST_INDICATORS = schemas.build_struct(
    symbol=STRING,
    date=DATE,
    n_bars=BIGINT,
    adj_close=DOUBLE,
    sma_50=DOUBLE,
    sma_200=DOUBLE,
    rsi_14=DOUBLE,
    obv=BIGINT,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    golden_cross=BOOLEAN,
    death_cross=BOOLEAN,
)
ANCHORED_INDICATORS = schemas.extend(
    LATEST_INDICATORS, anchor_date=DATE, anchor_bars=BIGINT, anchor_obv=BIGINT
)


def latest_macd(bars: DataFrame, num_bars: int = 20) -> DataFrame:
    """Return MACD values for the latest ``num_bars`` bars of each symbol."""
    ema_calculations = [
        DAILY_FORMULAS.ema(DEFAULT_LOOKBACKS.macd_fast),
        DAILY_FORMULAS.ema(DEFAULT_LOOKBACKS.macd_slow),
    ]
    ranked_df = DAILY_FORMULAS.apply(bars, [{"age": BY_DATE.age}])
    ema_df = apply_calculations(
        ranked_df.where(f"age < {num_bars + DEFAULT_LOOKBACKS.macd_lead_in}"),
        *ema_calculations,
    )
    recent_df = ema_df.where(f"age < {num_bars + DEFAULT_LOOKBACKS.signal_lead_in}")
    return (
        apply_calculations(recent_df, DAILY_FORMULAS.macd_lines())
        .where(f"age < {num_bars}")
        .select("symbol", "date", *MACD_COLUMNS)
    )


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Return the trend, momentum and volume indicators for each symbol's latest bar."""
    return anchored_indicators(bars).select(*LATEST_INDICATORS.names)


def anchored_indicators(bars: DataFrame) -> DataFrame:
    """Return ``latest_indicators`` plus the running totals at the anchor, the oldest bar in any lookback window.

    Incremental updates need only the bars from the anchor onward, unless the anchor or an earlier bar changes.
    """
    register_pickle_by_value(tails.__name__)
    projected_df = bars.selectExpr(
        "symbol",
        "date",
        "unix_date(date) AS day",
        "adj_close",
        "coalesce(volume, 0) AS volume",
    )
    derived_columns = {
        "date": date_from_unix_date("day"),
        "anchor_date": date_from_unix_date("anchor_day"),
        "golden_cross": expr("sma_50 - sma_200 > 0 AND gap_before <= 0"),
        "death_cross": expr("sma_50 - sma_200 < 0 AND gap_before >= 0"),
    }
    return (
        map_series(projected_df, tails.summarize, tails.SUMMARY_SCHEMA)
        .withColumns(derived_columns)
        .select(*ANCHORED_INDICATORS.names)
    )


def update_from_anchors(
    store: Store, previous_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Incrementally update ``anchored_indicators`` for the symbols in ``changes_df``.

    The ``since`` column holds each symbol's earliest changed date. Bars are read from the symbol's
    anchor in ``previous_df``, and running totals resume from there. The full history is read only
    for symbols that are new or were corrected at or before their anchor.
    """
    anchors_df = previous_df.select(
        "symbol", "anchor_date", "anchor_bars", "anchor_obv"
    )
    offsets_df = broadcast_if_small(
        changes_df.join(anchors_df, "symbol", "left").selectExpr(
            "symbol",
            f"if(anchor_date < since, anchor_date, DATE '{date.min}') AS start",
            "if(anchor_date < since, anchor_bars - 1, 0) AS bars_before",
            "if(anchor_date < since, anchor_obv, 0) AS obv_before",
        )
    )
    bars = store.read_since(
        DAILY, offsets_df.selectExpr("min(start)").first()[0] or date.max
    )
    indicators_df = anchored_indicators(
        bars.join(offsets_df, "symbol").where("date >= start")
    ).join(offsets_df, "symbol")
    running_totals = {
        name: col(name) + col("bars_before") for name in ("n_bars", "anchor_bars")
    }
    running_totals |= {
        name: try_add(name, "obv_before") for name in ("obv", "anchor_obv")
    }
    return indicators_df.withColumns(running_totals).select(*ANCHORED_INDICATORS.names)
