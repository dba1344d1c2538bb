"""DuckDB reference SQL for the indicator queries, using explicit window frames. Used only by tests."""

from barloom.indicators.sets import DEFAULT_LOOKBACKS, Lookbacks
from barloom.loading.check_sql import DAILY_AFTER_REFRESH


def _last(num_rows: int) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY t ROWS {num_rows - 1} PRECEDING)"


_SYMBOL_WINDOW = "OVER (PARTITION BY symbol ORDER BY t)"

_COLUMNS = """sma_20, sma_50, sma_200, rsi_14, roc_20, roc_60, roc_120, ret AS {ret}, bb_mid, bb_upper, bb_lower,
    bb_pctb, bb_bandwidth, atr_14, stoch_k, stoch_d, vol_sma_20, obv, hi_252, lo_252,
    golden_cross, death_cross, above_sma_200"""


def _window_indicators_sql(series_sql: str, of: Lookbacks = DEFAULT_LOOKBACKS) -> str:
    """Build SQL for all window indicators from symbol, time ``t``, price ``p``, high ``h``, low ``l`` and volume."""
    return f"""
    WITH moves AS (
        SELECT *, row_number() {_SYMBOL_WINDOW} AS bar_no, lag(p) {_SYMBOL_WINDOW} AS q FROM ({series_sql})
    ), frames AS (
        SELECT *, p / nullif(q, 0) - 1 AS ret, greatest(h - l, abs(h - q), abs(l - q)) AS true_range,
            {", ".join(f"if(bar_no < {n}, NULL, avg(p) {_last(n)}) AS sma_{n}" for n in (20, 50, 200))},
            {", ".join(f"100 * (p / nullif(lag(p, {n}) {_SYMBOL_WINDOW}, 0) - 1) AS roc_{n}" for n in of.roc)},
            sum(if(p > q, p - q, 0)) {_last(of.rsi)} AS rises, sum(if(p < q, q - p, 0)) {_last(of.rsi)} AS falls,
            stddev_samp(p) {_last(20)} * (min(p) {_last(20)} < max(p) {_last(20)})::INT AS deviation,
            max(h) {_last(of.stochastic)} AS top, min(l) {_last(of.stochastic)} AS bottom,
            avg(volume) {_last(20)} AS vol_sma_20,
            (sum(coalesce(sign(p - q) * volume, 0)) {_SYMBOL_WINDOW})::BIGINT AS obv,
            max(p) {_last(of.price_range)} AS hi_{of.price_range}, min(p) {_last(of.price_range)} AS lo_{of.price_range}
        FROM moves
    ), oscillators AS (
        SELECT *, if(falls = 0, 100, 100 * rises / (rises + falls)) AS rsi_{of.rsi},
            avg(true_range) {_last(of.atr)} AS atr_{of.atr}, sma_20 AS bb_mid,
            sma_20 + {of.bollinger_width} * deviation AS bb_upper,
            sma_20 - {of.bollinger_width} * deviation AS bb_lower,
            CASE WHEN top = bottom THEN NULL WHEN p + top + bottom IS NULL THEN 0
                 ELSE list_median([0, 100 * (p - bottom) / (top - bottom), 100]) END AS stoch_k
        FROM frames
    )
    SELECT *, if(deviation > 0, (p - bb_lower) / ({2 * of.bollinger_width} * deviation), NULL) AS bb_pctb,
        {2 * of.bollinger_width} * deviation / nullif(bb_mid, 0) AS bb_bandwidth,
        avg(stoch_k) {_last(of.stochastic_smoothing)} AS stoch_d,
        sma_50 > sma_200 AND NOT lag(sma_50 > sma_200) {_SYMBOL_WINDOW} AS golden_cross,
        sma_50 < sma_200 AND NOT lag(sma_50 < sma_200) {_SYMBOL_WINDOW} AS death_cross, p > sma_200 AS above_sma_200
    FROM oscillators"""


def daily_window_indicators_sql(
    source: str = "ohlcv_daily", of: Lookbacks = DEFAULT_LOOKBACKS
) -> str:
    """Build SQL that adds all window indicators and intermediate values to a table or subquery of daily bars."""
    series_sql = f"""
        SELECT *, date AS t, adj_close AS p, adj_close / nullif(close, 0) AS factor, high * factor AS h,
               low * factor AS l FROM {source}"""
    return _window_indicators_sql(series_sql, of)


def hourly_window_indicators_sql(source: str = "ohlcv_hourly") -> str:
    return _window_indicators_sql(
        f"SELECT *, ts AS t, close AS p, high AS h, low AS l FROM {source}"
    )


def daily_indicators_sql(source: str = "ohlcv_daily") -> str:
    return f"SELECT symbol, date, adj_close, volume, {_COLUMNS.format(ret='ret_1d')} FROM ({daily_window_indicators_sql(source)})"


def _exponential_mean(value_expr: str, span: int) -> str:
    """Build SQL for an EMA using increasing weights, which are proportional to the usual decaying ones.

    The weights fit in a double for 6,000 rows.
    """
    weight = f"pow({span + 1}::DOUBLE / {span - 1}, k)"
    return f"sum({value_expr} * {weight}) {_last(10 * span)} / sum({weight}) {_last(10 * span)}"


def exponential_averages_sql(
    source: str = "ohlcv_daily", of: Lookbacks = DEFAULT_LOOKBACKS
) -> str:
    macd_expr = f"(ema_{of.macd_fast} - ema_{of.macd_slow})"
    return f"""
    WITH numbered AS (
        SELECT symbol, date, adj_close, date AS t,
               row_number() OVER (PARTITION BY symbol ORDER BY date) - count(*) OVER (PARTITION BY symbol) // 2 AS k
        FROM {source}
    ), averaged AS (
        SELECT *, {", ".join(f"{_exponential_mean('adj_close', span)} AS ema_{span}" for span in of.ema)}
        FROM numbered
    ), signalled AS (
        SELECT *, {macd_expr} AS macd, {_exponential_mean(macd_expr, of.macd_signal)} AS macd_signal FROM averaged
    )
    SELECT * EXCLUDE (t, k), macd - macd_signal AS macd_hist FROM signalled"""


DAILY_WINDOW_INDICATORS = daily_window_indicators_sql()
DAILY_INDICATORS = daily_indicators_sql()
EXPONENTIAL_AVERAGES = exponential_averages_sql()
INDICATORS_AFTER_REFRESH = daily_indicators_sql(f"({DAILY_AFTER_REFRESH})")

HOURLY_INDICATORS = f"""
SELECT symbol, ts, close, volume, {_COLUMNS.format(ret="ret_1h")}
FROM ({hourly_window_indicators_sql()})
"""


def _per_bar_sql(columns: str) -> str:
    return f"SELECT symbol, date, {columns} FROM ({DAILY_WINDOW_INDICATORS})"


ADJUSTED_PRICES = _per_bar_sql(
    "bar_no, factor, h AS adj_high, l AS adj_low, adj_close, q AS prev_adj_close"
)
MOVING_AVERAGES = _per_bar_sql(
    "sma_20, sma_50, sma_200, above_sma_200, golden_cross, death_cross"
)
PRICE_MOMENTUM = _per_bar_sql("ret AS ret_1d, roc_20, roc_60, roc_120, hi_252, lo_252")
RELATIVE_STRENGTH = _per_bar_sql("rsi_14")
BOLLINGER_BANDS = _per_bar_sql("bb_mid, bb_upper, bb_lower, bb_pctb, bb_bandwidth")
TRUE_RANGES = _per_bar_sql("true_range, atr_14")
STOCHASTICS = _per_bar_sql("stoch_k, stoch_d")
VOLUME_INDICATORS = _per_bar_sql("vol_sma_20, obv")
CROSSES = (
    _per_bar_sql("adj_close, if(golden_cross, 'golden', 'death') AS kind")
    + " WHERE golden_cross OR death_cross"
)

OSCILLATOR_ZONES = f"""
SELECT symbol, date,
    CASE WHEN rsi_14 - 70 > 1e-9 THEN 'overbought'
         WHEN 30 - rsi_14 > 1e-9 THEN 'oversold' ELSE 'neutral' END AS rsi_zone,
    CASE WHEN stoch_k IS NULL THEN NULL WHEN stoch_k - 80 > 1e-9 THEN 'overbought'
         WHEN 20 - stoch_k > 1e-9 THEN 'oversold' ELSE 'neutral' END AS stoch_zone,
    if(macd_hist < -1e-9, 'negative', 'positive') AS hist_sign
FROM ({DAILY_WINDOW_INDICATORS}) JOIN ({EXPONENTIAL_AVERAGES}) USING (symbol, date)
"""

LATEST_MACD = f"""
SELECT symbol, date, macd, macd_signal, macd_hist FROM ({EXPONENTIAL_AVERAGES})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 20
"""

MACD_CROSSES = f"""
SELECT symbol, date, if(macd_hist > 0, 'bullish', 'bearish') AS kind, adj_close, macd
FROM ({EXPONENTIAL_AVERAGES}) WHERE abs(macd_hist) > 1e-9
QUALIFY macd_hist * lag(macd_hist) OVER (PARTITION BY symbol ORDER BY date) < 0
"""

BREAKOUTS = """
SELECT symbol, date, adj_close, prior_high, volume / usual AS volume_ratio FROM (
    SELECT *, row_number() OVER w AS bar_no,
           max(adj_close) OVER (w ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING) AS prior_high,
           avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual
    FROM ohlcv_daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
) WHERE bar_no > 252 AND adj_close > prior_high AND usual > 0 AND volume > 2 * usual
"""

STREAKS = f"""
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS n_bars,
       last(p ORDER BY date) / nullif(first(p ORDER BY date), 0) - 1 AS streak_return,
       max(date) = max(newest) AS is_current
FROM (
    SELECT *, bar_no - row_number() {_SYMBOL_WINDOW} AS run
    FROM (SELECT *, max(date) OVER (PARTITION BY symbol) AS newest FROM ({DAILY_WINDOW_INDICATORS}))
    WHERE p > sma_50 AND sma_50 > sma_200
) GROUP BY symbol, run
"""

_CHART_RANGES = """
SELECT DISTINCT request_id, upper(symbol) AS symbol,
       coalesce(start_date, coalesce(end_date, requested_on) - 365 * coalesce(lookback_years, 3)) AS first_day,
       coalesce(end_date, requested_on) AS last_day
FROM chart_requests
"""

ALL_CHART_INDICATORS = f"""
SELECT i.*, ema_12, ema_26, macd, macd_signal, macd_hist
FROM ({DAILY_INDICATORS}) i JOIN ({EXPONENTIAL_AVERAGES}) e ON e.symbol = i.symbol AND e.date = i.date
"""

CHART_ROWS = f"""
SELECT request_id, i.*
FROM ({_CHART_RANGES}) r
JOIN ({ALL_CHART_INDICATORS}) i ON i.symbol = r.symbol AND i.date BETWEEN first_day AND last_day
"""

UNMATCHED_CHART_REQUESTS = f"""
SELECT * FROM ({_CHART_RANGES}) r
WHERE NOT EXISTS (FROM ohlcv_daily b WHERE b.symbol = r.symbol AND b.date BETWEEN first_day AND last_day)
"""


def _closed_form_ema_sql(
    value_expr: str, first_row: int, seed_rows: int, alpha: str
) -> str:
    """Build closed-form SQL for a recursive EMA. The SMA seed and each later value decay from their own row."""
    seed_end_row = first_row + seed_rows - 1
    decay = f"(1 - {alpha})"
    term = f"if(bar_no <= {seed_end_row}, 1 / {seed_rows}, {alpha}) * {value_expr} * pow({decay}, -greatest(bar_no, {seed_end_row}))"
    return f"if(bar_no < {seed_end_row}, NULL, sum({term}) {_SYMBOL_WINDOW} * pow({decay}, bar_no))"


RECURSIVE_INDICATORS = f"""
SELECT symbol, date, if(loss = 0, 100, 100 * gain / (gain + loss)) AS rsi_14, atr AS atr_14, ema_12, ema_26 FROM (
    SELECT symbol, date, {_closed_form_ema_sql("if(p > q, p - q, 0)", 2, 14, "1 / 14")} AS gain,
           {_closed_form_ema_sql("if(p < q, q - p, 0)", 2, 14, "1 / 14")} AS loss,
           {_closed_form_ema_sql("true_range", 1, 14, "1 / 14")} AS atr,
           {_closed_form_ema_sql("p", 1, 1, "2 / 13")} AS ema_12, {_closed_form_ema_sql("p", 1, 1, "2 / 27")} AS ema_26
    FROM ({daily_window_indicators_sql("(FROM ohlcv_daily WHERE high > 0 AND low > 0 AND close > 0 AND adj_close > 0)")})
)
"""
