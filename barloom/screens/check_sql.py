"""The screens restated in DuckDB SQL. The tests compare the two; no job runs this."""

from barloom.indicators.check_sql import (
    EXPONENTIAL_AVERAGES,
    DAILY_WINDOW_INDICATORS,
    daily_window_indicators_sql,
)

MONTH_ENDS = (
    "SELECT max(date) AS as_of FROM ohlcv_daily GROUP BY year(date), month(date)"
)

_DEFAULT_SETTINGS = "6 AS months, 80 AS min_pct, 15 AS min_slope"
_STOCKS_FILTER = "is_etf = false AND security_type = 'stock'"


def _build_screen_sql(settings: str, catalog: str, bars: str = "ohlcv_daily") -> str:
    """The ranked matches for each row of ``settings``: as_of, months, min_pct and min_slope."""
    return f"""
    WITH periods AS (
        SELECT as_of, months, min_pct, min_slope, symbol, list(sma_200 ORDER BY date) AS trend,
               list(p ORDER BY date) FILTER (p IS NOT NULL) AS prices,
               list(vol_sma_20 ORDER BY date) FILTER (vol_sma_20 IS NOT NULL) AS volumes,
               100 * count(if(p > sma_50 AND sma_50 > sma_200, 1, NULL)) / count(*) AS share
        FROM ({settings}) JOIN ({daily_window_indicators_sql(bars)}) ON date BETWEEN as_of - to_months(months) AND as_of
        WHERE sma_50 + sma_200 IS NOT NULL GROUP BY ALL
    ), passed AS (
        SELECT as_of, months, min_pct, min_slope, symbol, name, round(share, 1) AS pct_strong,
               round(100 * (trend[-1] / trend[1] - 1), 1) AS slope_pct, round(prices[-1], 2) AS price, len(trend) AS n
        FROM periods JOIN ({catalog}) USING (symbol)
        WHERE len(trend) >= CASE months WHEN 3 THEN 56 WHEN 6 THEN 113 WHEN 12 THEN 226 END AND share >= min_pct
          AND trend[-1] > trend[1] AND trend[-1] / nullif(trend[1], 0) - 1 >= min_slope / 100
          AND prices[-1] > 5 AND volumes[-1] > 100000
    )
    SELECT *, row_number() OVER (
        PARTITION BY as_of, months, min_pct, min_slope ORDER BY -slope_pct, -pct_strong, symbol) AS position
    FROM passed"""


def build_trend_matches_sql(
    bars: str = "ohlcv_daily", securities: str = "securities"
) -> str:
    catalog = f"FROM {securities} WHERE is_active AND {_STOCKS_FILTER}"
    ranked = _build_screen_sql(
        f"SELECT max(date) AS as_of, {_DEFAULT_SETTINGS} FROM {bars}", catalog, bars
    )
    return f"SELECT symbol, name, pct_strong, slope_pct, price, n, position FROM ({ranked})"


TREND_MATCHES = build_trend_matches_sql()

_STRICT_SETTINGS = "SELECT max(date) AS as_of, 12 AS months, 90 AS min_pct, 25 AS min_slope FROM ohlcv_daily"

WATCHLIST = f"""
SELECT count(*) AS n_matches, coalesce(string_agg(symbol, ', ' ORDER BY position), '') AS symbols
FROM ({_build_screen_sql(_STRICT_SETTINGS, "FROM securities WHERE is_active AND is_etf = false")}) WHERE position <= 50
"""

_SETTINGS_GRID = """
FROM (SELECT max(date) AS as_of FROM ohlcv_daily), unnest([3, 6, 12]) a(months),
     unnest([70, 80, 90]) b(min_pct), unnest([5, 15, 25]) c(min_slope)
"""

MATCHES_PER_SETTING = f"""
SELECT months, min_pct, min_slope, symbol, pct_strong, slope_pct, n, position
FROM ({_build_screen_sql(_SETTINGS_GRID, f"FROM securities WHERE is_active AND {_STOCKS_FILTER}")})
"""

MATCHES_PER_MONTH_END = f"""
SELECT as_of, symbol, pct_strong, slope_pct, price, n, position
FROM ({_build_screen_sql(f"SELECT as_of, {_DEFAULT_SETTINGS} FROM ({MONTH_ENDS})", f"FROM securities WHERE {_STOCKS_FILTER}")})
"""

TREND_VERDICTS = f"""
WITH figures AS (
    SELECT symbol, count(*) AS n, 100 * count(if(p > sma_50 AND sma_50 > sma_200, 1, NULL)) / count(*) AS share,
           first(sma_200 ORDER BY date) AS opening, last(sma_200 ORDER BY date) AS closing,
           any_value(p ORDER BY date DESC) AS price, any_value(vol_sma_20 ORDER BY date DESC) AS volume
    FROM ({DAILY_WINDOW_INDICATORS}) WHERE sma_50 + sma_200 IS NOT NULL AND date >= (SELECT max(date) FROM ohlcv_daily) - to_months(6)
    GROUP BY symbol
)
SELECT symbol,
    CASE WHEN ({_STOCKS_FILTER}) IS NOT TRUE THEN 'kind' WHEN coalesce(n, 0) < 113 THEN 'history'
         WHEN share < 80 THEN 'persistence'
         WHEN closing <= opening OR opening = 0 OR closing / opening - 1 < 0.15 THEN 'slope'
         WHEN coalesce(price, 0) <= 5 THEN 'price' WHEN coalesce(volume, 0) <= 100000 THEN 'volume'
         ELSE 'match' END AS verdict,
    round(share, 1) AS pct_strong, round(100 * (closing / nullif(opening, 0) - 1), 1) AS slope_pct,
    round(price, 2) AS price, n
FROM securities LEFT JOIN figures USING (symbol) WHERE is_active
"""

OVERSOLD = f"""
SELECT symbol, adj_close, rsi_14, sma_200 FROM ({DAILY_WINDOW_INDICATORS})
QUALIFY date = max(date) OVER () AND rsi_14 < 30 AND above_sma_200
"""

LATEST_SNAPSHOTS = f"""
SELECT symbol, name, security_type, date, adj_close, sma_200, rsi_14, atr_14, hi_252, ema_50, ema_200, macd_hist
FROM securities LEFT JOIN (
    SELECT m.*, ema_50, ema_200, macd_hist FROM ({DAILY_WINDOW_INDICATORS}) m JOIN ({EXPONENTIAL_AVERAGES}) USING (symbol, date)
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
) USING (symbol) WHERE is_active
"""
