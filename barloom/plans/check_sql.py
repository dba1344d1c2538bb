"""The routines' results restated in DuckDB SQL. The tests compare the two; no job runs this."""

from barloom.catalog.check_sql import CATALOG_AFTER_LATEST_DAY, LATEST_UNIVERSE
from barloom.indicators.check_sql import (
    CHART_ROWS,
    exponential_averages_sql,
    daily_window_indicators_sql,
    hourly_window_indicators_sql,
)
from barloom.loading.check_sql import (
    DAILY_AFTER_REFRESH,
    HOURLY_AFTER_REFRESH,
    backfill_bars_sql,
    outcomes,
    refresh_bars_sql,
    upsert_sql,
)
from barloom.plans.queries import SHORT_TERM_LOOKBACKS
from barloom.screens.check_sql import TREND_MATCHES, build_trend_matches_sql
from barloom.settings import DAILY, HOURLY

STORE_SIZES = """
SELECT 'active_securities' AS metric, 'all' AS bar_interval, 'all' AS status, count(*) AS n
FROM securities WHERE is_active
UNION ALL SELECT 'daily_rows', 'all', 'all', count(*) FROM ohlcv_daily
UNION ALL SELECT 'hourly_rows', 'all', 'all', count(*) FROM ohlcv_hourly
UNION ALL SELECT 'load_log', bar_interval, coalesce(status, 'unknown'), count(*) FROM load_log GROUP BY 2, 3
"""

_LISTED_SYMBOLS = "SELECT symbol FROM universe"

INVENTORY_AFTER_FIRST_LOAD = f"""
WITH universe AS MATERIALIZED ({LATEST_UNIVERSE})
SELECT symbol, exchange, security_type, d.status AS daily_status, d.n_rows AS daily_bars, d.first_bar AS first_date,
       d.last_loaded::DATE AS last_date, h.status AS hourly_status, h.n_rows AS hourly_bars
FROM universe
JOIN ({outcomes(DAILY, _LISTED_SYMBOLS, backfill_bars_sql(DAILY, _LISTED_SYMBOLS))}) d USING (symbol)
JOIN ({outcomes(HOURLY, _LISTED_SYMBOLS, backfill_bars_sql(HOURLY, _LISTED_SYMBOLS))}) h USING (symbol)
"""

MATCHES_AFTER_NIGHTLY_LOADS = f"""
WITH new_catalog AS MATERIALIZED ({CATALOG_AFTER_LATEST_DAY}),
new_bars AS MATERIALIZED ({upsert_sql(DAILY, refresh_bars_sql(DAILY, "SELECT symbol FROM new_catalog WHERE is_active"))})
SELECT *, symbol NOT IN (SELECT symbol FROM ({TREND_MATCHES})) AS is_new
FROM ({build_trend_matches_sql("new_bars", "new_catalog")})
"""

LATEST_ROWS_AROUND_REFRESH = " UNION ALL ".join(
    f"""(SELECT '{stage}' AS stage, '{view}' AS view_name, symbol, count(*) OVER (PARTITION BY symbol) AS n_bars,
                {time}::TIMESTAMP AS last_bar, {price} AS last_price, {average} AS last_average
         FROM ({rows}) QUALIFY {time} = max({time}) OVER (PARTITION BY symbol))"""
    for stage, daily, hourly in (
        ("before", "ohlcv_daily", "ohlcv_hourly"),
        ("after", f"({DAILY_AFTER_REFRESH})", f"({HOURLY_AFTER_REFRESH})"),
    )
    for view, rows, time, price, average in (
        (
            "v_indicators_daily",
            daily_window_indicators_sql(daily),
            "date",
            "adj_close",
            "sma_20",
        ),
        ("v_ema_daily", exponential_averages_sql(daily), "date", "adj_close", "ema_12"),
        (
            "v_indicators_hourly",
            hourly_window_indicators_sql(hourly),
            "ts",
            "close",
            "sma_20",
        ),
    )
)

SHORT_TERM_INDICATORS = f"""
WITH measured AS MATERIALIZED (
    SELECT symbol, date, sma_200, rsi_7, roc_10, bb_upper, bb_lower, atr_10, stoch_k, stoch_d, hi_126, lo_126,
           macd, macd_signal
    FROM ({daily_window_indicators_sql(of=SHORT_TERM_LOOKBACKS)}) JOIN ({exponential_averages_sql(of=SHORT_TERM_LOOKBACKS)}) USING (symbol, date)
)
SELECT 'sql' AS command, * FROM measured
UNION ALL SELECT 'chart', * FROM measured SEMI JOIN ({CHART_ROWS}) USING (symbol, date)
UNION ALL SELECT 'table', * REPLACE (NULL AS macd, NULL AS macd_signal) FROM measured
"""
