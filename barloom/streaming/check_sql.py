"""DuckDB reference queries that compute each stream's expected output from the full feeds. Used only by tests."""

from barloom.indicators.check_sql import (
    exponential_averages_sql,
    daily_window_indicators_sql,
)
from barloom.loading.check_sql import (
    ACTIVE_SYMBOLS,
    AS_OF_DATE_SQL,
    upsert_sql,
    latest_bars_sql,
)
from barloom.research.check_sql import sessions
from barloom.settings import DAILY, HOURLY, INTERVALS

DAILY_AFTER_STREAM = upsert_sql(
    DAILY,
    latest_bars_sql(DAILY, f"day <= {AS_OF_DATE_SQL} AND symbol IN ({ACTIVE_SYMBOLS})"),
)
HOURLY_AFTER_STREAM = upsert_sql(
    HOURLY,
    latest_bars_sql(
        HOURLY, f"day <= {AS_OF_DATE_SQL} AND symbol IN ({ACTIVE_SYMBOLS})"
    ),
)

FEED_SESSIONS = sessions(f"({latest_bars_sql(HOURLY)})")

LATEST_AFTER_STREAM = f"""
WITH merged AS MATERIALIZED ({upsert_sql(DAILY, latest_bars_sql(DAILY, f"day <= {AS_OF_DATE_SQL}"))})
SELECT symbol, date, bar_no AS n_bars, p AS adj_close, sma_50, sma_200, rsi_14, obv, macd, macd_signal,
       golden_cross, death_cross
FROM ({daily_window_indicators_sql("merged")}) JOIN ({exponential_averages_sql("merged")}) USING (symbol, date)
QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

RANGE_ALERTS = f"""
WITH ranges AS (
    SELECT symbol, max(date) AS newest, min(adj_close) FILTER (adj_close > 0) AS bottom,
           max(adj_close) FILTER (adj_close > 0) AS top
    FROM (FROM ohlcv_daily QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 252) GROUP BY symbol
)
SELECT symbol, date, if(adj_close > top, 'new_high', 'new_low') AS kind, seq, adj_close,
       if(adj_close > top, top, bottom) AS range_bound
FROM daily_feed JOIN ranges USING (symbol)
WHERE date > newest AND date <= {AS_OF_DATE_SQL} AND NOT isnan(adj_close) AND adj_close > 0
  AND (adj_close > top OR adj_close < bottom)
QUALIFY row_number() OVER (PARTITION BY symbol, date, kind ORDER BY seq) = 1
"""

FEED_HEALTH = " UNION ALL ".join(f"""
    SELECT '{interval.name}' AS bar_interval, to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS slot_start,
           count(*) AS n_rows, count(*) - count(DISTINCT seq) AS n_repeats,
           count(DISTINCT seq) FILTER (symbol IS NULL OR {interval.time} IS NULL) AS n_no_key,
           count(DISTINCT seq) FILTER (close IS NULL OR isnan(close)) AS n_no_close
    FROM {interval.feed} GROUP BY slot_start""" for interval in INTERVALS)
