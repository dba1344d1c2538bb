"""The data-quality queries restated in DuckDB SQL. The tests compare the two; no job runs this."""

from barloom.loading.check_sql import AS_OF_DATE_SQL, feed_rows_sql, latest_bars_sql
from barloom.research.check_sql import sessions
from barloom.settings import DAILY, INTERVALS

REJECTED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{interval.name}' AS bar_interval, seq, symbol, reason, count(*) AS copies FROM (
        SELECT seq, f.symbol, CASE
            WHEN f.symbol IS NULL THEN 'no_symbol' WHEN day IS NULL THEN 'no_time'
            WHEN close IS NULL OR isnan(close) THEN 'no_close' WHEN day > {AS_OF_DATE_SQL} THEN 'future'
            WHEN s.symbol IS NULL THEN 'unknown_symbol' WHEN is_active IS NOT TRUE THEN 'inactive_symbol' END AS reason
        FROM ({feed_rows_sql(interval)}) f LEFT JOIN securities s ON s.symbol = f.symbol
    ) WHERE reason IS NOT NULL GROUP BY seq, symbol, reason""" for interval in INTERVALS
)

GAPS = """
WITH grid AS (
    SELECT s.symbol, d.date, b.date IS NULL AS missing,
           count(b.date) OVER (PARTITION BY s.symbol ORDER BY d.date) AS run
    FROM (SELECT symbol, min(date) AS oldest, max(date) AS newest FROM ohlcv_daily GROUP BY symbol) s
    JOIN (SELECT DISTINCT date FROM ohlcv_daily) d ON d.date BETWEEN oldest AND newest
    LEFT JOIN ohlcv_daily b ON b.symbol = s.symbol AND b.date = d.date
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
FROM grid WHERE missing GROUP BY symbol, run
"""

GAP_FILL_BARS = f"""
SELECT f.* FROM ({latest_bars_sql(DAILY)}) f
JOIN (SELECT symbol, list(date) AS stored FROM ohlcv_daily GROUP BY symbol) USING (symbol)
WHERE date BETWEEN list_min(stored) AND list_max(stored) AND NOT list_contains(stored, date)
"""

_REVISION_RATIOS = f"""
SELECT symbol, date, s.adj_close, if(s.close > 0 AND s.adj_close > 0 AND f.close > 0 AND f.adj_close > 0,
                                     (f.adj_close / f.close) / (s.adj_close / s.close), NULL) AS ratio
FROM ohlcv_daily s LEFT JOIN ({latest_bars_sql(DAILY)}) f USING (symbol, date)
"""

RESTATED_CLOSES = f"""
WITH ratios AS ({_REVISION_RATIOS}), compared AS (
    SELECT *, least(abs(lag(ratio) OVER w - ratio), abs(lead(ratio) OVER w - ratio)) <= 0.0001 * ratio AS confirmed
    FROM ratios WHERE ratio IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT b.symbol, b.date, b.adj_close AS old_adj_close, b.adj_close * c.ratio AS adj_close, c.ratio
FROM ratios b ASOF JOIN compared c ON b.symbol = c.symbol AND b.date <= c.date
WHERE b.adj_close > 0 AND abs(c.ratio - 1) > 0.0001 AND (b.date = c.date OR confirmed)
"""

STALE_SYMBOLS = f"""
WITH ratios AS ({_REVISION_RATIOS}), counted AS (
    SELECT *, count(ratio) OVER (PARTITION BY symbol) AS n_compared,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS n_to_reload FROM ratios
)
SELECT symbol, n_compared, count(*) OVER (PARTITION BY symbol) AS n_stale, date AS last_stale_date, ratio, n_to_reload
FROM counted WHERE abs(ratio - 1) > 0.0001 QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

CORPORATE_ACTIONS = """
SELECT symbol, date,
       CASE WHEN ratio >= 1.2 THEN 'split' WHEN ratio > 1 THEN 'dividend' WHEN ratio <= 0.8 THEN 'reverse_split'
            ELSE 'other' END AS kind,
       ratio, if(kind = 'dividend', earlier * (1 - 1 / ratio), NULL) AS cash_amount
FROM (
    SELECT symbol, date, (adj_close / close) / lag(adj_close / close) OVER w AS ratio, lag(close) OVER w AS earlier
    FROM ohlcv_daily WHERE close > 0 AND adj_close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
) WHERE abs(ratio - 1) > 0.001
"""

RULE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT * FROM (
        SELECT '{interval.name}' AS bar_interval, symbol, {interval.time}::TIMESTAMP AS bar_time, unnest([
            if({" + ".join(interval.values)} IS NULL, 'missing_value', NULL),
            if({" OR ".join(f"{price} <= 0" for price in interval.prices)}, 'nonpositive_price', NULL),
            if(volume < 0, 'negative_volume', NULL),
            if(high < low, 'high_below_low', NULL),
            if(high >= low AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high),
               'outside_range', NULL),
            if(earlier > 0 AND later > 0 AND close > 5 * earlier AND close > 5 * later, 'spike', NULL)
        ]) AS rule
        FROM (SELECT *, lag(close) OVER w AS earlier, lead(close) OVER w AS later FROM {interval.table}
              WINDOW w AS (PARTITION BY symbol ORDER BY {interval.time}))
    ) WHERE rule IS NOT NULL""" for interval in INTERVALS)

COVERAGE = " UNION ALL ".join(
    f"""
    SELECT symbol, '{interval.name}' AS bar_interval, n_bars, n_days, first_bar, last_bar, status, CASE
        WHEN n_bars = 0 THEN 'no_bars' WHEN status IS DISTINCT FROM 'ok' THEN 'not_logged_ok'
        WHEN last_loaded IS DISTINCT FROM last_bar THEN 'log_mismatch'
        WHEN last_bar::DATE < (SELECT max({interval.time})::DATE FROM {interval.table}) THEN 'behind'
        WHEN n_days <= 5 THEN 'shallow' ELSE 'ok' END AS finding
    FROM (
        SELECT symbol, count({interval.time}) AS n_bars, count(DISTINCT {interval.time}::DATE) AS n_days,
               min({interval.time})::TIMESTAMP AS first_bar, max({interval.time})::TIMESTAMP AS last_bar
        FROM securities LEFT JOIN {interval.table} USING (symbol) WHERE is_active GROUP BY symbol
    ) LEFT JOIN (FROM load_log WHERE bar_interval = '{interval.name}') USING (symbol)"""
    for interval in INTERVALS
)

RECONCILED_SESSIONS = f"""
SELECT s.* EXCLUDE (vwap), d.close AS daily_close, s.volume / nullif(d.volume, 0) AS volume_share, CASE
    WHEN d.symbol IS NULL THEN 'no_daily_bar' WHEN s.close + d.close IS NULL THEN 'no_close'
    WHEN abs(s.close - d.close) > 0.005 * abs(d.close) THEN 'mismatch' ELSE 'match' END AS finding
FROM ({sessions("ohlcv_hourly")}) s LEFT JOIN ohlcv_daily d ON d.symbol = s.symbol AND d.date = s.date
"""
