"""Brute-force DuckDB SQL reference implementations of the research queries, used only to verify results in tests."""

from barloom.indicators.check_sql import DAILY_WINDOW_INDICATORS
from barloom.screens.check_sql import MATCHES_PER_MONTH_END, MONTH_ENDS
from barloom.settings import BENCHMARK

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY date)"

PRICED_BARS = f"""
SELECT *, row_number() OVER w AS bar_no, adj_close / lag(adj_close) OVER w - 1 AS ret
FROM ohlcv_daily WHERE adj_close > 0 {_SERIES_WINDOW}
"""


def sessions(hourly_table: str) -> str:
    return f"""
    SELECT symbol, ts::DATE AS date, count(*) AS n_bars, any_value(h.open ORDER BY ts) AS open, max(h.high) AS high,
           min(h.low) AS low, any_value(h.close ORDER BY ts DESC) AS close, sum(h.volume)::BIGINT AS volume,
           sum(h.close * h.volume) FILTER (h.volume > 0) / sum(h.volume) FILTER (h.volume > 0) AS vwap
    FROM {hourly_table} h GROUP BY symbol, ts::DATE"""


RESAMPLED_BARS = """
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, count(*) AS n_bars,
       any_value(open * factor ORDER BY date) AS adj_open, max(high * factor) AS adj_high, min(low * factor) AS adj_low,
       last(adj_close ORDER BY date) AS adj_close, sum(volume)::BIGINT AS volume
FROM (SELECT *, adj_close / close AS factor, unnest(['week', 'month']) AS period
      FROM ohlcv_daily WHERE close > 0 AND adj_close > 0)
GROUP BY symbol, period, period_start
"""

TURNOVER = """
SELECT month_start, coalesce(venue, 'all') AS exchange, coalesce(kind, 'all') AS security_type,
       count(DISTINCT symbol) AS n_symbols, count(*) AS n_bars, sum(close * volume) AS dollar_volume
FROM (
    SELECT *, date_trunc('month', date)::DATE AS month_start, coalesce(exchange, 'unknown') AS venue,
           coalesce(security_type, 'unknown') AS kind
    FROM ohlcv_daily LEFT JOIN securities USING (symbol) WHERE close > 0 AND volume > 0
) GROUP BY month_start, CUBE (venue, kind)
"""

VOLUME_PROFILES = """
SELECT symbol, hour(ts)::INT AS hour_of_day, count(*) AS n_bars, sum(volume)::BIGINT AS volume,
       sum(volume / session_volume / n_sessions) AS mean_share
FROM (
    SELECT *, sum(volume) OVER (PARTITION BY symbol, ts::DATE) AS session_volume,
           count(DISTINCT ts::DATE) OVER (PARTITION BY symbol) AS n_sessions
    FROM ohlcv_hourly WHERE volume > 0
) GROUP BY symbol, hour_of_day
"""

HOURLY_CONTEXT = f"""
SELECT h.symbol, ts, h.close, d.date AS daily_date, d.close AS prior_close, sma_50, sma_200,
       h.close / nullif(d.close, 0) - 1 AS price_change
FROM ohlcv_hourly h ASOF LEFT JOIN ({DAILY_WINDOW_INDICATORS}) d ON h.symbol = d.symbol AND h.ts::DATE > d.date
"""

BREADTH = f"""
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS ad_line FROM (
    SELECT date, count(*) AS n_symbols, count(*) FILTER (ret > 0) AS advancers, count(*) FILTER (ret < 0) AS decliners,
           count(*) FILTER (bar_no > 252 AND adj_close > top) AS new_highs,
           count(*) FILTER (bar_no > 252 AND adj_close < bottom) AS new_lows,
           avg((adj_close > mean)::INT) FILTER (bar_no >= 200) AS share_above_200
    FROM (
        SELECT *, max(adj_close) OVER (w ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING) AS top,
               min(adj_close) OVER (w ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING) AS bottom,
               avg(adj_close) OVER (w ROWS 199 PRECEDING) AS mean
        FROM ({PRICED_BARS}) {_SERIES_WINDOW}
    ) GROUP BY date
)
"""

MOVERS = f"""
SELECT date, if(ret > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY date, sign(ret) ORDER BY -abs(ret), symbol) AS position, symbol, ret
FROM ({PRICED_BARS}) WHERE ret <> 0 AND adj_close > 5 AND volume > 100000 QUALIFY position <= 10
"""

EQUAL_WEIGHT_INDEXES = f"""
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY security_type ORDER BY date) AS index_level FROM (
    SELECT coalesce(security_type, 'unknown') AS security_type, date, count(*) AS n_symbols, avg(ret) AS mean_return
    FROM ({PRICED_BARS}) LEFT JOIN securities USING (symbol) WHERE ret BETWEEN -0.5 AND 1 GROUP BY 1, 2
)
"""

SURVIVORSHIP = f"""
SELECT year(date)::INT AS year, count(*) AS n_days, product(1 + everyone) - 1 AS market_return,
       product(1 + survivors) - 1 AS survivor_return, survivor_return - market_return AS bias
FROM (
    SELECT date, avg(ret) AS everyone, avg(if(is_active, ret, NULL)) AS survivors
    FROM ({PRICED_BARS}) LEFT JOIN securities USING (symbol) WHERE ret BETWEEN -0.5 AND 1 GROUP BY date
) GROUP BY 1
"""

MOMENTUM_DECILES = f"""
WITH measured AS (
    SELECT date, symbol, adj_close / lag(adj_close, 120) OVER w - 1 AS momentum,
           lead(adj_close, 20) OVER w / adj_close - 1 AS afterwards
    FROM ({PRICED_BARS}) {_SERIES_WINDOW}
)
SELECT date, decile::INT AS decile, count(*) AS n_symbols, avg(momentum) AS mean_momentum,
       avg(afterwards) AS mean_forward_return
FROM (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY date ORDER BY momentum, symbol) - 1)
                  // count(*) OVER (PARTITION BY date) AS decile
    FROM measured WHERE momentum IS NOT NULL
) GROUP BY date, decile
"""

RISK_SUMMARIES = f"""
WITH peaks AS (SELECT *, max(adj_close) OVER w AS peak FROM ({PRICED_BARS}) {_SERIES_WINDOW}),
totals AS (
    SELECT symbol, count(ret) AS n_returns,
           last(adj_close ORDER BY date) / first(adj_close ORDER BY date) - 1 AS total_return,
           stddev_samp(ret) * sqrt(252) AS volatility,
           if(volatility < 1e-12, NULL, 252 * avg(ret) / volatility) AS sharpe,
           max(1 - adj_close / peak) AS max_drawdown,
           if(max_drawdown > 0, first(date ORDER BY 1 - adj_close / peak DESC, date), NULL) AS trough_date
    FROM peaks GROUP BY symbol HAVING count(ret) >= 2
)
SELECT * EXCLUDE (trough_date),
       (SELECT max(date) FROM peaks p
        WHERE p.symbol = t.symbol AND date <= trough_date AND adj_close = peak) AS peak_date,
       trough_date
FROM totals t
"""

ROLLING_BETAS = f"""
WITH returns AS (FROM ({PRICED_BARS}) WHERE ret IS NOT NULL)
SELECT symbol, date, if(market_varies, slope, NULL) AS beta, if(market_varies, intercept, NULL) AS alpha,
       if(market_varies AND varies, pearson, NULL) AS correlation
FROM (
    SELECT symbol, date, count(*) OVER w AS pairs, regr_slope(ret, market) OVER w AS slope,
           regr_intercept(ret, market) OVER w AS intercept, corr(ret, market) OVER w AS pearson,
           min(market) OVER w < max(market) OVER w AS market_varies, min(ret) OVER w < max(ret) OVER w AS varies
    FROM returns JOIN (SELECT date, ret AS market FROM returns WHERE symbol = '{BENCHMARK}') USING (date)
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
) WHERE pairs = 60
"""

TREND_PORTFOLIO = f"""
WITH periods AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS held_until FROM ({MONTH_ENDS})),
returns AS (
    SELECT as_of, held_until, symbol,
           arg_max(adj_close, date) / arg_max(adj_close, date) FILTER (date <= as_of) - 1 AS ret
    FROM periods JOIN ohlcv_daily ON date <= held_until WHERE adj_close > 0 GROUP BY as_of, held_until, symbol
), months AS (
    SELECT as_of, held_until, count(*) AS n_picks, avg(ret) AS portfolio_return
    FROM ({MATCHES_PER_MONTH_END}) JOIN returns USING (as_of, symbol) GROUP BY as_of, held_until
)
SELECT m.*, ret AS benchmark_return, product(1 + portfolio_return) OVER (ORDER BY as_of) AS growth
FROM months m LEFT JOIN (SELECT as_of, ret FROM returns WHERE symbol = '{BENCHMARK}') USING (as_of)
"""

CROSS_TRADES = f"""
WITH bars AS (FROM ({DAILY_WINDOW_INDICATORS}) WHERE p > 0)
SELECT a.symbol, a.date AS entry_date, b.date AS exit_date, a.p AS entry_price, b.p AS exit_price,
       b.p / a.p - 1 AS trade_return, b.bar_no - a.bar_no AS n_bars, b.death_cross IS NOT TRUE AS is_open
FROM bars a JOIN bars b ON a.symbol = b.symbol AND b.date >= a.date WHERE a.golden_cross
QUALIFY row_number() OVER (PARTITION BY a.symbol, a.date ORDER BY is_open, if(is_open, -b.bar_no, b.bar_no)) = 1
"""

TRAILING_STOP_TRADES = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, date, p, atr_14, lead(date) OVER w IS NULL AS is_last,
           row_number() OVER w > 20 AND p > max(p) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS signal
    FROM ({DAILY_WINDOW_INDICATORS}) WHERE p > 0 {_SERIES_WINDOW}
), possible AS MATERIALIZED (
    SELECT * EXCLUDE (is_last) FROM (
        SELECT a.symbol, a.date AS entry_date, b.date AS exit_date, a.p AS entry_price, b.p AS exit_price,
               b.p / a.p - 1 AS trade_return, b.is_last,
               (b.date > a.date AND b.p < max(b.p) OVER (PARTITION BY a.symbol, a.date ORDER BY b.date) - 3 * b.atr_14)
                   IS NOT TRUE AS is_open
        FROM bars a JOIN bars b ON a.symbol = b.symbol AND b.date >= a.date WHERE a.signal
    ) WHERE is_last OR NOT is_open QUALIFY exit_date = min(exit_date) OVER (PARTITION BY symbol, entry_date)
), taken(symbol, entry_date) AS (
    SELECT symbol, min(entry_date) FROM possible GROUP BY symbol
    UNION ALL
    SELECT held.symbol, min(later.entry_date)
    FROM taken JOIN possible held USING (symbol, entry_date)
    JOIN possible later ON later.symbol = held.symbol AND later.entry_date > held.exit_date GROUP BY held.symbol
)
SELECT * FROM possible SEMI JOIN taken USING (symbol, entry_date)
"""

FORWARD_RETURNS = f"""
WITH bars AS (FROM ({DAILY_WINDOW_INDICATORS}) WHERE p > 0), signals AS (
    SELECT symbol, bar_no, p, unnest([
        'all_bars', if(golden_cross, 'golden_cross', NULL), if(death_cross, 'death_cross', NULL),
        if(30 - rsi_14 > 1e-9 AND above_sma_200, 'oversold', NULL), if(rsi_14 - 70 > 1e-9, 'overbought', NULL)
    ]) AS signal FROM bars
)
SELECT signal, horizon, count(*) AS n, avg(b.p / s.p - 1) AS mean_return, median(b.p / s.p - 1) AS median_return,
       avg((b.p > s.p)::INT) AS hit_rate
FROM (SELECT *, unnest([5, 20, 60]) AS horizon FROM signals WHERE signal IS NOT NULL) s
JOIN bars b ON b.symbol = s.symbol AND b.bar_no = s.bar_no + horizon GROUP BY signal, horizon
"""

RECENT_RETURNS = f"""
SELECT symbol, date, ret FROM ({PRICED_BARS})
WHERE ret IS NOT NULL AND date IN (SELECT DISTINCT date FROM ohlcv_daily ORDER BY date DESC LIMIT 120)
WINDOW s AS (PARTITION BY symbol) QUALIFY count(*) OVER s = 120 AND min(ret) OVER s < max(ret) OVER s
"""

_CORRELATIONS = f"""
WITH recent AS ({RECENT_RETURNS})
SELECT a.symbol, b.symbol AS peer, corr(a.ret, b.ret) AS correlation
FROM recent a JOIN recent b USING (date) GROUP BY ALL
"""

PEERS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer) AS position,
       peer, correlation
FROM ({_CORRELATIONS}) WHERE symbol <> peer QUALIFY position <= 5
"""

CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM ({_CORRELATIONS}) WHERE correlation >= 0.8),
reach(symbol, member) AS (
    SELECT symbol, peer FROM links UNION SELECT r.symbol, l.peer FROM reach r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) - 1 FROM links l WHERE l.symbol = r.symbol) AS n_links
FROM reach r GROUP BY symbol
"""

TAIL_RISKS = f"""
SELECT *, avg(breach::DOUBLE) OVER (PARTITION BY symbol, level ORDER BY date) AS breach_rate
FROM (
    SELECT symbol, date, level, loss, worst[k] AS value_at_risk, list_avg(worst[:k]) AS expected_shortfall,
           loss - worst[k] > 1e-9 AS breach
    FROM (
        SELECT symbol, date, -ret AS loss,
               list_reverse_sort(list(-ret) OVER (w ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)) AS worst
        FROM ({PRICED_BARS}) WHERE bar_no > 1 {_SERIES_WINDOW}
    ), (VALUES (95, 13), (99, 3)) tails(level, k)
    WHERE len(worst) = 250
)"""

QUARTERS_OUT_OF_SAMPLE = f"""
WITH tradable AS (
    SELECT symbol, date_trunc('quarter', date)::DATE AS quarter_start, ln(adj_close / lag(adj_close) OVER w) AS gain,
           list(adj_close) OVER (w ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS before
    FROM ({PRICED_BARS}) {_SERIES_WINDOW} QUALIFY bar_no > 200
), signals AS (
    SELECT *, list_avg(before[-fast:]) > 1.000000001::DOUBLE * list_avg(before[-slow:]) AS holds
    FROM tradable, unnest([5, 10, 20, 50]) f(fast), unnest([20, 50, 100, 200]) s(slow) WHERE fast < slow
), quarters AS (
    SELECT symbol, quarter_start, fast, slow, count(*) AS n_bars, count(*) FILTER (holds) AS n_held,
           sum(if(holds, gain, 0)) AS test_gain, sum(gain) AS hold_gain
    FROM signals GROUP BY ALL
), trained AS (
    SELECT symbol, quarter_start, fast, slow, sum(test_gain) OVER earlier AS train_gain,
           n_bars, n_held, test_gain, hold_gain
    FROM quarters
    WINDOW earlier AS (
        PARTITION BY symbol, fast, slow ORDER BY quarter_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY sum(n_bars) OVER earlier >= 126
)
FROM (FROM trained QUALIFY train_gain >= max(train_gain) OVER (PARTITION BY symbol, quarter_start) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY symbol, quarter_start ORDER BY slow, fast) = 1
"""
