"""The loads restated in DuckDB SQL. The tests compare the two; no job runs this."""

from barloom.settings import AS_OF, DAILY, HOURLY, INTERVALS, Interval

AS_OF_DATE_SQL = f"DATE '{AS_OF}'"
ACTIVE_SYMBOLS = "SELECT symbol FROM securities WHERE is_active"

_ROUNDED_VOLUME = "try_cast(if(abs(volume - trunc(volume)) = 0.5, 2 * round(volume / 2), round(volume)) AS BIGINT)"


def _cleaned_columns_sql(interval: Interval) -> str:
    return ", ".join(
        [
            *(f"if(isnan({p}), NULL, {p}) AS {p}" for p in interval.prices),
            f"{_ROUNDED_VOLUME} AS volume",
        ]
    )


def feed_rows_sql(interval: Interval) -> str:
    """The feed in market time, with each row's market ``day``."""
    if not interval.intraday:
        return "SELECT *, date AS day FROM daily_feed"
    return "SELECT *, ts::DATE AS day FROM (SELECT * REPLACE (timezone('America/New_York', ts) AS ts) FROM hourly_feed)"


def latest_bars_sql(interval: Interval, condition: str = "true") -> str:
    """The highest ``seq`` per key among the feed rows that have a close and meet ``condition``."""
    return f"""
    SELECT symbol, {interval.time}, {_cleaned_columns_sql(interval)} FROM (
        SELECT * FROM ({feed_rows_sql(interval)})
        WHERE symbol IS NOT NULL AND day IS NOT NULL AND NOT isnan(close) AND {condition}
        QUALIFY row_number() OVER (PARTITION BY symbol, {interval.time} ORDER BY seq DESC) = 1
    )"""


def upsert_sql(interval: Interval, bars: str) -> str:
    """The bar table after ``bars`` went in."""
    return f"""
    WITH fresh AS ({bars})
    SELECT * FROM fresh UNION ALL SELECT * FROM {interval.table} ANTI JOIN fresh USING (symbol, {interval.time})"""


def _fetch_failed_sql(interval: Interval) -> str:
    return f"symbol IN (SELECT symbol FROM fetch_failures WHERE bar_interval = '{interval.name}')"


def _pending_symbols_sql(interval: Interval) -> str:
    return f"{ACTIVE_SYMBOLS} EXCEPT SELECT symbol FROM load_log WHERE bar_interval = '{interval.name}' AND status = 'ok'"


def backfill_bars_sql(interval: Interval, symbols: str) -> str:
    period = f"day BETWEEN {AS_OF_DATE_SQL} - INTERVAL {interval.backfill_years} YEAR AND {AS_OF_DATE_SQL}"
    return latest_bars_sql(
        interval,
        f"{period} AND symbol IN ({symbols}) AND NOT {_fetch_failed_sql(interval)}",
    )


def refresh_bars_sql(interval: Interval, symbols: str = ACTIVE_SYMBOLS) -> str:
    days = f"SELECT DISTINCT day FROM ({feed_rows_sql(interval)}) WHERE day <= {AS_OF_DATE_SQL} ORDER BY day DESC LIMIT 5"
    return latest_bars_sql(
        interval,
        f"day IN ({days}) AND symbol IN ({symbols}) AND NOT {_fetch_failed_sql(interval)}",
    )


def outcomes(interval: Interval, symbols: str, bars: str) -> str:
    """The log rows of a load, with ``n_rows`` and ``first_bar``."""
    return f"""
    SELECT symbol, '{interval.name}' AS bar_interval, last_bar::TIMESTAMP AS last_loaded,
           CASE WHEN {_fetch_failed_sql(interval)} THEN 'error' WHEN n_rows > 0 THEN 'ok' ELSE 'empty' END AS status,
           if({_fetch_failed_sql(interval)}, 'batch download failed', NULL) AS error,
           {AS_OF_DATE_SQL} + INTERVAL 22 HOUR AS updated_at, n_rows, first_bar
    FROM (
        SELECT symbol, count({interval.time}) AS n_rows, min({interval.time}) AS first_bar,
               max({interval.time}) AS last_bar
        FROM ({symbols}) LEFT JOIN ({bars}) USING (symbol) GROUP BY symbol
    )"""


def _backfill_outcomes_sql(interval: Interval) -> str:
    return outcomes(
        interval,
        _pending_symbols_sql(interval),
        backfill_bars_sql(interval, _pending_symbols_sql(interval)),
    )


def _refresh_outcomes_sql(interval: Interval) -> str:
    return outcomes(interval, ACTIVE_SYMBOLS, refresh_bars_sql(interval))


def _upsert_log_sql(rows: str) -> str:
    return f"""
    WITH fresh AS (SELECT * EXCLUDE (n_rows, first_bar) FROM ({rows}))
    SELECT * FROM fresh UNION ALL SELECT * FROM load_log ANTI JOIN fresh USING (symbol, bar_interval)"""


DAILY_AFTER_BACKFILL = upsert_sql(
    DAILY, backfill_bars_sql(DAILY, _pending_symbols_sql(DAILY))
)
HOURLY_AFTER_BACKFILL = upsert_sql(
    HOURLY, backfill_bars_sql(HOURLY, _pending_symbols_sql(HOURLY))
)
DAILY_AFTER_REFRESH = upsert_sql(DAILY, refresh_bars_sql(DAILY))
HOURLY_AFTER_REFRESH = upsert_sql(HOURLY, refresh_bars_sql(HOURLY))
LOG_AFTER_DAILY_BACKFILL = _upsert_log_sql(_backfill_outcomes_sql(DAILY))
LOG_AFTER_REFRESHES = _upsert_log_sql(
    " UNION ALL ".join(map(_refresh_outcomes_sql, INTERVALS))
)

LOAD_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{job}' AS job, '{interval.name}' AS bar_interval, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
           count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'empty') AS n_empty,
           count(*) FILTER (status = 'error') AS n_error
    FROM ({rows(interval)})"""
    for job, rows in (
        ("backfill", _backfill_outcomes_sql),
        ("refresh", _refresh_outcomes_sql),
    )
    for interval in INTERVALS
)

RELOAD_CHANGES = f"""
WITH compared AS (
    SELECT symbol, b.date IS NOT NULL AS loaded, s.date IS NOT NULL AS stored,
           {" OR ".join(f"b.{name} IS DISTINCT FROM s.{name}" for name in DAILY.values)} AS differs
    FROM ({backfill_bars_sql(DAILY, ACTIVE_SYMBOLS)}) b FULL JOIN ohlcv_daily s USING (symbol, date)
)
SELECT symbol, count(*) FILTER (loaded AND NOT stored) AS n_inserted,
       count(*) FILTER (loaded AND stored AND differs) AS n_changed,
       count(*) FILTER (loaded AND stored AND NOT differs) AS n_unchanged, count(loaded) AS n_stored
FROM ({ACTIVE_SYMBOLS}) LEFT JOIN compared USING (symbol) GROUP BY symbol
"""

REQUEST_BATCHES = """
SELECT *, ceil(position / 100)::BIGINT AS batch_no FROM (
    SELECT bar_interval, symbol, status AS last_status,
           row_number() OVER (PARTITION BY bar_interval ORDER BY symbol) AS position
    FROM (SELECT symbol, unnest(['daily', 'hourly']) AS bar_interval FROM securities WHERE is_active)
    LEFT JOIN load_log USING (symbol, bar_interval) WHERE status IS DISTINCT FROM 'ok'
)
"""

LONG_BARS = rf"""
WITH cells AS (
    SELECT row_id, frame_id, bar_interval, coalesce(header.ticker, symbols[1]) AS symbol, cell,
           replace(lower(header.field), ' ', '_') AS field,
           CASE WHEN bar_interval = 'daily' THEN try_cast(bar_time AS DATE)::TIMESTAMP
                WHEN regexp_matches(bar_time, ':\d\d[+-]\d\d:\d\d$')
                    THEN timezone('America/New_York', try_cast(bar_time AS TIMESTAMPTZ))
                ELSE try_strptime(bar_time, '%Y-%m-%d %H:%M:%S') END AS moment
    FROM (SELECT *, unnest(headers) AS header, unnest(cells) AS cell FROM wide_frames)
), bars AS (
    SELECT row_id, frame_id, bar_interval, symbol, moment AS bar_time,
           {", ".join(f"first(cell) FILTER (field = '{name}') AS {name}" for name in DAILY.values)}
    FROM cells WHERE moment IS NOT NULL AND symbol IS NOT NULL AND NOT (bar_interval = 'hourly' AND field = 'adj_close')
    GROUP BY ALL
)
SELECT row_id, frame_id, bar_interval, symbol, bar_time, {_cleaned_columns_sql(DAILY)} FROM bars WHERE NOT isnan(bars.close)
"""

WRITTEN_FRAME_BARS = f"""
SELECT b.* EXCLUDE (row_id, frame_id), if(coalesce(d.symbol, h.symbol) IS NULL, 'inserted', 'replaced') AS outcome
FROM ({LONG_BARS}) b
LEFT JOIN ohlcv_daily d ON d.symbol = if(bar_interval = 'daily', b.symbol, NULL) AND d.date = bar_time::DATE
LEFT JOIN ohlcv_hourly h ON h.symbol = if(bar_interval = 'hourly', b.symbol, NULL) AND h.ts = bar_time
QUALIFY row_id = max(row_id) OVER (PARTITION BY bar_interval, b.symbol, bar_time)
"""

COMPACTED_FEED = f"""
WITH deliveries AS (
    SELECT DISTINCT seq, symbol, date, {_cleaned_columns_sql(DAILY)} FROM daily_feed f
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND NOT isnan(f.close)
), compared AS (
    SELECT *, lag(seq) OVER w IS NOT NULL
              AND ({" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in DAILY.values)}) AS revised
    FROM deliveries WINDOW w AS (PARTITION BY symbol, date ORDER BY seq)
)
SELECT * EXCLUDE (seq, revised), count(*) OVER w AS n_deliveries, (sum(revised::INT) OVER w)::BIGINT AS n_revisions,
       first(close) OVER w AS first_close
FROM compared WINDOW w AS (PARTITION BY symbol, date ORDER BY seq) QUALIFY lead(seq) OVER w IS NULL
"""
