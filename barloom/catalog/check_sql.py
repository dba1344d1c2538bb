"""The catalog queries restated in DuckDB SQL. The tests compare the two; no job runs this."""

from barloom.catalog.universe import ATTRIBUTES

# Walks each line field by field, a different method from the regular expressions of the job.
_SPLIT_LINES_SQL = r"""
WITH RECURSIVE walk(line_id, rest, fields) AS (
    SELECT line_id, line || '|', []::VARCHAR[] FROM listing_lines
    UNION ALL
    SELECT line_id, substr(rest, length(raw) + 2),
           list_append(fields, if(regexp_full_match(raw, '"([^"]|"")*"'), replace(raw[2:-2], '""', '"'), raw))
    FROM (
        SELECT *, if(rest[1] = '"', nullif(regexp_extract(rest, '^("([^"]|"")*"([^"|][^|]*)?)\|', 1), ''),
                     split_part(rest, '|', 1)) AS raw
        FROM walk WHERE rest <> ''
    ) WHERE raw IS NOT NULL
)
SELECT l.*, w.fields, first(w.fields) OVER file AS header, row_number() OVER file AS line_no
FROM listing_lines l LEFT JOIN walk w ON w.line_id = l.line_id AND w.rest = ''
WINDOW file AS (PARTITION BY file_id ORDER BY l.line_id)
QUALIFY line_no > 1 AND line <> '' AND line NOT LIKE 'File Creation Time%'
"""


def _field_sql(title: str) -> str:
    return f"nullif(fields[list_position(header, '{title}')], '')"


def _trim_sql(column: str) -> str:
    space = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({column}, '^{space}|{space}$', '', 'g')"


def _security_type_sql(rows: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN is_etf THEN 'etf'
        WHEN s LIKE '%-P' OR s LIKE '%-P_' OR n SIMILAR TO '(?s).*(preferred|pfd|depositary).*' THEN 'preferred'
        WHEN s LIKE '%-U' OR n LIKE '%units%' OR n LIKE '% unit' THEN 'unit'
        WHEN s LIKE '%-W' OR s LIKE '%-WS' OR n LIKE '%warrant%' THEN 'warrant'
        WHEN s LIKE '%-R' OR s LIKE '%-RT' OR n LIKE '%rights%' THEN 'right'
        WHEN n SIMILAR TO '(?s).*(notes|debenture|subordinated|% ).*' THEN 'note'
        WHEN n LIKE '%acquisition corp%' OR n LIKE '%acquisition company%' THEN 'spac'
        WHEN n LIKE '%fund%' THEN 'fund'
        ELSE 'stock' END AS ruled
    FROM (SELECT *, upper(symbol) AS s, lower(coalesce(name, '')) AS n FROM {rows})
    """


LISTING_ENTRIES = f"""
SELECT line_id, feed, file_date, if(feed = 'nasdaq', {_field_sql("Symbol")}, {_field_sql("ACT Symbol")}) AS raw_symbol,
       {_field_sql("Security Name")} AS security_name, {_field_sql("Exchange")} AS exchange_code,
       {_field_sql("Market Category")} AS market_category, {_field_sql("Financial Status")} AS financial_status,
       {_field_sql("ETF")} AS etf, {_field_sql("Test Issue")} AS test_issue
FROM ({_SPLIT_LINES_SQL}) WHERE len(fields) <= len(header)
"""

MALFORMED_LINES = f"""
SELECT line_id, file_id, feed, file_date, line, if(fields IS NULL, 'unclosed_quote', 'extra_fields') AS fault
FROM ({_SPLIT_LINES_SQL}) WHERE fields IS NULL OR len(fields) > len(header)
"""

LISTING_FILE_SIZES = """
WITH days AS (
    SELECT feed, file_date, count(DISTINCT file_id) AS n_files,
           n_files - count(DISTINCT file_id) FILTER (footer) AS n_cut_off,
           count(*) FILTER (NOT footer AND line <> '' AND line_id > top) AS n_entries
    FROM (SELECT *, line LIKE 'File Creation Time%' AS footer, min(line_id) OVER (PARTITION BY file_id) AS top
          FROM listing_lines)
    GROUP BY feed, file_date
)
SELECT *, n_cut_off > 0 OR coalesce(n_entries < 0.95 * previous_entries, false) AS suspect
FROM (SELECT *, lag(n_entries) OVER (PARTITION BY feed ORDER BY file_date) AS previous_entries FROM days)
"""

_CLEAN_ENTRIES = rf"""
WITH cleaned AS (
    SELECT file_date, feed, line_id, {_trim_sql("raw_symbol")} AS source_symbol, {_trim_sql("security_name")} AS name,
           {_trim_sql("exchange_code")} AS code, coalesce(etf = 'Y', false) AS is_etf,
           if(feed = 'nasdaq', {_trim_sql("market_category")}, NULL) AS market_category,
           if(feed = 'nasdaq', {_trim_sql("financial_status")}, NULL) AS financial_status,
           replace(regexp_replace(upper(source_symbol), '\$', '-P'), '.', '-') AS symbol
    FROM ({LISTING_ENTRIES}) WHERE test_issue IS DISTINCT FROM 'Y'
)
SELECT feed, line_id, file_date, symbol, source_symbol, name,
       CASE WHEN feed = 'nasdaq' THEN 'NASDAQ' WHEN code = 'A' THEN 'NYSE American' WHEN code = 'N' THEN 'NYSE'
            WHEN code = 'P' THEN 'NYSE Arca' WHEN code = 'Z' THEN 'Cboe BZX' WHEN code = 'V' THEN 'IEX'
            ELSE code END AS exchange,
       is_etf, ruled AS security_type, market_category, financial_status
FROM ({_security_type_sql("cleaned")}) WHERE symbol <> ''
"""

_DEDUP_WINDOW = (
    "OVER (PARTITION BY file_date, symbol ORDER BY feed <> 'nasdaq', line_id)"
)

_DAILY_UNIVERSES = f"SELECT * EXCLUDE (feed, line_id) FROM ({_CLEAN_ENTRIES}) QUALIFY row_number() {_DEDUP_WINDOW} = 1"

DROPPED_DUPLICATES = f"""
SELECT file_date, symbol, line_id, feed, source_symbol, name, first(line_id) {_DEDUP_WINDOW} AS kept_line_id,
       first(name) {_DEDUP_WINDOW} AS kept_name, fields IS DISTINCT FROM first(fields) {_DEDUP_WINDOW} AS differs
FROM (SELECT *, [{", ".join(f"{name}::VARCHAR" for name in ATTRIBUTES)}] AS fields FROM ({_CLEAN_ENTRIES}))
QUALIFY row_number() {_DEDUP_WINDOW} > 1
"""

LATEST_UNIVERSE = f"""
SELECT * EXCLUDE (file_date) FROM ({_DAILY_UNIVERSES}) WHERE file_date = (SELECT max(file_date) FROM listing_lines)
"""

LISTING_VERSIONS = f"""
WITH days AS (
    SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM listing_lines)
), marked AS (
    SELECT *, lag([next_date::VARCHAR, name, exchange, security_type, financial_status]) OVER w
              IS DISTINCT FROM [file_date::VARCHAR, name, exchange, security_type, financial_status] AS starts
    FROM ({_DAILY_UNIVERSES}) JOIN days USING (file_date) WINDOW w AS (PARTITION BY symbol ORDER BY file_date)
)
SELECT symbol, min(file_date) AS valid_from, last(next_date ORDER BY file_date) AS valid_to,
       name, exchange, security_type, financial_status
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY file_date) AS version FROM marked)
GROUP BY symbol, version, name, exchange, security_type, financial_status
"""


def _catalog_after_sql(days: str) -> str:
    return f"""
    WITH days AS ({days}), listed AS (
        SELECT *, min(file_date) OVER (PARTITION BY symbol) AS first_day,
               (SELECT min(d.file_date) FROM days d WHERE d.file_date > u.file_date) AS dropped_on
        FROM ({_DAILY_UNIVERSES}) u WHERE file_date IN (FROM days)
        QUALIFY file_date = max(file_date) OVER (PARTITION BY symbol)
    )
    SELECT l.* EXCLUDE (file_date, first_day, dropped_on), dropped_on IS NULL AS is_active,
           if(s.symbol IS NULL, first_day, s.first_seen) AS first_seen, file_date AS last_seen,
           coalesce(dropped_on, file_date) + INTERVAL 22 HOUR AS updated_at
    FROM listed l LEFT JOIN securities s ON s.symbol = l.symbol
    UNION ALL
    SELECT * REPLACE (
        false AS is_active,
        if(is_active IS FALSE, updated_at, (SELECT min(file_date) FROM days) + INTERVAL 22 HOUR) AS updated_at
    )
    FROM securities ANTI JOIN listed USING (symbol)
    """


CATALOG_AFTER_LATEST_DAY = _catalog_after_sql(
    "SELECT max(file_date) AS file_date FROM listing_lines"
)
CATALOG_AFTER_EVERY_DAY = _catalog_after_sql(
    "SELECT DISTINCT file_date FROM listing_lines"
)

CATALOG_CHANGES = f"""
WITH listed AS ({LATEST_UNIVERSE})
SELECT symbol, 'added' AS change, '' AS fields, NULL::VARCHAR AS old_name, name AS new_name
FROM listed ANTI JOIN securities USING (symbol)
UNION ALL
SELECT symbol, 'delisted', '', name, NULL FROM securities ANTI JOIN listed USING (symbol) WHERE is_active IS NOT FALSE
UNION ALL
SELECT symbol, if(is_active, 'amended', 'relisted'),
       concat_ws(', ', {", ".join(f"if(s.{a} IS DISTINCT FROM l.{a}, '{a}', NULL)" for a in ATTRIBUTES)}) AS differing,
       s.name, l.name
FROM securities s JOIN listed l USING (symbol) WHERE is_active IS NOT TRUE OR differing <> ''
"""

RECLASSIFIED_TYPES = f"""
SELECT symbol, ruled AS security_type, t.security_type IS DISTINCT FROM ruled AS changed
FROM ({_security_type_sql("securities")}) t
"""

CURRENT_SYMBOLS = """
WITH RECURSIVE successors AS (
    SELECT a.symbol, first(b.symbol ORDER BY b.first_seen, b.symbol) AS successor
    FROM securities a JOIN securities b
      ON a.name = b.name AND b.first_seen - a.last_seen BETWEEN 1 AND 7 AND b.last_seen > a.last_seen
    WHERE NOT a.is_active GROUP BY a.symbol
), chain(symbol, reached, steps) AS (
    SELECT symbol, symbol, 0::BIGINT FROM securities
    UNION ALL
    SELECT c.symbol, s.successor, steps + 1 FROM chain c JOIN successors s ON s.symbol = c.reached
)
SELECT symbol, arg_max(reached, steps) AS current_symbol, max(steps) AS n_changes FROM chain GROUP BY symbol
"""
