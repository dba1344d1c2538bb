"""Parsing and auditing of the pipe-delimited listing files.

Each file has its own header row, and the columns vary by feed and date, so no single CSV schema
fits. Lines are split with regular expressions, and fields are then looked up by header name.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from barloom.operators.joins import broadcast_if_small

FOOTER = "File Creation Time"
MIN_SIZE_PCT = 95

# Maps each output column to a SQL expression for its source header name.
FIELDS = {
    "raw_symbol": "if(feed = 'nasdaq', 'Symbol', 'ACT Symbol')",
    "security_name": "'Security Name'",
    "exchange_code": "'Exchange'",
    "market_category": "'Market Category'",
    "financial_status": "'Financial Status'",
    "etf": "'ETF'",
    "test_issue": "'Test Issue'",
}

# Possessive quantifiers prevent backtracking and stack overflows on very long names.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^|]*+'

# Salt the join key to spread a huge file over 1,024 tasks when the headers are too large to broadcast.
_BLOCK = "pmod(line_id DIV 100000, 1024)"
_HEADER_KEY = ["file_id", "feed", "block"]

_IS_FOOTER = f"startswith(line, '{FOOTER}')"
_HAS_CONTENT = f"line <> '' AND NOT {_IS_FOOTER}"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quoted field is unterminated."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.rlike(rf"^{_QUOTED}\z"), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    terminated = concat(line, lit("|"))
    return when(~line.contains('"'), split(line, r"\|")).when(
        terminated.rlike(rf"^(?:{_FIELD}\|)*+\z"),
        transform(regexp_extract_all(terminated, lit(rf"\G({_FIELD})\|")), unquote),
    )


def parse(lines: DataFrame) -> DataFrame:
    """Parse listing lines into string columns, setting ``fault`` on malformed lines.

    Headers, footers and empty lines are skipped. Only empty or missing fields become null; the
    tickers ``NA`` and ``NULL`` are preserved.
    """
    salted_lines = lines.selectExpr("*", f"{_BLOCK} AS block")
    field_indexes = ", ".join(
        f"int(array_position(header, {header_sql})) - 1 AS {name}"
        for name, header_sql in FIELDS.items()
    )
    headers = (
        salted_lines.groupBy(*_HEADER_KEY)
        .agg(expr("min(struct(line_id, line)) AS top"))
        .withColumn("top", expr("min(top) OVER (PARTITION BY file_id)"))
        .withColumn("header", split_fields(col("top.line")))
        .selectExpr(
            *_HEADER_KEY,
            "top.line_id AS header_id",
            "size(header) AS width",
            f"struct({field_indexes}) AS place",
        )
    )
    fault_sql = "CASE WHEN fields IS NULL THEN 'unclosed_quote' WHEN size(fields) > width THEN 'extra_fields' END"
    # The explode blocks predicate pushdown. Without it, each filter on a field would split the line again.
    fields = explode(array(split_fields(col("line"))))
    return (
        salted_lines.join(broadcast_if_small(headers), _HEADER_KEY)
        .where(f"line_id > header_id AND {_HAS_CONTENT}")
        .withColumn("fields", fields)
        .selectExpr(
            *lines.columns,
            *(f"nullif(get(fields, place.{name}), '') AS {name}" for name in FIELDS),
            f"{fault_sql} AS fault",
        )
    )


def entries(lines: DataFrame) -> DataFrame:
    """Return the well-formed entries from all files."""
    return (
        parse(lines)
        .where("fault IS NULL")
        .selectExpr("line_id", "feed", "file_date", *FIELDS)
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``entries``, with the reason in ``fault``."""
    return parse(lines).where("fault IS NOT NULL").selectExpr(*lines.columns, "fault")


def audit_listing_files(
    lines: DataFrame, min_size_pct: int = MIN_SIZE_PCT
) -> DataFrame:
    """Count entries per feed and day, flagging a missing footer or a sharp drop in count as ``suspect``.

    Run this before a catalog update, which delists any symbol missing from the files.
    """
    file_stats = lines.groupBy("feed", "file_date", "file_id").agg(
        expr(f"bool_or({_IS_FOOTER}) AS complete"),
        expr(
            f"count_if({_HAS_CONTENT}) - CAST(min_by({_HAS_CONTENT}, line_id) AS INT) AS n_entries"
        ),
    )
    daily_stats = file_stats.groupBy("feed", "file_date").agg(
        expr("count(*) AS n_files"),
        expr("count_if(NOT complete) AS n_cut_off"),
        expr("sum(n_entries) AS n_entries"),
    )
    with_previous = daily_stats.selectExpr(
        "*",
        "lag(n_entries) OVER (PARTITION BY feed ORDER BY file_date) AS previous_entries",
    )
    is_undersized = (
        f"coalesce(100 * n_entries < {min_size_pct} * previous_entries, false)"
    )
    return with_previous.selectExpr("*", f"n_cut_off > 0 OR {is_undersized} AS suspect")


def find_suspect_feeds(lines: DataFrame, file_date: date | None) -> list[str]:
    """Return the feeds that ``audit_listing_files`` flags as suspect on ``file_date``."""
    return sorted(
        row.feed
        for row in audit_listing_files(lines)
        .where(col("suspect") & (col("file_date") == file_date))
        .collect()
    )
