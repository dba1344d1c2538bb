"""Test data builders and DuckDB comparison helpers. All symbols, names and prices in tests are synthetic."""

import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.sources import schemas

FETCHED_AT = datetime(2025, 3, 13, 21, tzinfo=UTC)
LAST_DAY = date(2025, 3, 10)

NASDAQ_HEADER = "Symbol|Security Name|Market Category|Test Issue|Financial Status|ETF"
OTHER_HEADER = "ACT Symbol|Security Name|Exchange|ETF|Test Issue"


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name]))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with null."""
    schema = schemas.TABLES[name]
    return (
        spark.createDataFrame(arrow_table(name, rows), schema)
        if rows
        else schemas.empty(spark, schema)
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write all declared tables to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def weekdays(count: int, end_date: date = LAST_DAY) -> list[date]:
    days = (end_date - timedelta(days=offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count][::-1]


def daily_series(
    symbol: str, prices, days: list[date] | None = None, **overrides
) -> list[dict]:
    """Build daily bars closing at ``prices``, with high and low one unit above and below the close.

    ``days`` defaults to the weekdays ending on ``LAST_DAY``.
    """
    bars = []
    for day, price in zip(days or weekdays(len(prices)), prices, strict=True):
        close = None if price is None else float(price)
        ohlc = (
            {}
            if close is None
            else {"open": close, "high": close + 1, "low": close - 1, "close": close}
        )
        bars.append(
            {
                "symbol": symbol,
                "date": day,
                "adj_close": close,
                "volume": 200_000,
                **ohlc,
                **overrides,
            }
        )
    return bars


def random_walk(
    count: int, seed: int, drift: float = 0.0, noise: float = 0.02
) -> np.ndarray:
    return 50 * np.exp(np.random.default_rng(seed).normal(drift, noise, count).cumsum())


def security(symbol: str, **fields) -> dict:
    defaults = {
        "name": f"{symbol} Common Stock",
        "is_etf": False,
        "security_type": "stock",
        "is_active": True,
    }
    return {"symbol": symbol, **defaults, **fields}


def feed_row(
    seq: int, symbol: str | None, event_time, close: float | None, **fields
) -> dict:
    """Build a feed row, storing ``event_time`` in ``ts`` if it is a datetime and in ``date`` otherwise."""
    time_column = "ts" if isinstance(event_time, datetime) else "date"
    return {
        "seq": seq,
        "symbol": symbol,
        time_column: event_time,
        "close": close,
        "fetched_at": FETCHED_AT,
        **fields,
    }


def listing_lines(*files: tuple[str, date, list[str]]) -> list[dict]:
    """Build ``listing_lines`` rows from one (feed, date, lines) tuple per file."""
    lines = [
        {"file_id": file_id, "feed": feed, "file_date": file_date, "line": line}
        for file_id, (feed, file_date, file_lines) in enumerate(files)
        for line in file_lines
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_nodes(df: DataFrame, node: str) -> int:
    return len(re.findall(rf"- (?:\*\(\d+\) )?{node}\b", get_executed_plan(df)))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            is_equal = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual[name], expected[name]).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual[name].is_null().to_numpy() != expected[name].is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first: "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(data_dir, query))
