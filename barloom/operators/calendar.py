"""Calendars derived from the dates in a table.

A calendar has at most 366 rows per year regardless of the table's size, so it is safe to sort in a
single partition, broadcast or collect.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, trunc


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def newest_day(df: DataFrame, date_col: str = "date") -> date | None:
    return df.selectExpr(f"max({date_col})").collect()[0][0]


def get_latest_days(df: DataFrame, date_col: Column, count: int) -> list[date]:
    """Return the latest ``count`` distinct values of ``date_col`` in ascending order."""
    days = df.select(date_col.alias("day")).where("day IS NOT NULL").distinct()
    return sorted(row.day for row in days.orderBy(desc("day")).limit(count).collect())


def build_day_index(df: DataFrame, date_col: str) -> DataFrame:
    """Build a broadcast lookup of distinct ``date_col`` values with ``day_no``, ``previous_day`` and ``next_day``."""
    window = f"OVER (ORDER BY {date_col})"
    days = df.select(date_col).distinct()
    return broadcast(
        days.selectExpr(
            date_col,
            f"row_number() {window} AS day_no",
            f"lag({date_col}) {window} AS previous_day",
            f"lead({date_col}) {window} AS next_day",
        )
    )


def get_month_ends(bars: DataFrame) -> DataFrame:
    """Return the latest date (``as_of``) in ``bars`` for each calendar month."""
    return (
        bars.groupBy(trunc("date", "month"))
        .agg(F.max("date").alias("as_of"))
        .select("as_of")
    )
