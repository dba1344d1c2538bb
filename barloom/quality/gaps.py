"""Detect and backfill interior gaps in the daily history, which the nightly incremental load does not check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.loading.feeds import get_latest_bars
from barloom.operators.calendar import build_day_index
from barloom.operators.series import BY_DATE
from barloom.settings import DAILY
from barloom.sources.scratch import checkpoint
from barloom.sources.store import Store


def find(bars: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each symbol's first and last bar.

    A trading day is a date on which any symbol has a bar. Gaps are detected as jumps in the
    trading-day index, which avoids a cross join of all symbols and dates.
    """
    indexed_bars = bars.select(*DAILY.key).join(build_day_index(bars, "date"), "date")
    return indexed_bars.selectExpr(
        "symbol",
        f"{BY_DATE.lag('next_day')} AS gap_start",
        "previous_day AS gap_end",
        f"CAST(day_no - {BY_DATE.lag('day_no')} - 1 AS BIGINT) AS n_days",
    ).where("n_days > 0")


def find_missing_bars(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Return feed bars that fall within a symbol's stored date range but are missing from ``bars``."""
    date_ranges = bars.groupBy("symbol").agg(
        expr("min(date) AS first_date"), expr("max(date) AS last_date")
    )
    missing_bars = get_latest_bars(feed, DAILY).join(bars, DAILY.key, "left_anti")
    in_range_bars = missing_bars.join(date_ranges, "symbol").where(
        "date > first_date AND date < last_date"
    )
    return in_range_bars.drop("first_date", "last_date")


def fill_gaps(store: Store, feed: DataFrame) -> DataFrame:
    """Backfill gaps from the feed and return the inserted bars. Idempotent; existing bars are unchanged."""
    inserted_bars = checkpoint(find_missing_bars(store.read(DAILY.table), feed))
    store.bars(DAILY).upsert(inserted_bars)
    return inserted_bars.drop("seq")
