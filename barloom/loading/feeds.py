"""Clean and deduplicate raw feed rows into bars.

A feed contains every download, so bars are duplicated and a frequently polled symbol can cause heavy skew.
Feeds are therefore deduplicated by aggregation, which combines a hot key's rows map-side before the shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from barloom.functions.market_time import market_midnight, to_market_time
from barloom.functions.numbers import is_present, nan_to_null, round_volume
from barloom.operators.calendar import get_latest_days
from barloom.settings import Interval, market_now


def bar_time(interval: Interval) -> Column:
    """Return a feed row's time key as used in the store: the date, or the market's wall-clock time."""
    return to_market_time("ts") if interval.intraday else col("date")


def _day_start(interval: Interval, day: date) -> Column:
    return market_midnight(day) if interval.intraday else lit(day)


def is_on_or_after(interval: Interval, day: date) -> Column:
    """Match feed rows on or after market day ``day``. Compares the raw column to allow predicate pushdown."""
    return col(interval.time) >= _day_start(interval, day)


def is_on_or_before(interval: Interval, day: date) -> Column:
    """Match feed rows on or before market day ``day``."""
    return col(interval.time) < _day_start(interval, day + timedelta(days=1))


def drop_future_rows(
    feed: DataFrame, interval: Interval, as_of: date | None = None
) -> DataFrame:
    """Drop feed rows dated after ``as_of``, which defaults to the current market date."""
    return feed.where(is_on_or_before(interval, as_of or market_now().date()))


def get_lookback_start_date(
    feed: DataFrame, interval: Interval, as_of: date, count: int
) -> date:
    """Return the earliest of the feed's ``count`` most recent market days up to ``as_of``.

    These almost always fall within the last few weeks, so the full history is scanned only as a fallback.
    """
    feed_to_date = drop_future_rows(feed, interval, as_of)
    day_col = bar_time(interval).cast("date")
    days = get_latest_days(
        feed_to_date.where(
            is_on_or_after(interval, as_of - timedelta(days=2 * count + 7))
        ),
        day_col,
        count,
    )
    if len(days) < count:
        days = get_latest_days(feed_to_date, day_col, count)
    return min(days, default=as_of)


def clean_feed_rows(feed: DataFrame, interval: Interval) -> DataFrame:
    """Drop feed rows missing a key or close, and convert the rest to the store's types, keeping ``seq``."""
    return feed.where(
        expr(f"symbol IS NOT NULL AND {interval.time} IS NOT NULL")
        & is_present("close")
    ).select(
        "symbol",
        bar_time(interval).alias(interval.time),
        *(nan_to_null(price).alias(price) for price in interval.prices),
        round_volume("volume").alias("volume"),
        "seq",
    )


def get_latest_per_key(
    df: DataFrame, interval: Interval, order_col: str = "seq"
) -> DataFrame:
    """Keep the bar with the highest ``order_col`` for each key. Tied rows must be exact duplicates.

    Using one ``max_by`` per column instead of one over a struct keeps this a hash aggregation.
    """
    return df.groupBy(*interval.key).agg(
        *(expr(f"max_by({name}, {order_col}) AS {name}") for name in interval.values),
        expr(f"max({order_col}) AS {order_col}"),
    )


def get_latest_bars(feed: DataFrame, interval: Interval) -> DataFrame:
    """Clean the feed and return the latest version of each bar."""
    return get_latest_per_key(clean_feed_rows(feed, interval), interval)
