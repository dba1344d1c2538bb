"""Predefined queries that replay a data directory's feeds through the streaming jobs.

Each query uses an isolated store, splits the feed into several deliveries, restarts the job from its
checkpoint between them, and returns the contents of the job's output table.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.indicators.latest import LATEST_INDICATORS
from barloom.settings import AS_OF, DAILY, HOURLY, Interval
from barloom.sources.dataset import daily_bars, read_table, create_working_copy
from barloom.streaming import bars, listings, monitors
from barloom.streaming.runner import REPLAY_DELIVERIES, replay


def _read_feeds(
    spark: SparkSession, data_dir: str, *intervals: Interval
) -> dict[str, DataFrame]:
    return {
        interval.feed: read_table(spark, data_dir, interval.feed)
        for interval in intervals
    }


def _run_refresh_stream(
    spark: SparkSession, data_dir: str, interval: Interval, as_of: date
) -> DataFrame:
    store = create_working_copy(spark, data_dir, "securities", interval.table)
    replay(
        partial(bars.load_bars, store, interval, as_of=as_of),
        _read_feeds(spark, data_dir, interval),
    )
    return store.read(interval.table)


def refresh_daily_stream(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update the daily table from a stream of bars, including late rows and corrections."""
    return _run_refresh_stream(spark, data_dir, DAILY, as_of)


def refresh_hourly_stream(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update the hourly table from a stream of bars, with timestamps in the market time zone."""
    return _run_refresh_stream(spark, data_dir, HOURLY, as_of)


def indicator_stream(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update each symbol's latest indicators from a stream of new and corrected bars."""
    store = create_working_copy(spark, data_dir, DAILY.table)
    replay(
        partial(bars.track_indicators, store, as_of=as_of),
        _read_feeds(spark, data_dir, DAILY),
    )
    return bars.latest_indicators_table(store).read().select(*LATEST_INDICATORS.names)


def session_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming hourly bars and their corrections into one bar and VWAP per trading session."""
    store = create_working_copy(spark, data_dir)
    replay(partial(bars.build_sessions, store), _read_feeds(spark, data_dir, HOURLY))
    return bars.sessions_table(store).read()


def range_alert_stream(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one alert for each streaming bar that closes outside its symbol's stored 52-week range."""
    store = create_working_copy(spark, data_dir)
    job_factory = partial(
        monitors.watch_ranges, store, daily_bars(spark, data_dir), as_of=as_of
    )
    replay(job_factory, _read_feeds(spark, data_dir, DAILY))
    return monitors.alerts_table(store).read()


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, duplicate and invalid rows in both feeds per 15-minute ``fetched_at`` window."""
    store = create_working_copy(spark, data_dir)
    replay(
        partial(monitors.watch_feeds, store),
        _read_feeds(spark, data_dir, DAILY, HOURLY),
    )
    return monitors.health_table(store).read()


def universe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the securities catalog from a stream of daily listing files, in chronological order."""
    store = create_working_copy(spark, data_dir, "securities")
    lines = read_table(spark, data_dir, "listing_lines")
    min_date, max_date = lines.selectExpr("min(file_date)", "max(file_date)").collect()[
        0
    ]
    if min_date is not None:
        delivery_expr = f"datediff(file_date, DATE '{min_date}') * {REPLAY_DELIVERIES} DIV {(max_date - min_date).days + 1}"
        replay(
            partial(listings.track_catalog, store),
            {"listing_lines": listings.with_manifest(lines)},
            delivery_expr,
        )
    return store.read("securities")
