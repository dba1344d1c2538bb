"""Streaming monitors for the feeds: price alerts and feed health metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, window

from barloom.functions.numbers import is_present
from barloom.loading.feeds import drop_future_rows
from barloom.operators.joins import DEFAULT_SALT_EXPR, lookup_join
from barloom.operators.series import BY_DATE
from barloom.operators.stacking import union_intervals
from barloom.settings import DAILY, HOURLY, TRADING_DAYS_PER_YEAR, Interval
from barloom.sources import schemas
from barloom.sources.schemas import BIGINT, DATE, DOUBLE, INSTANT, STRING
from barloom.sources.store import Store
from barloom.sources.table import Table
from barloom.streaming.runner import StreamJob

WINDOW_DURATION = "15 minutes"

RANGES_SCHEMA = schemas.build_struct(
    symbol=STRING, stored_until=DATE, range_low=DOUBLE, range_high=DOUBLE
)
ALERTS_SCHEMA = schemas.build_struct(
    symbol=STRING,
    date=DATE,
    kind=STRING,
    seq=BIGINT,
    adj_close=DOUBLE,
    range_bound=DOUBLE,
)

_WINDOW_KEY = ("bar_interval", "slot_start")
_WINDOW_DATE_EXPR = "date_from_unix_date(int(unix_seconds(slot_start) DIV 86400))"
_COUNT_COLUMNS = ("n_rows", "n_repeats", "n_no_key", "n_no_close")
HEALTH_SCHEMA = schemas.build_struct(
    bar_interval=STRING, slot_start=INSTANT, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)
_PARTIAL_COUNTS_SCHEMA = schemas.extend(HEALTH_SCHEMA, word=BIGINT)


def compute_yearly_ranges(
    bars: DataFrame, lookback_bars: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Return each symbol's latest date and min/max positive adjusted close over its last ``lookback_bars`` bars."""
    return (
        BY_DATE.newest(bars, lookback_bars)
        .groupBy("symbol")
        .agg(
            expr("max(date) AS stored_until"),
            expr("min(adj_close) FILTER (WHERE adj_close > 0) AS range_low"),
            expr("max(adj_close) FILTER (WHERE adj_close > 0) AS range_high"),
        )
    )


def alerts_table(store: Store) -> Table:
    return store.table(
        "range_alerts",
        ALERTS_SCHEMA,
        [*DAILY.key, "kind"],
        store.layout.partition(DAILY),
    )


def watch_ranges(
    store: Store, history: DataFrame, feed: DataFrame, as_of: date | None = None
) -> StreamJob:
    """Emit one alert per symbol, date and kind when a new bar closes outside its 52-week range.

    The ranges are computed from ``history`` once and persisted, so a restart uses the same bounds.
    Each alert records the triggering row with the lowest ``seq``, and corrections never retract it.
    Bars dated after ``as_of``, which defaults to the batch's processing date, are ignored.
    """
    ranges_table = store.table("alert_ranges", RANGES_SCHEMA, ["symbol"])
    target_table = alerts_table(store)
    if not ranges_table.exists():
        ranges_table.replace(compute_yearly_ranges(history))

    def process_batch(batch: DataFrame) -> None:
        valid_bars = drop_future_rows(batch, DAILY, as_of).where(
            is_present("adj_close") & expr("adj_close > 0")
        )
        breakouts = (
            lookup_join(
                valid_bars, ranges_table.read(), ["symbol"], salt_by=DEFAULT_SALT_EXPR
            )
            .where(
                "date > stored_until AND adj_close NOT BETWEEN range_low AND range_high"
            )
            .selectExpr(
                "*",
                "if(adj_close > range_high, 'new_high', 'new_low') AS kind",
                "if(adj_close > range_high, range_high, range_low) AS range_bound",
            )
        )
        alerts = breakouts.groupBy(*DAILY.key, "kind", "range_bound").agg(
            expr("min(seq) AS seq"), expr("min_by(adj_close, seq) AS adj_close")
        )
        target_table.upsert(alerts, prefer=asc("seq"))

    return StreamJob(feed, process_batch)


def health_table(store: Store) -> Table:
    return store.table("feed_health", HEALTH_SCHEMA, _WINDOW_KEY)


def watch_feeds(
    store: Store, daily_feed: DataFrame, hourly_feed: DataFrame
) -> StreamJob:
    """Count total, duplicate and invalid rows in both feeds per 15-minute ``fetched_at`` window.

    Detecting duplicates requires tracking every ``seq``. The state store holds them as a bitmap of
    64-bit words. Each word's rows are partially aggregated before the shuffle, so even a heavily
    duplicated row causes no skew. Each batch upserts the partial counts of the updated words and
    recomputes the totals of their windows.
    """
    partial_counts_table = store.table(
        "feed_health_tallies",
        _PARTIAL_COUNTS_SCHEMA,
        [*_WINDOW_KEY, "word"],
        _WINDOW_DATE_EXPR,
    )
    target_table = health_table(store)

    def select_quality_flags(interval: Interval) -> DataFrame:
        return {DAILY: daily_feed, HOURLY: hourly_feed}[interval].select(
            "fetched_at",
            expr("shiftright(seq, 6) AS word"),
            expr("shiftleft(1L, int(seq & 63)) AS bit"),
            expr(f"symbol IS NULL OR {interval.time} IS NULL AS no_key"),
            (~is_present("close")).alias("no_close"),
        )

    def process_batch(updated_counts: DataFrame) -> None:
        updated_partitions = partial_counts_table.upsert(updated_counts)
        window_totals = (
            partial_counts_table.read(updated_partitions)
            .groupBy(*_WINDOW_KEY)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        target_table.upsert(window_totals)

    grouped_by_word = union_intervals(select_quality_flags).groupBy(
        "bar_interval", window("fetched_at", WINDOW_DURATION), "word"
    )
    partial_counts = grouped_by_word.agg(
        expr("count(*) AS n_rows"),
        expr("count(*) - bit_count(bit_or(bit)) AS n_repeats"),
        expr("bit_count(bit_or(if(no_key, bit, 0))) AS n_no_key"),
        expr("bit_count(bit_or(if(no_close, bit, 0))) AS n_no_close"),
    )
    return StreamJob(
        partial_counts.withColumn("slot_start", col("window.start")), process_batch
    )
