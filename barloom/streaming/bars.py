"""Streaming jobs that upsert landed bars into the bar tables and update their derived tables.

These jobs keep no state in Spark. Each bar is stored with the ``seq`` of its source row, so the
table can distinguish corrections from late duplicates regardless of arrival order.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from barloom.functions.market_time import timestamp_ntz_literal
from barloom.indicators.latest import (
    ANCHORED_INDICATORS,
    anchored_indicators,
    update_from_anchors,
)
from barloom.loading import feeds
from barloom.loading.worklist import get_active_symbols
from barloom.operators.joins import can_broadcast
from barloom.research.rollups import sessions
from barloom.settings import DAILY, HOURLY, Interval, market_now
from barloom.sources import schemas
from barloom.sources.schemas import BIGINT, DATE, DOUBLE, STRING
from barloom.sources.scratch import cached
from barloom.sources.store import Store
from barloom.sources.table import Table
from barloom.streaming.runner import StreamJob

SESSIONS_SCHEMA = schemas.build_struct(
    symbol=STRING,
    date=DATE,
    n_bars=BIGINT,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=BIGINT,
    vwap=DOUBLE,
)


def _upsert_by_seq(table: Table, bars_df: DataFrame) -> set[str]:
    return table.upsert_newer(bars_df, "seq")


def load_bars(
    store: Store, interval: Interval, feed: DataFrame, as_of: date | None = None
) -> StreamJob:
    """Upsert bars for active securities, then mark their symbols as ``ok`` in the load log.

    Bars dated after ``as_of`` (by default, the batch's processing date) are dropped. The catalog is
    reloaded for every batch, and late-arriving bars never move ``last_loaded`` backward.
    """

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = feeds.get_latest_bars(
            feeds.drop_future_rows(batch_df, interval, as_of), interval
        )
        active_symbols_df = get_active_symbols(store.read("securities"))
        active_symbols_df = (
            broadcast(active_symbols_df)
            if can_broadcast(active_symbols_df)
            else active_symbols_df
        )
        with cached(
            latest_df.join(active_symbols_df, "symbol", "left_semi")
        ) as bars_df:
            _upsert_by_seq(store.bars(interval), bars_df)
            loaded_df = bars_df.groupBy("symbol").agg(
                expr(f"CAST(max({interval.time}) AS TIMESTAMP_NTZ) AS newest")
            )
            load_log_df = store.read("load_log").where(
                col("bar_interval") == interval.name
            )
            log_updates_df = loaded_df.join(load_log_df, "symbol", "left").selectExpr(
                "symbol",
                f"'{interval.name}' AS bar_interval",
                "greatest(newest, last_loaded) AS last_loaded",
                "'ok' AS status",
            )
            store.load_log.upsert(
                log_updates_df.withColumn(
                    "updated_at", timestamp_ntz_literal(market_now())
                )
            )

    return StreamJob(feed, process_batch)


def latest_indicators_table(store: Store) -> Table:
    return store.table("latest_indicators", ANCHORED_INDICATORS, ["symbol"])


def track_indicators(
    store: Store, feed: DataFrame, as_of: date | None = None
) -> StreamJob:
    """Upsert daily bars into the stored history and incrementally update ``latest_indicators``.

    The table is initialized from the stored history. Each batch recomputes only its own symbols, using a
    lookback of about 350 bars. The lookback is extended only for older corrections, which affect on-balance volume.
    """
    table = latest_indicators_table(store)
    if not table.exists():
        table.replace(anchored_indicators(store.read(DAILY.table)))

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            feeds.get_latest_bars(feeds.drop_future_rows(batch_df, DAILY, as_of), DAILY)
        ) as bars_df:
            _upsert_by_seq(store.bars(DAILY), bars_df)
            changed_symbols_df = bars_df.groupBy("symbol").agg(
                F.min("date").alias("since")
            )
            table.upsert(update_from_anchors(store, table.read(), changed_symbols_df))

    return StreamJob(feed, process_batch)


def sessions_table(store: Store) -> Table:
    return store.table(
        "sessions", SESSIONS_SCHEMA, DAILY.key, store.layout.partition(HOURLY, "date")
    )


def build_sessions(store: Store, feed: DataFrame) -> StreamJob:
    """Upsert hourly bars into the store and aggregate the affected trading sessions into ``sessions``.

    A correction can lower a session's high, which a running aggregate cannot retract, so each
    affected session is recomputed from its stored bars.
    """
    hourly_table = store.bars(HOURLY)
    rollup_table = sessions_table(store)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(feeds.get_latest_bars(batch_df, HOURLY)) as bars_df:
            partitions = _upsert_by_seq(hourly_table, bars_df)
            day_expr = "CAST(ts AS DATE) AS day"
            session_keys_df = bars_df.selectExpr("symbol", day_expr).distinct()
            stored_df = hourly_table.read(partitions).selectExpr("*", day_expr)
            rollup_table.upsert(
                sessions(
                    stored_df.join(session_keys_df, ["symbol", "day"], "left_semi")
                )
            )

    return StreamJob(feed, process_batch)
