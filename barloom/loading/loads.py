"""Backfills and nightly incremental refreshes.

A load is first planned (``plan_backfill``, ``plan_refresh``) and then run. It writes its bars
before its log rows, and both writes are upserts, so an interrupted load can safely be rerun: no
symbol is marked complete without its bars, and rewriting bars creates no duplicates.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from barloom.functions.market_time import timestamp_ntz_literal
from barloom.loading import feeds, worklist
from barloom.operators.calendar import subtract_months
from barloom.operators.joins import can_broadcast
from barloom.settings import Interval, get_nightly_run_time
from barloom.sources.dataset import read_table
from barloom.sources.scratch import cached, checkpoint
from barloom.sources.store import Store, symbol_bucket

log = logging.getLogger(__name__)

DOWNLOAD_FAILED_MESSAGE = "batch download failed"
OUTCOMES = ("ok", "empty", "error")


@dataclass(frozen=True)
class Landing:
    """The downloader's output for one interval: the feed, and the symbols whose download failed."""

    interval: Interval
    feed: DataFrame
    failures: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, interval: Interval) -> "Landing":
        return cls(
            interval,
            read_table(spark, data_dir, interval.feed),
            read_table(spark, data_dir, "fetch_failures"),
        )

    def failed_symbols(self) -> DataFrame:
        return (
            self.failures.where(col("bar_interval") == self.interval.name)
            .select("symbol")
            .distinct()
        )


class LoadTotals(NamedTuple):
    """The number of bars a load wrote (including replacements), and its symbol counts by outcome."""

    rows: int
    ok: int
    empty: int
    error: int


@dataclass(frozen=True)
class Load:
    """A plan to load bars for the ``requested`` symbols from ``first_day`` to ``last_day``. Modifies no tables."""

    landing: Landing
    requested: DataFrame
    first_day: date
    last_day: date

    @property
    def interval(self) -> Interval:
        return self.landing.interval

    @cached_property
    def _attempts(self) -> DataFrame:
        """The requested symbols, with ``error`` set for those whose download failed."""
        failed = self.landing.failed_symbols().withColumn(
            "error", lit(DOWNLOAD_FAILED_MESSAGE)
        )
        return checkpoint(self.requested.join(failed, "symbol", "left"))

    @cached_property
    def bars(self) -> DataFrame:
        """The latest bar per key.

        A small symbol list is broadcast to filter the feed as it is read. A large one is joined
        after the aggregation, which has removed the skew from hot symbols.
        """
        date_filter = feeds.is_on_or_after(
            self.interval, self.first_day
        ) & feeds.is_on_or_before(self.interval, self.last_day)
        feed = self.landing.feed.where(date_filter)
        downloaded = self._attempts.where("error IS NULL")
        if can_broadcast(downloaded):
            return feeds.get_latest_bars(
                feed.join(broadcast(downloaded), "symbol", "left_semi"), self.interval
            )
        return feeds.get_latest_bars(feed, self.interval).join(
            downloaded, "symbol", "left_semi"
        )

    def in_stages(self, count: int) -> list["Load"]:
        """Split this load into ``count`` loads by symbol, using the store's bucketing function."""
        if count < 1:
            raise ValueError("a load has at least one stage")
        if count == 1:
            return [self]
        symbols_by_stage = (
            self.requested.where(f"{symbol_bucket(count)} = {stage}")
            for stage in range(count)
        )
        return [replace(self, requested=symbols) for symbols in symbols_by_stage]

    def outcomes(self, now: datetime | None = None) -> DataFrame:
        """Return one log row per requested symbol, with its bar count in ``n_rows``."""
        symbol_stats = self.bars.groupBy("symbol").agg(
            expr("count(*) AS n_rows"),
            expr(f"CAST(max({self.interval.time}) AS TIMESTAMP_NTZ) AS last_loaded"),
        )
        return (
            self._attempts.join(symbol_stats, "symbol", "left")
            .selectExpr(
                "symbol",
                f"'{self.interval.name}' AS bar_interval",
                "last_loaded",
                "CASE WHEN error IS NOT NULL THEN 'error' WHEN n_rows > 0 THEN 'ok' ELSE 'empty' END AS status",
                "error",
                "coalesce(n_rows, 0) AS n_rows",
            )
            .withColumn(
                "updated_at",
                timestamp_ntz_literal(now or get_nightly_run_time(self.last_day)),
            )
        )


def plan_backfill(
    securities: DataFrame,
    load_log: DataFrame | None,
    landing: Landing,
    as_of: date,
    limit: int | None = None,
) -> Load:
    """Plan a full-history load of the pending symbols, or of all active symbols if ``load_log`` is None."""
    interval = landing.interval
    symbols = (
        worklist.get_active_symbols(securities)
        if load_log is None
        else worklist.get_pending_symbols(securities, load_log, interval)
    )
    requested = worklist.first(symbols, limit).select("symbol")
    return Load(
        landing, requested, subtract_months(as_of, 12 * interval.backfill_years), as_of
    )


def plan_refresh(
    securities: DataFrame, landing: Landing, as_of: date, limit: int | None = None
) -> Load:
    """Plan a load of recent trading days for all active symbols. Overlaps earlier loads but does not fill older gaps."""
    first_day = feeds.get_lookback_start_date(
        landing.feed, landing.interval, as_of, landing.interval.refresh_days
    )
    return Load(
        landing,
        worklist.first(worklist.get_active_symbols(securities), limit),
        first_day,
        as_of,
    )


def total(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the total bar count and the symbol count per outcome."""
    return outcomes.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        *(f"count_if(status = '{status}') AS n_{status}" for status in OUTCOMES),
    )


def run(store: Store, load: Load, now: datetime | None = None) -> LoadTotals:
    """Upsert the load's bars, then its log rows. An ``empty`` or ``error`` status overwrites an earlier ``ok``."""
    with cached(load.bars) as bars, cached(load.outcomes(now)) as outcomes:
        store.bars(load.interval).upsert(bars)
        store.load_log.upsert(outcomes)
        totals = LoadTotals(*total(outcomes).collect()[0])
    log.info(
        "%s bars from %s to %s: %s",
        load.interval.name,
        load.first_day,
        load.last_day,
        totals,
    )
    return totals


def backfill(
    store: Store,
    landing: Landing,
    as_of: date,
    *,
    limit: int | None = None,
    resume: bool = True,
    stages: int = 1,
    now: datetime | None = None,
) -> LoadTotals:
    """Load the full history. With ``resume``, symbols logged ``ok`` are skipped and all others retried.

    A refresh also logs ``ok``, so a new listing that was refreshed before its backfill needs ``resume=False``.

    Each of the ``stages`` writes and logs a subset of the symbols, so an interruption loses only the stage in
    progress. If the store's bucket count is a multiple of ``stages``, no partition is rewritten twice.
    """
    load_log = store.read("load_log") if resume else None
    load = plan_backfill(store.read("securities"), load_log, landing, as_of, limit)
    stage_totals = [run(store, stage, now) for stage in load.in_stages(stages)]
    return LoadTotals(*map(sum, zip(*stage_totals)))


def refresh(
    store: Store,
    landing: Landing,
    as_of: date,
    *,
    limit: int | None = None,
    now: datetime | None = None,
) -> LoadTotals:
    """Incrementally load the last few trading days for every active security."""
    return run(
        store, plan_refresh(store.read("securities"), landing, as_of, limit), now
    )


def reload(
    store: Store, landing: Landing, as_of: date, *, now: datetime | None = None
) -> DataFrame:
    """Backfill without resuming, and count each symbol's inserted, changed, unchanged and stored bars."""
    interval = landing.interval
    load = plan_backfill(store.read("securities"), None, landing, as_of)
    bar_struct = f"struct({', '.join(interval.values)})"
    existing = store.read(interval.table).selectExpr(
        *interval.key, f"{bar_struct} AS before"
    )
    changes = load.bars.join(existing, interval.key, "left").selectExpr(
        "symbol",
        f"CASE WHEN before IS NULL THEN 'inserted' WHEN before = {bar_struct} THEN 'unchanged' ELSE 'changed' END AS kind",
    )
    kinds = ("inserted", "changed", "unchanged", "stored")
    count_exprs = (expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in kinds)
    with cached(load.bars):
        run(store, load, now)
        stored = store.read(interval.table).selectExpr("symbol", "'stored' AS kind")
        counts = changes.unionByName(stored).groupBy("symbol").agg(*count_exprs)
        return checkpoint(load.requested.join(counts, "symbol", "left").fillna(0))
