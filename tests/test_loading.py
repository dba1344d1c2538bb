"""Tests for load outcomes, limits, idempotency and failure recovery."""

from datetime import date, datetime

import pytest

from barloom.loading import loads, worklist
from barloom.loading.compaction import compact
from barloom.loading.frames import load_frames
from barloom.loading.loads import Landing, LoadTotals
from barloom.quality import adjustments, gaps, quarantine
from barloom.settings import DAILY
from barloom.sources import changes, schemas
from barloom.sources.store import Layout, Store
from tests import awkward
from tests.support import (
    FETCHED_AT,
    daily_series,
    feed_row,
    security,
    table,
    collect_sorted_tuples,
    weekdays,
)

TODAY = date(2025, 3, 13)
DAYS = weekdays(8, TODAY)


def landed(spark, rows: list[dict], *failed_symbols: str) -> Landing:
    failures = [
        {"symbol": symbol, "bar_interval": "daily", "failed_at": FETCHED_AT}
        for symbol in failed_symbols
    ]
    return Landing(
        DAILY, table(spark, DAILY.feed, rows), table(spark, "fetch_failures", failures)
    )


@pytest.fixture
def landing(spark, store) -> Landing:
    """Return landing data where A and B have eight bars each, C has none, D's download failed and E is inactive."""
    store.securities.replace(
        table(
            spark,
            "securities",
            [*map(security, "ABCD"), security("E", is_active=False)],
        )
    )
    bar_keys = [(symbol, day) for symbol in "ABDE" for day in DAYS]
    return landed(
        spark, [feed_row(seq, *key, 1.0) for seq, key in enumerate(bar_keys)], "D", "D"
    )


def test_backfill_skips_completed_symbols_and_retries_others(store, landing):
    assert loads.backfill(store, landing, TODAY, limit=1) == LoadTotals(
        rows=8, ok=1, empty=0, error=0
    )
    assert loads.backfill(store, landing, TODAY) == LoadTotals(
        rows=8, ok=1, empty=1, error=1
    )
    assert loads.backfill(store, landing, TODAY) == LoadTotals(
        rows=0, ok=0, empty=1, error=1
    )
    assert loads.backfill(store, landing, TODAY, resume=False) == LoadTotals(
        rows=16, ok=2, empty=1, error=1
    )
    assert collect_sorted_tuples(store.read(DAILY.table).groupBy("symbol").count()) == [
        ("A", 8),
        ("B", 8),
    ]


def test_backfill_rerun_recovers_from_failed_load_log_write(
    spark, store, landing, monkeypatch
):
    def fail_upsert(rows):
        raise ConnectionError("made-up outage")

    monkeypatch.setattr(store.load_log, "upsert", fail_upsert)
    with pytest.raises(ConnectionError):
        loads.backfill(store, landing, TODAY)
    restarted = Store(spark, store.path)
    bars = collect_sorted_tuples(restarted.read(DAILY.table))
    assert len(bars) == 16
    assert restarted.read("load_log").isEmpty()

    assert loads.backfill(restarted, landing, TODAY) == LoadTotals(
        rows=16, ok=2, empty=1, error=1
    )
    assert collect_sorted_tuples(restarted.read(DAILY.table)) == bars


def test_staged_backfill_resumes_after_last_completed_stage(spark, tmp_path):
    store = Store(spark, str(tmp_path), Layout(buckets=2))
    symbols = "ABCDEFGH"
    store.securities.replace(table(spark, "securities", [*map(security, symbols)]))
    landing = landed(
        spark, [feed_row(seq, symbol, TODAY, 1.0) for seq, symbol in enumerate(symbols)]
    )

    def fail_once():
        changes.unregister_listener("outage")
        raise ConnectionError("made-up outage")

    changes.register_listener(spark, store.load_log.path, "outage", fail_once)
    with pytest.raises(ConnectionError):
        loads.backfill(store, landing, TODAY, stages=2)
    restarted = Store(spark, store.path)
    completed = restarted.read("load_log").count()
    first_write = restarted.bars(DAILY).last_write()
    assert 0 < completed < len(symbols)

    pending = len(symbols) - completed
    assert loads.backfill(restarted, landing, TODAY, stages=2) == LoadTotals(
        rows=pending, ok=pending, empty=0, error=0
    )
    assert restarted.bars(DAILY).partitions(written_after=first_write) == [
        "2025-01-01_1"
    ]
    assert collect_sorted_tuples(restarted.read(DAILY.table), "symbol") == [
        (symbol,) for symbol in symbols
    ]


def test_refresh_extends_lookback_when_recent_data_is_sparse(spark, store, landing):
    days = [date(2019, 5, day) for day in (1, 2, 3, 6, 7)] + [TODAY]
    sparse_landing = landed(
        spark, [feed_row(seq, "A", day, 1.0) for seq, day in enumerate(days)]
    )
    assert (
        loads.plan_refresh(store.read("securities"), sparse_landing, TODAY).first_day
        == days[1]
    )


def test_refresh_loads_five_days_and_failed_run_overwrites_load_log(
    spark, store, landing
):
    assert loads.refresh(store, landing, TODAY, limit=2) == LoadTotals(
        rows=10, ok=2, empty=0, error=0
    )
    assert (
        collect_sorted_tuples(store.read("load_log"), "status", "last_loaded")
        == [("ok", datetime(2025, 3, 13))] * 2
    )

    loads.refresh(store, landed(spark, [], "B"), TODAY, limit=2)
    assert collect_sorted_tuples(
        store.read("load_log"), "symbol", "status", "last_loaded", "error"
    ) == [
        ("A", "empty", None, None),
        ("B", "error", None, "batch download failed"),
    ]
    assert store.read(DAILY.table).count() == 10


def test_worklist_applies_limit_after_excluding_completed_symbols(spark):
    securities = table(
        spark, "securities", [security(symbol) for symbol in ("b", "B", "A", "C", "É")]
    )
    log = table(
        spark, "load_log", [{"symbol": "A", "bar_interval": "daily", "status": "ok"}]
    )
    batches = worklist.build_request_batches(
        securities, log, limit=3, batch_size=2
    ).where("bar_interval = 'daily'")
    assert collect_sorted_tuples(batches, "position", "symbol", "batch_no") == [
        (1, "B", 1),
        (2, "C", 1),
        (3, "b", 2),
    ]
    assert worklist.build_request_batches(securities, log, limit=0).isEmpty()
    with pytest.raises(ValueError):
        worklist.build_request_batches(securities, log, limit=-1)


def test_load_frames_is_idempotent(spark, store):
    frames = table(spark, "wide_frames", awkward.tables()["wide_frames"])
    first = load_frames(store, frames)
    second = load_frames(store, frames)
    assert collect_sorted_tuples(first.drop("outcome")) == collect_sorted_tuples(
        second.drop("outcome")
    )
    assert collect_sorted_tuples(first, "outcome") == [("inserted",)] * 4
    assert collect_sorted_tuples(second, "outcome") == [("replaced",)] * 4


@pytest.mark.parametrize("stretch_bits", [4, 18])
def test_compaction_counts_polled_bar_revisions_across_sequence_ranges(
    spark, many_tasks, stretch_bits
):
    polls = spark.range(60_000).selectExpr(
        "id DIV 2 - 99 AS seq",
        "'A' AS symbol",
        f"DATE '{TODAY}' AS date",
        "id DIV 14 % 2 AS close",
    )
    compacted = compact(
        schemas.conform_to_schema(polls, schemas.INPUTS[DAILY.feed]),
        DAILY,
        stretch_bits,
    )
    assert collect_sorted_tuples(
        compacted, "n_deliveries", "n_revisions", "first_close", "close"
    ) == [(30_000, 4285, 0, 1)]


def test_fill_gaps_preserves_existing_bars_and_is_idempotent(spark, store, landing):
    stored = daily_series("A", [5, None, 5], [DAYS[1], DAYS[3], DAYS[5]])
    store.bars(DAILY).replace(table(spark, DAILY.table, stored))
    assert collect_sorted_tuples(gaps.fill_gaps(store, landing.feed), "date") == [
        (DAYS[2],),
        (DAYS[4],),
    ]
    assert [
        close
        for _, close in collect_sorted_tuples(store.read(DAILY.table), "date", "close")
    ] == [5, 1, None, 1, 5]
    assert gaps.fill_gaps(store, landing.feed).isEmpty()


def test_history_is_rescaled_once_for_confirmed_split_but_not_for_single_outlier(
    spark, store
):
    stored = daily_series("SPLIT", [10] * 8, DAYS) + daily_series(
        "TICK", [10] * 8, DAYS
    )
    store.bars(DAILY).replace(table(spark, DAILY.table, stored))
    overlap = {"SPLIT": (5.0, 5.0, 10.0), "TICK": (7.0, 10.0, 10.0)}
    rows = [
        (symbol, day, price)
        for symbol, prices in overlap.items()
        for day, price in zip(DAYS[-3:], prices)
    ]
    feed = table(
        spark,
        DAILY.feed,
        [
            feed_row(seq, *row[:2], 10.0, adj_close=row[2])
            for seq, row in enumerate(rows)
        ],
    )

    assert adjustments.restate_adjusted_closes(store, feed).count() == 8
    closes = [
        close
        for *_, close in collect_sorted_tuples(
            store.read(DAILY.table), *DAILY.key, "adj_close"
        )
    ]
    assert closes == [5] * 7 + [10] + [10] * 5 + [7, 10, 10]
    assert adjustments.restate_adjusted_closes(store, feed).isEmpty()


def test_quarantine_splits_feed_into_accepted_and_rejected_without_data_loss(
    spark, store, landing, tmp_path
):
    out_dir = str(tmp_path / "validated")
    quarantine.quarantine_invalid_rows(
        landing.feed, store.read("securities"), DAILY, DAYS[-2], out_dir
    )
    accepted, rejected = (
        spark.read.parquet(f"{out_dir}/verdict={verdict}")
        for verdict in ("accepted", "rejected")
    )
    assert collect_sorted_tuples(rejected.groupBy("reason").count()) == [
        ("future", 4),
        ("inactive_symbol", 7),
    ]
    assert collect_sorted_tuples(
        accepted.unionByName(rejected), *landing.feed.columns
    ) == collect_sorted_tuples(landing.feed)
