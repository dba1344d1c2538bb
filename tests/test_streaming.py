"""Tests for streaming jobs: late data, duplicates, incomplete listing snapshots and crash recovery."""

from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barloom.indicators.latest import latest_indicators
from barloom.loading.frames import load_frames
from barloom.settings import DAILY, HOURLY
from barloom.streaming import bars, jobs, listings, monitors
from tests.support import (
    NASDAQ_HEADER,
    assert_same_rows,
    daily_series,
    feed_row,
    listing_lines,
    random_walk,
    security,
    table,
    collect_sorted_tuples,
    weekdays,
)

DAY = date(2025, 3, 12)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that appends rows to the inbox and runs a job on all available input.

    With ``crash``, the job first fails after writing but before committing the batch, then restarts.
    """
    inbox_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def run_job(job_name: str, crash: bool = False, **inputs) -> None:
        for source_name, rows in inputs.items():
            input_df = (
                table(spark, source_name, rows) if isinstance(rows, list) else rows
            )
            input_df.write.parquet(f"{inbox_dir}/{source_name}", mode="append")
        job = jobs.build_job(job_name, store, inbox_dir)

        def apply_then_fail(batch_df) -> None:
            job.apply(batch_df)
            raise ConnectionError("made-up outage")

        if crash:
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                replace(job, apply=apply_then_fail).catch_up(checkpoint_dir)
        job.catch_up(checkpoint_dir)

    return run_job


def test_late_row_does_not_overwrite_correction(spark, store, deliver):
    old_date = date(2020, 1, 2)
    store.securities.replace(table(spark, "securities", [security("A")]))
    store.bars(DAILY).replace(
        table(spark, DAILY.table, daily_series("A", [7], [old_date]))
    )
    deliver(
        "daily",
        daily_feed=[feed_row(9, "A", DAY, 2.0), feed_row(10, "UNKNOWN", DAY, 2.0)],
    )
    deliver(
        "daily",
        crash=True,
        daily_feed=[feed_row(1, "A", DAY, 1.0), feed_row(2, "A", old_date, 3.0)],
    )

    assert collect_sorted_tuples(
        store.read(DAILY.table), "date", "close", "volume"
    ) == [(old_date, 3, None), (DAY, 2, None)]
    assert collect_sorted_tuples(
        store.read("load_log"), "symbol", "status", "last_loaded"
    ) == [("A", "ok", datetime(2025, 3, 12))]


def test_historical_correction_updates_latest_obv(spark, store, deliver):
    history = daily_series("A", range(500), volume=1) + daily_series("B", [1])
    store.bars(DAILY).replace(table(spark, DAILY.table, history))
    deliver(
        "indicators",
        daily_feed=[
            feed_row(1, "A", weekdays(500)[1], 1.0, adj_close=1.0, volume=1001.0)
        ],
    )
    latest_df = bars.latest_indicators_table(store).read()
    assert collect_sorted_tuples(latest_df, "symbol", "n_bars", "obv") == [
        ("A", 500, 1499),
        ("B", 1, 0),
    ]


def test_new_bars_update_latest_indicators_without_reading_old_partitions(
    spark, store, deliver
):
    history = daily_series("A", random_walk(1200, seed=1)) + daily_series(
        "B", random_walk(30, seed=2)
    )
    store.bars(DAILY).replace(table(spark, DAILY.table, history))
    deliver(
        "indicators",
        daily_feed=[
            feed_row(1, "A", date(2025, 3, 11), 9.0, adj_close=9.0, volume=5.0)
        ],
    )
    # Corrupt the pre-2023 partitions so that any batch that reads them fails.
    original_contents = {
        file: file.read_bytes()
        for file in Path(store.bars(DAILY).path).glob("*/part=202[012]*/*.parquet")
    }
    for file in original_contents:
        file.write_text("not Parquet")
    new_rows = [
        feed_row(seq, symbol, DAY, 80.0, adj_close=80.0, volume=7.0)
        for seq, symbol in enumerate("AB", 2)
    ]
    deliver("indicators", crash=True, daily_feed=new_rows)
    for file, content in original_contents.items():
        file.write_bytes(content)
    expected_df = latest_indicators(store.read(DAILY.table))
    assert len(original_contents) == 3
    assert_same_rows(
        bars.latest_indicators_table(store)
        .read()
        .select(*expected_df.columns)
        .toArrow(),
        expected_df.toArrow(),
    )


def test_late_row_does_not_overwrite_bar_after_frame_load(spark, store, deliver):
    store.securities.replace(table(spark, "securities", [security("A")]))
    deliver("daily", daily_feed=[feed_row(9, "A", DAY, 9.0)])
    frame = {
        "row_id": 1,
        "frame_id": 1,
        "bar_interval": "daily",
        "symbols": ["A"],
        "bar_time": str(DAY),
    }
    load_frames(
        store,
        table(
            spark,
            "wide_frames",
            [frame | {"headers": [{"field": "Close"}], "cells": [5.0]}],
        ),
    )
    deliver("daily", daily_feed=[feed_row(1, "A", DAY, 1.0)])
    assert collect_sorted_tuples(store.read(DAILY.table), "close") == [(5,)]


def test_correction_can_lower_session_high(store, deliver):
    def make_hourly_row(seq: int, utc_hour: int, price: float, volume: float) -> dict:
        return feed_row(
            seq,
            "A",
            datetime(2025, 3, 12, utc_hour, 30, tzinfo=UTC),
            price,
            high=price,
            volume=volume,
        )

    deliver(
        "sessions",
        hourly_feed=[
            make_hourly_row(1, 14, 10.0, 1.0),
            make_hourly_row(2, 15, 99.0, 1.0),
        ],
    )
    deliver("sessions", hourly_feed=[make_hourly_row(3, 15, 20.0, 3.0)])
    assert collect_sorted_tuples(
        bars.sessions_table(store).read(), "date", "n_bars", "high", "vwap"
    ) == [(DAY, 2, 20, 17.5)]
    assert store.read(HOURLY.table).count() == 2


def test_alert_records_earliest_trigger_and_keeps_original_price_range(
    spark, store, deliver
):
    store.bars(DAILY).replace(table(spark, DAILY.table, daily_series("A", [10, 20])))
    deliver("alerts", daily_feed=[feed_row(5, "A", DAY, None, adj_close=25.0)])
    store.bars(DAILY).upsert(table(spark, DAILY.table, daily_series("A", [1, 100])))
    late_row = feed_row(3, "A", DAY, 1.0, adj_close=21.0)
    correction = feed_row(9, "A", DAY, 1.0, adj_close=15.0)
    deliver("alerts", daily_feed=[late_row, correction])
    assert collect_sorted_tuples(monitors.alerts_table(store).read()) == [
        ("A", DAY, "new_high", 3, 21, 20)
    ]


def test_health_counts_duplicates_across_batches_and_is_idempotent_on_replay(
    store, deliver
):
    invalid_row = feed_row(1, None, DAY, None)
    deliver("health", daily_feed=[invalid_row, invalid_row], hourly_feed=[])
    deliver("health", crash=True, daily_feed=[invalid_row, feed_row(2, "A", DAY, 1.0)])
    assert collect_sorted_tuples(
        monitors.health_table(store).read().drop("slot_start")
    ) == [("daily", 4, 2, 1, 1)]


def test_deduplication_distinguishes_adjacent_and_boundary_seq_values(store, deliver):
    seq_values = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1]
    deliver(
        "health",
        daily_feed=[feed_row(seq, "A", DAY, None) for seq in seq_values * 2],
        hourly_feed=[],
    )
    assert collect_sorted_tuples(
        monitors.health_table(store).read().drop("slot_start")
    ) == [("daily", 22, 11, 0, 11)]


def test_listing_snapshot_is_deferred_until_it_and_earlier_snapshots_are_complete(
    spark, store, deliver
):
    day1, day2, day3 = weekdays(3)
    entries_by_day = {day1: ["A|a", "B|b"], day2: ["A|a", "C|c"], day3: ["A|a", "D|d"]}
    files = (
        ("nasdaq", day, [NASDAQ_HEADER, *entries])
        for day, entries in entries_by_day.items()
    )
    lines_df = listings.with_manifest(
        table(spark, "listing_lines", listing_lines(*files))
    )

    deliver("catalog", listing_lines=lines_df.where("line <> 'C|c'"))
    assert collect_sorted_tuples(
        store.read("securities"), "symbol", "is_active", "last_seen"
    ) == [
        ("A", True, day1),
        ("B", True, day1),
    ]

    deliver(
        "catalog", crash=True, listing_lines=lines_df.where("line IN ('A|a', 'C|c')")
    )
    assert collect_sorted_tuples(
        store.read("securities").selectExpr(
            "symbol", "is_active", "first_seen", "date(updated_at)"
        )
    ) == [
        ("A", True, day1, day3),
        ("B", False, day1, day2),
        ("C", False, day2, day3),
        ("D", True, day3, day3),
    ]
