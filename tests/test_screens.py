"""Tests for screen thresholds, ranking and result export."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barloom.screens import reports, trend
from barloom.screens.queries import oversold_screen
from barloom.screens.trend import TrendRules
from tests.support import (
    LAST_DAY,
    daily_series,
    get_executed_plan,
    security,
    table,
    collect_sorted_tuples,
    weekdays,
    write_dataset,
)

RISING = list(np.linspace(10, 100, 400))


@pytest.fixture(scope="module")
def market(spark):
    """Return daily bars and securities, with each symbol named after the case it covers."""
    bars = {
        "PLAIN": daily_series("PLAIN", RISING),
        "STEEP": daily_series("STEEP", np.geomspace(10, 900, 400)),
        "NULL_LAST": daily_series("NULL_LAST", [*RISING[:-2], 99.875, None]),
        "113_BARS": daily_series("113_BARS", RISING[-312:]),
        "112_BARS": daily_series("112_BARS", RISING[-311:]),
        "AT_FIVE": daily_series("AT_FIVE", np.linspace(0.5, 5, 400)),
        "AT_VOLUME": daily_series("AT_VOLUME", RISING, volume=100_000),
        "SLOW": daily_series("SLOW", np.linspace(90, 100, 400)),
        "FALLEN": daily_series("FALLEN", RISING[:360] + [20] * 40),
    }
    overrides = {
        "ETF": {"is_etf": True},
        "FUND": {"security_type": "fund"},
        "DELISTED": {"is_active": False},
    }
    bars |= {symbol: daily_series(symbol, RISING) for symbol in overrides}
    overrides["STEEP"] = {"name": ' Steep "Hill", Inc.'}
    return (
        table(
            spark, "ohlcv_daily", [bar for series in bars.values() for bar in series]
        ),
        table(
            spark,
            "securities",
            [security(symbol, **overrides.get(symbol, {})) for symbol in bars],
        ),
    )


def test_funnel_reports_verdict_for_each_threshold(market):
    assert dict(trend.build_funnel(*market).select("symbol", "verdict").collect()) == {
        **dict.fromkeys(("PLAIN", "STEEP", "NULL_LAST", "113_BARS"), "match"),
        **dict.fromkeys(("ETF", "FUND"), "kind"),
        "112_BARS": "history",
        "FALLEN": "persistence",
        "SLOW": "slope",
        "AT_FIVE": "price",
        "AT_VOLUME": "volume",
    }


def read_text_lines(directory) -> list[str]:
    return [
        line
        for file in sorted(Path(directory).glob("*.txt"))
        for line in file.read_text().splitlines()
    ]


def test_matches_are_exported_and_reported_in_rank_order(
    market, many_tasks, tmp_path, caplog
):
    caplog.set_level("INFO", "barloom")
    reports.write_screen_results(
        trend.screen(*market, limit=0), str(tmp_path / "matches")
    )
    files = sorted((tmp_path / "matches").glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]

    assert [row["position"] for row in rows] == ["1", "2", "3", "4"]
    assert rows[0]["name"] == ' Steep "Hill", Inc.'
    assert (rows[2]["symbol"], rows[2]["price"]) == ("NULL_LAST", "99.88")
    assert read_text_lines(tmp_path / "matches-symbols") == [
        "STEEP",
        "PLAIN",
        "NULL_LAST",
        "113_BARS",
    ]
    assert (
        f"4 matches, symbols written to {tmp_path}/matches-symbols" in caplog.messages
    )


def test_long_match_list_is_not_truncated(spark, many_tasks, caplog):
    caplog.set_level("INFO", "barloom")
    path = reports.write_screen_results(
        spark.range(1500, 0, -1).selectExpr(
            "id AS position", "concat('S', id) AS symbol"
        )
    )
    assert caplog.messages == [f"1500 matches, symbols written to {path}"]
    assert read_text_lines(path.removeprefix("file:")) == [
        f"S{n + 1}" for n in range(1500)
    ]


def test_disabling_stocks_only_includes_funds_but_not_etfs(market):
    ranked_df = trend.screen(*market, TrendRules(stocks_only=False), limit=3)
    assert collect_sorted_tuples(reports.build_watchlist(ranked_df)) == [
        (3, "STEEP, FUND, PLAIN")
    ]
    assert collect_sorted_tuples(reports.build_watchlist(ranked_df.limit(0))) == [
        (0, "")
    ]
    with pytest.raises(ValueError):
        trend.screen(*market, limit=-1)


def test_history_has_no_survivorship_or_lookahead_bias(market):
    bars_df, securities_df = market
    month_end = max(day for day in weekdays(60) if day.month == 1)
    snapshot_df = (
        trend.history(bars_df, securities_df)
        .where(col("as_of") == month_end)
        .drop("as_of")
    )
    expected_df = trend.screen(
        bars_df.where(col("date") <= month_end),
        securities_df.withColumn("is_active", lit(True)),
    )
    assert collect_sorted_tuples(snapshot_df) == collect_sorted_tuples(
        expected_df.drop("name")
    )
    assert ("DELISTED",) in collect_sorted_tuples(snapshot_df, "symbol")


def test_oversold_screen_ranks_most_oversold_first(spark, many_tasks, tmp_path):
    dips = {
        f"DIP{days}": RISING + list(100 - 0.5 * np.arange(1, days + 1))
        for days in (2, 9, 14, 11)
    }
    bars = [
        bar for symbol, prices in dips.items() for bar in daily_series(symbol, prices)
    ]
    result_df = oversold_screen(spark, write_dataset(tmp_path, ohlcv_daily=bars))
    assert [row.symbol for row in result_df.collect()] == ["DIP14", "DIP11", "DIP9"]


def test_oversold_screen_detects_decline_before_long_trading_halt(spark, tmp_path):
    prices = RISING + [99, 98, 97, 96, 95, 94, 93, 92, 91, 90, 90.5]
    days = [*weekdays(len(prices) + 59)[:-60], LAST_DAY]
    bars = daily_series("HALTED", prices, days) + daily_series("RISING", RISING)
    result_df = oversold_screen(spark, write_dataset(tmp_path, ohlcv_daily=bars))
    plan = get_executed_plan(result_df)
    assert plan.rindex("Window") < plan.index("LeftSemi")
    assert collect_sorted_tuples(result_df, "symbol") == [("HALTED",)]
