"""Small test cases with hand-calculated expected results. All symbols and prices are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest

from barloom.catalog import queries as catalog
from barloom.indicators import signals, wilder
from barloom.loading import queries as loading
from barloom.quality import queries as quality
from barloom.research import backtests, market, risk, rollups, walk_forward
from barloom.settings import DAILY, HOURLY
from tests.support import (
    NASDAQ_HEADER,
    daily_series,
    feed_row,
    listing_lines,
    security,
    table,
    collect_sorted_tuples,
    weekdays,
    write_dataset,
)

# Prices stay flat until both SMAs are defined, then trigger a golden cross followed by a death cross.
CROSSOVER_PRICES = [100] * 200 + [110, 100, 80, 100]


def daily(spark, **prices):
    return table(
        spark,
        DAILY.table,
        [
            bar
            for symbol, series in prices.items()
            for bar in daily_series(symbol, series)
        ],
    )


def assert_rows(df, expected):
    actual = collect_sorted_tuples(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def test_earliest_sma_cross_is_on_row_201(spark):
    days = weekdays(204)
    assert_rows(
        signals.find_sma_crosses(
            daily(
                spark,
                A=CROSSOVER_PRICES,
                B=[100] * 200 + [90] * 4,
                EARLY=[100] * 199 + [110] * 5,
            )
        ),
        [
            ("A", days[200], 110, "golden"),
            ("A", days[202], 80, "death"),
            ("B", days[200], 90, "death"),
        ],
    )


def test_crossover_trade_exits_at_death_cross_or_stays_open(spark):
    days = weekdays(204)
    assert_rows(
        backtests.backtest_crossovers(
            daily(spark, A=CROSSOVER_PRICES, B=[100] * 200 + [110, 120, 121, None])
        ),
        [
            ("A", days[200], days[202], 110, 80, -3 / 11, 2, False),
            ("B", days[200], days[202], 110, 121, 0.1, 2, True),
        ],
    )


def test_detects_uptrend_streak_and_breakout(spark):
    days = weekdays(203)
    streaks_df = signals.find_uptrend_streaks(
        daily(spark, A=[100] * 200 + [110, 121, 50])
    )
    assert_rows(streaks_df, [("A", days[200], days[201], 2, 0.1, False)])
    bars = daily_series("A", [10] * 252 + [11, 12], volume=100)
    bars[-2]["volume"], bars[-1]["volume"] = 300, 220
    assert_rows(
        signals.find_breakouts(table(spark, DAILY.table, bars)),
        [("A", days[-2], 11, 10, 3)],
    )


def test_trailing_stop_exits_on_first_close_below_stop_price(spark):
    # Every true range is 2, so the stop is 6 below the peak of 102: a close of 95 triggers it, but 96 does not.
    prices = [100] * 20 + [101, 102, 101, 100, 99, 98, 97, 96, 95, 96]
    days = weekdays(30)
    trades_df = backtests.backtest_trailing_stop(daily(spark, A=prices))
    assert_rows(trades_df, [("A", days[20], days[28], 101, 95, -6 / 101, False)])


def test_wilder_smoothing_is_seeded_with_simple_average(spark):
    # Ten gains of 1 and four losses of 1 seed the RSI. The next bar gains 3 and has a true range of 4.
    rows = (
        wilder.recursive_indicators(
            daily(spark, A=[*range(10, 21), 19, 18, 17, 16, 19])
        )
        .orderBy("date")
        .collect()
    )
    assert [row.rsi_14 for row in rows[13:]] == [
        None,
        pytest.approx(1000 / 14),
        pytest.approx(100 * 172 / 224),
    ]
    assert [row.atr_14 for row in rows[12:]] == [None, 2, 2, pytest.approx(30 / 14)]
    assert [row.ema_12 for row in rows[:2]] == [10, pytest.approx(10 + 2 / 13)]


def test_computes_breadth_top_movers_and_equal_weight_indexes(spark):
    bars_df, (day1, day2, day3) = daily(
        spark, A=[10, 11, 11], B=[20, 18, 27], C=[4, 5, 50]
    ), weekdays(3)
    assert_rows(
        market.breadth(bars_df),
        [
            (day1, 3, 0, 0, 0, 0, None, 0),
            (day2, 3, 2, 1, 0, 0, None, 1),
            (day3, 3, 2, 0, 0, 0, None, 3),
        ],
    )
    movers = [(day2, "gainer", 1, "A", 0.1), (day2, "loser", 1, "B", -0.1)]
    assert_rows(
        market.find_top_movers(bars_df),
        [*movers, (day3, "gainer", 1, "C", 9), (day3, "gainer", 2, "B", 0.5)],
    )
    assert_rows(
        market.build_equal_weight_indexes(
            bars_df, table(spark, "securities", [security("A"), security("B")])
        ),
        [
            ("stock", day2, 2, 0.0, 100.0),
            ("stock", day3, 2, 0.25, 125.0),
            ("unknown", day2, 1, 0.25, 125.0),
        ],
    )


def test_risk_summary_computes_volatility_sharpe_and_max_drawdown(spark):
    days = weekdays(4)
    volatility = math.sqrt(7 / 12 * 252)
    summary_df = risk.compute_risk_summary(daily(spark, A=[10, 20, 10, 10]))
    assert_rows(
        summary_df, [("A", 3, 0, volatility, 42 / volatility, 0.5, days[1], days[2])]
    )


def test_beta_is_two_when_stock_moves_twice_as_much_as_market(spark):
    bars_df = daily(spark, ZMKT=[100, 110, 99, 99], A=[100, 121, 98.01, 98.9901])
    assert_rows(
        risk.compute_rolling_beta(bars_df, length=3).drop("date"),
        [("A", 2.0, 0.01, 1.0), ("ZMKT", 1.0, 0.0, 1.0)],
    )


def test_value_at_risk_uses_only_prior_losses(spark):
    # The losses are 10%, 20%, -25%, 0, then 10% and 50%.
    var_df = risk.value_at_risk(
        daily(spark, A=[100, 90, 72, 90, 90, 81, 40.5]), levels=(50,), length=4
    )
    assert_rows(
        var_df.drop("symbol", "date"),
        [(50, 0.1, 0.1, 0.15, False, 0), (50, 0.5, 0.1, 0.15, True, 0.5)],
    )


def test_walk_forward_selects_parameters_before_test_quarter(spark):
    # In March, the two-bar SMA strategy captures the gain from 20 to 40, which the three-bar strategy misses.
    bars = daily_series("A", [50, 10, 20, 40, 20, 30], weekdays(6, date(2024, 4, 2)))
    quarters_df = walk_forward.backtest(
        table(spark, DAILY.table, bars), fast=[1], slow=[2, 3], min_training_bars=1
    )
    assert_rows(
        quarters_df,
        [
            (
                "A",
                date(2024, 4, 1),
                1,
                2,
                math.log(2),
                2,
                1,
                math.log(0.5),
                math.log(0.75),
            )
        ],
    )


def test_weekly_bars_are_adjusted_and_turnover_is_not(spark):
    rows = daily_series("A", [20, 11, 12], weekdays(3), volume=10)
    rows[0]["adj_close"] = 10.0
    bars_df = table(spark, DAILY.table, rows)
    assert_rows(
        rollups.resample(bars_df, ("week",)).drop("symbol", "period"),
        [
            (date(2025, 3, 3), 2, 10, 12, 9.5, 11, 20),
            (date(2025, 3, 10), 1, 12, 13, 11, 12, 10),
        ],
    )
    groups = [
        ("all", "all"),
        ("all", "stock"),
        ("unknown", "all"),
        ("unknown", "stock"),
    ]
    turnover_df = rollups.compute_monthly_turnover(
        bars_df, table(spark, "securities", [security("A")])
    )
    assert_rows(
        turnover_df, [(date(2025, 3, 1), *group, 1, 3, 430) for group in groups]
    )


def test_computes_hourly_volume_profile_and_joins_prior_daily_bar(spark):
    volume_by_ts = {
        datetime(2025, 3, 7, 9, 30): 30,
        datetime(2025, 3, 7, 10, 30): 10,
        datetime(2025, 3, 10, 9, 30): 5,
    }
    rows = [
        {"symbol": "A", "ts": ts, "close": 12.0, "volume": volume}
        for ts, volume in volume_by_ts.items()
    ]
    hourly_df = table(spark, HOURLY.table, rows)
    assert_rows(
        rollups.compute_volume_profile(hourly_df),
        [("A", 9, 2, 35, 0.875), ("A", 10, 1, 10, 0.125)],
    )
    context_df = rollups.with_daily_context(hourly_df, daily(spark, A=[10, 99])).select(
        "daily_date", "price_change"
    )
    assert_rows(context_df, [(None, None), (None, None), (date(2025, 3, 7), 0.2)])


@pytest.mark.parametrize("load", [loading.backfill_hourly, loading.refresh_hourly])
def test_hourly_load_deduplicates_repeated_hour_at_dst_end(spark, tmp_path, load):
    # 05:30 and 06:30 UTC on 3 November are both 01:30 in New York; the row with the higher seq is kept.
    day_hour_by_seq = {1: (1, 13), 3: (3, 5), 2: (3, 6), 4: (4, 14)}
    feed = [
        feed_row(seq, "A", datetime(2024, 11, *day_hour, 30, tzinfo=UTC), float(seq))
        for seq, day_hour in day_hour_by_seq.items()
    ]
    loaded_df = load(
        spark, write_dataset(tmp_path, securities=[security("A")], hourly_feed=feed)
    ).select("ts", "close")
    assert_rows(
        loaded_df,
        [
            (datetime(2024, 11, day, hour, 30), close)
            for day, hour, close in ((1, 9, 1), (3, 1, 3), (4, 9, 4))
        ],
    )


def test_detects_stale_adjustments_and_reports_reload_counts(spark, tmp_path):
    days = weekdays(4)
    stored_bars = [
        {"symbol": "A", "date": day, "close": 10.0, "adj_close": 10.0}
        for day in days[:3]
    ]
    feed = [
        feed_row(n, "A", days[n], 10.0, adj_close=adj_close)
        for n, adj_close in ((1, 5.0), (2, 10.0), (3, 10.0))
    ]
    data_dir = write_dataset(
        tmp_path,
        securities=[security("A"), security("B")],
        ohlcv_daily=stored_bars,
        daily_feed=feed,
    )
    assert_rows(
        quality.stale_adjustments(spark, data_dir), [("A", 2, 1, days[1], 0.5, 2)]
    )
    assert_rows(
        loading.reload_daily(spark, data_dir), [("A", 1, 1, 1, 4), ("B", 0, 0, 0, 0)]
    )


def test_reports_gaps_corporate_actions_and_coverage(spark, tmp_path):
    days = weekdays(6)
    split_bars = daily_series("A", [100, 50, 49, 49, 49, 49], adj_close=49.0)
    load_log = [
        {
            "symbol": s,
            "bar_interval": "daily",
            "status": "ok",
            "last_loaded": datetime(2025, 3, 10),
        }
        for s in "AB"
    ]
    bars = split_bars + daily_series("B", [1, 1, 1], [days[0], days[3], days[5]])
    data_dir = write_dataset(
        tmp_path,
        securities=[security("A"), security("B")],
        ohlcv_daily=bars,
        load_log=load_log,
    )
    assert_rows(
        quality.history_gaps(spark, data_dir),
        [("B", days[1], days[2], 2), ("B", days[4], days[4], 1)],
    )
    expected_actions = [
        ("A", days[1], "split", 2.0, None),
        ("A", days[2], "dividend", 50 / 49, 1.0),
    ]
    assert_rows(quality.implied_corporate_actions(spark, data_dir), expected_actions)
    findings_df = quality.coverage_report(spark, data_dir).select(
        "symbol", "n_bars", "finding"
    )
    assert_rows(
        findings_df,
        [("A", 0, "no_bars"), ("A", 6, "ok"), ("B", 0, "no_bars"), ("B", 3, "shallow")],
    )


def test_name_change_or_delisting_closes_listing_version(spark, tmp_path):
    day1, day2, day3 = weekdays(3)
    entries_by_day = {
        day1: ["A|Old", "B|Bee"],
        day2: ["A|Old"],
        day3: ["A|New", "B|Bee"],
    }
    lines = listing_lines(
        *(
            ("nasdaq", day, [NASDAQ_HEADER, *entries])
            for day, entries in entries_by_day.items()
        )
    )
    versions_df = catalog.universe_history(
        spark, write_dataset(tmp_path, listing_lines=lines)
    )
    assert_rows(
        versions_df.select("symbol", "valid_from", "valid_to", "name"),
        [
            ("A", day1, day3, "Old"),
            ("A", day3, None, "New"),
            ("B", day1, day2, "Bee"),
            ("B", day3, None, "Bee"),
        ],
    )
