"""A small synthetic market dataset of edge cases: nulls, zeros, ties, duplicates and DST transitions."""

import math
from datetime import UTC, date, datetime, time, timedelta

import numpy as np

from tests.support import (
    FETCHED_AT,
    LAST_DAY,
    NASDAQ_HEADER,
    OTHER_HEADER,
    daily_series,
    feed_row,
    listing_lines,
    random_walk,
    security,
    weekdays,
)

FOOTER = "File Creation Time: 0313202518:00|||||"


def _securities() -> list[dict]:
    def inactive_security(symbol: str, first_day: int, last_day: int) -> dict:
        seen_dates = {
            "first_seen": date(2024, 1, first_day),
            "last_seen": date(2024, 1, last_day),
        }
        return security(
            symbol, name="Often Renamed Inc.", is_active=False, **seen_dates
        )

    return [
        *map(
            security,
            (
                "UP",
                "TWIN",
                "SPARSE",
                "HOLES",
                "FLAT",
                "ONE",
                "NOADJ",
                "NA",
                "NULL",
                "FAILS",
                "ÉCLAIR",
            ),
        ),
        security("ZMKT", is_etf=True, security_type="etf"),
        security("GONE", is_active=False),
        security("UNSURE", is_active=None, is_etf=None, name=None),
        security("UNTYPED", security_type=None, exchange="NYSE"),
        security("X-PA", name="Brightstar Funding 5% Notes"),
        inactive_security("OLD1", 1, 5),
        inactive_security("OLD2", 6, 12),
        inactive_security("OLD2B", 6, 13),
        inactive_security("OLD3", 19, 20),
        inactive_security("LATE", 28, 30),
    ]


def _daily_bars() -> list[dict]:
    rising_prices = random_walk(520, 1, drift=0.004, noise=0.004)
    dirty_prices: list = list(random_walk(420, 2))
    (
        dirty_prices[5],
        dirty_prices[250],
        dirty_prices[251],
        dirty_prices[300],
        dirty_prices[-1],
    ) = (0, -3, 5000, 0, None)
    dirty_prices[40:175] = [None] * 135
    dirty_bars = daily_series("HOLES", dirty_prices)
    dirty_bars[200] |= {"close": 0.0}
    dirty_bars[201] |= {"high": 1.0, "low": 2.0, "volume": -5}
    dirty_bars[202] |= {"volume": None, "open": None}
    dirty_bars[203] |= {"volume": 6_000_000_000}
    stock_split_bars = daily_series(
        "UNTYPED", rising_prices[-460:] * 0.7 + random_walk(460, 6, noise=0.01)
    )
    for bar in stock_split_bars[:200]:
        bar["close"] *= 2
    return [
        *daily_series("ZMKT", random_walk(420, 3, noise=0.01)),
        *daily_series("UP", rising_prices),
        *daily_series("TWIN", rising_prices),
        *daily_series("GONE", rising_prices[:420], weekdays(420, date(2024, 12, 11))),
        *daily_series(
            "SPARSE",
            rising_prices[:350],
            weekdays(1130)[:1000:5] + weekdays(130) + weekdays(20, date(2019, 1, 1)),
        ),
        *daily_series("FLAT", [12.5] * 260, high=12.5, low=12.5, volume=0),
        *daily_series("NOADJ", random_walk(30, 4), adj_close=None),
        *daily_series("ONE", [7]),
        *daily_series("UNLISTED", random_walk(130, 5)),
        *dirty_bars,
        *stock_split_bars,
    ]


def _hourly_bars() -> list[dict]:
    timestamps = [
        datetime.combine(day, time(hour, 30))
        for day in weekdays(40)
        for hour in range(9, 16)
    ]
    bars = [
        {
            "symbol": "UP",
            "ts": ts,
            "open": price,
            "high": price + 1,
            "low": price - 1,
            "close": price,
            "volume": 900,
        }
        for ts, price in zip(timestamps, random_walk(len(timestamps), 7))
    ]
    bars[3] |= {"close": None, "volume": 0}
    bars[7] |= {"open": None, "close": 9000.0}
    return [*bars, {"symbol": "ONE", "ts": datetime(2025, 3, 9, 2, 17, 5)}]


def _daily_feed() -> list[dict]:
    yesterday = date(2025, 3, 12)
    today = date(2025, 3, 13)
    polled_rows = [
        feed_row(
            1000 + n, "ZMKT", today, 70.0 + n // 3 % 2, adj_close=700.0, volume=1.0
        )
        for n in range(60)
    ]
    return [
        *polled_rows,
        *[feed_row(1, "UP", yesterday, 10.0, adj_close=10.0, volume=2.5)] * 3,
        feed_row(
            2, "UP", yesterday, 11.0, adj_close=math.nan, open=math.nan, volume=3.5
        ),
        feed_row(3, "UP", yesterday, math.nan, adj_close=9999.0),
        feed_row(4, "UP", LAST_DAY, 400.0, adj_close=200.0, volume=math.nan),
        feed_row(5, "TWIN", today, 12.0, volume=2.0**63),
        feed_row(6, "TWIN", date(2025, 3, 14), 12.0),
        feed_row(7, "TWIN", date(2015, 3, 13), 1.0, volume=-0.5),
        feed_row(8, "TWIN", date(2015, 3, 12), 1.0),
        feed_row(9, "twin", yesterday, 12.0),
        feed_row(10, None, date(2025, 3, 11), 12.0),
        feed_row(11, "NA", None, None),
        feed_row(12, "FAILS", yesterday, 5.0),
        feed_row(13, "GONE", yesterday, 5.0),
        feed_row(14, "SPARSE", date(2023, 5, 6), 5.0),
        feed_row(
            -15,
            "UNSURE",
            date(2025, 3, 8),
            5.0,
            fetched_at=FETCHED_AT - timedelta(hours=21, seconds=1),
        ),
    ]


def _hourly_feed() -> list[dict]:
    def utc_datetime(*parts: int) -> datetime:
        return datetime(*parts, tzinfo=UTC)

    return [
        feed_row(1, "UP", utc_datetime(2024, 11, 3, 6, 30), 2.0, volume=10.0, high=9.0),
        feed_row(2, "UP", utc_datetime(2024, 11, 3, 5, 30), 1.0, volume=0.0, high=3.0),
        *[feed_row(3, "UP", utc_datetime(2025, 3, 7, 14, 30), 3.0, volume=1.5)] * 2,
        feed_row(4, "UP", utc_datetime(2025, 3, 10, 13, 30), 4.0, open=math.nan),
        feed_row(5, "UP", utc_datetime(2025, 3, 14, 3, 59), 5.0),
        feed_row(6, "UP", utc_datetime(2025, 3, 14, 4, 0), 6.0),
        feed_row(7, "TWIN", utc_datetime(2024, 3, 13, 4, 0), 7.0),
        feed_row(8, "TWIN", utc_datetime(2024, 3, 13, 3, 59), 8.0),
        feed_row(9, "TWIN", utc_datetime(2024, 4, 6, 16, 0), 9.0),
        feed_row(10, "TWIN", utc_datetime(2024, 4, 6, 17, 0), None),
        {"seq": 11, "symbol": "TWIN", "close": 1.0, "fetched_at": FETCHED_AT},
    ]


def _listing_lines() -> list[dict]:
    """Build listing file lines, some of them deliberately malformed."""
    nasdaq_lines = [
        "UP|Up Inc. - Common Stock|Q|N|N|N",
        "NA||G||D|",
        "NULL|NULL|G|N|N|y",
        '\t a$b$c.d |"The ""East|West"" Units" | S|N|N|N',
        'QUOTED|"A|B ""C"" Fund"|""|N|N|N',
        "TEST|Test Stock|Q|Y|N|N",
        " |Blank Symbol|Q|N|N|N",
        "SHORT|Short Line Warrant",
        "",
        "LONG|Long Line|Q|N|N|N|extra",
        'OPEN|"Never ""closed""|Q|N|N|N',
        "up|Second Entry|Q|N|N|Y",
    ]
    other_lines = [
        "UP|Up Elsewhere|N|N|N",
        "ZMKT|Market Tracker|P|Y|N",
        "X$A|Series A| N |N|N",
        "GONE|Back Again|n|N|N",
    ]
    return listing_lines(
        (
            "other",
            date(2025, 3, 10),
            [OTHER_HEADER, *other_lines, "BRIEF|Listed Once|Z|N|N", FOOTER],
        ),
        ("nasdaq", date(2025, 3, 10), [NASDAQ_HEADER, *nasdaq_lines, FOOTER]),
        ("nasdaq", date(2025, 3, 11), [NASDAQ_HEADER, *nasdaq_lines[:2]]),
        ("other", date(2025, 3, 13), [OTHER_HEADER, *other_lines, FOOTER]),
        (
            "other",
            date(2025, 3, 13),
            ["Security Name|ACT Symbol", "Reordered Acquisition Corp|REORD.U", FOOTER],
        ),
        ("nasdaq", date(2025, 3, 13), [NASDAQ_HEADER, *nasdaq_lines, FOOTER]),
    )


def _wide_frames() -> list[dict]:
    multi_symbol_headers = [
        ("UP", "CLOSE"),
        ("NEW", "Close"),
        ("UP", "Adj Close"),
        ("NEW", "Volume"),
        ("UP", "Capital Gains"),
    ]
    single_symbol_headers = [(None, "Close"), (None, "Adj Close")]
    rows = [
        (
            "daily",
            ["UP", "NEW"],
            multi_symbol_headers,
            "2025-03-10",
            [1.0, 2.0, math.nan, 4.5, 5.0],
        ),
        (
            "daily",
            ["UP", "NEW"],
            multi_symbol_headers,
            "2025-03-10",
            [6.0, math.nan, 8.0, 9.0, None],
        ),
        ("daily", ["UP"], single_symbol_headers, "2025-02-30", [1.0, 1.0]),
        ("daily", [], single_symbol_headers, "2025-03-11", [1.0, 1.0]),
        (
            "hourly",
            ["UP"],
            single_symbol_headers,
            "2025-03-10 13:30:00+00:00",
            [1.0, 1.0],
        ),
        ("hourly", ["UP"], single_symbol_headers, "2025-03-09 02:30:00", [2.0, 2.0]),
        ("hourly", ["UP"], single_symbol_headers, "2025-03-11 25:30:00", [3.0, 3.0]),
        ("hourly", ["UP"], single_symbol_headers, None, [4.0, 4.0]),
    ]
    columns = ("bar_interval", "symbols", "headers", "bar_time", "cells")
    return [
        {"row_id": n, "frame_id": n // 2, **dict(zip(columns, row))}
        for n, row in enumerate(rows)
    ]


def tables() -> dict[str, list[dict]]:
    request_defaults = {"requested_on": date(2025, 3, 13)}
    failure = {"symbol": "FAILS", "bar_interval": "daily", "failed_at": FETCHED_AT}
    bars = _daily_bars()
    return {
        "securities": _securities(),
        "ohlcv_daily": [
            bars[n] for n in np.random.default_rng(0).permutation(len(bars))
        ],
        "ohlcv_hourly": _hourly_bars(),
        "load_log": [
            {
                "symbol": "ZMKT",
                "bar_interval": "daily",
                "status": "ok",
                "last_loaded": datetime(2025, 3, 10),
            },
            {
                "symbol": "ONE",
                "bar_interval": "daily",
                "status": "ok",
                "last_loaded": datetime(2025, 3, 10),
            },
            {"symbol": "UP", "bar_interval": "daily", "status": "OK"},
            {"symbol": "UP", "bar_interval": "hourly"},
            {
                "symbol": "GONE",
                "bar_interval": "daily",
                "status": "error",
                "error": "timeout",
            },
        ],
        "listing_lines": _listing_lines(),
        "daily_feed": _daily_feed(),
        "hourly_feed": _hourly_feed(),
        "wide_frames": _wide_frames(),
        "fetch_failures": [failure, failure],
        "chart_requests": [
            *[{"request_id": 1, "symbol": "up", **request_defaults}] * 2,
            {"request_id": 2, "symbol": " UP", **request_defaults},
            {
                "request_id": 3,
                "symbol": "Holes",
                "lookback_years": 0,
                "end_date": LAST_DAY,
                **request_defaults,
            },
            {
                "request_id": 4,
                "symbol": "UP",
                "start_date": LAST_DAY,
                "end_date": date(2025, 3, 1),
                **request_defaults,
            },
            {
                "request_id": 5,
                "symbol": "ZMKT",
                "start_date": date(2025, 1, 1),
                "lookback_years": 9,
                **request_defaults,
            },
        ],
    }
