"""Tests for column expressions, evaluated on literal values."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from barloom.functions import market_time, numbers, symbols


def evaluate(spark, data_type: str, values, expression) -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
    return [row[1] for row in sorted(df.select("n", expression).collect())]


def assert_maps(spark, data_type: str, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, data_type, cases, expression))) == cases


def test_converts_symbols_to_vendor_format(spark):
    cases = {
        "BCD.A": "BCD-A",
        "BCD$E": "BCD-PE",
        "\ta$b$c.d ": "A-PB$C-D",
        "NA": "NA",
        " ": "",
        None: None,
    }
    assert_maps(spark, "string", symbols.to_vendor_symbol("x"), cases)


def test_exchange_name_preserves_unknown_codes(spark):
    cases = {"A": "NYSE American", "V": "IEX", "n": "n", "M": "M", None: None}
    assert_maps(spark, "string", symbols.exchange_name(col("x")), cases)


def test_security_type_uses_first_matching_rule(spark):
    cases = {
        ("A-PB", "Preferred Index Fund", True): "etf",
        ("A-PB", None, False): "preferred",
        ("A-PBC", None, None): "stock",
        ("A", "American Depositary Shares", False): "preferred",
        ("A", "Acquisition Corp Units", False): "unit",
        ("A", "Each One Unit", False): "unit",
        ("A", "One Unit Holdings", False): "stock",
        ("a-ws", "Series W", False): "warrant",
        ("A", "Brightstar Common Stock", False): "right",
        ("A", "5.25% Senior Bonds", False): "note",
        ("A", "ACQUISITION COMPANY Fund", False): "spac",
        ("A", "Funding Circle", False): "fund",
    }
    data_type = "struct<symbol: string, name: string, is_etf: boolean>"
    assert_maps(
        spark,
        data_type,
        symbols.security_type("x.symbol", "x.name", col("x.is_etf")),
        cases,
    )


def test_round_volume_rounds_half_to_even_and_returns_null_on_overflow(spark):
    cases = {
        0.5: 0,
        1.5: 2,
        2.5: 2,
        -2.5: -2,
        2.6: 3,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.nan: None,
        None: None,
    }
    assert_maps(spark, "double", numbers.round_volume("x"), cases)


def test_round_half_up_uses_binary_value_not_decimal_string(spark):
    assert_maps(
        spark,
        "double",
        numbers.round_half_up("x", 2),
        {1.005: 1.0, 12.125: 12.13, 7.0: 7.0, None: None},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/London"])
def test_to_market_time_ignores_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    cases = {
        datetime(2024, 3, 8, 14, 30, tzinfo=UTC): datetime(2024, 3, 8, 9, 30),
        datetime(2024, 3, 11, 13, 30, tzinfo=UTC): datetime(2024, 3, 11, 9, 30),
        datetime(2024, 10, 27, 1, 30, tzinfo=UTC): datetime(2024, 10, 26, 21, 30),
        datetime(2024, 11, 3, 5, 30, tzinfo=UTC): datetime(2024, 11, 3, 1, 30),
        datetime(2024, 11, 3, 6, 30, tzinfo=UTC): datetime(2024, 11, 3, 1, 30),
    }
    assert_maps(session, "timestamp", market_time.to_market_time("x"), cases)


def test_parse_bar_time_returns_null_for_invalid_timestamps(spark):
    opening = datetime(2025, 3, 12, 9, 30)
    cases = {
        "2025-03-12 09:30:00": opening,
        "2025-03-12 13:30:00+00:00": opening,
        "2025-03-12T09:30:00-04:00": opening,
    }
    cases |= dict.fromkeys(
        ["2025-02-30 09:30:00", "2025", "09:30:00", "now", "NaT", "", None]
    )
    assert_maps(spark, "string", market_time.parse_bar_time(col("x")), cases)


def test_parse_bar_day_validates_entire_timestamp(spark):
    cases = dict.fromkeys(
        ["2025-03-12", "2025-03-12 16:00", "2025-03-12T23:30:00-08:00"],
        datetime(2025, 3, 12),
    )
    cases |= dict.fromkeys(
        [
            "2025-03-12 99:99:99",
            "2025-03-12 09:30:00+99:00",
            "2025-02-30",
            "2025-03",
            None,
        ]
    )
    assert_maps(spark, "string", market_time.parse_bar_day(col("x")), cases)
