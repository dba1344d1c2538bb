"""Conversions between instants and market-local timestamps.

All are independent of the session time zone, so a job produces the same bars wherever it runs.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_utc_timestamp, substring, unix_micros, when

from barloom.settings import MARKET_ZONE

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET_PATTERN = r" ?(Z|[+-]\d{2}(:?\d{2})?)"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")


def to_utc_time(instant: Column | str) -> Column:
    """Convert ``instant`` to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def to_market_time(instant: Column | str) -> Column:
    """Convert ``instant`` to market-local time. When DST ends, two instants can map to the same value.

    ``convert_timezone`` gives the same result, but reparses the zone names for every row.
    """
    return to_utc_time(from_utc_timestamp(instant, MARKET_ZONE))


def market_midnight(day: date) -> Column:
    """Return the start of ``day`` in the market time zone as a literal, which allows predicate pushdown."""
    return expr(f"TIMESTAMP '{day.isoformat()} 00:00:00 {MARKET_ZONE}'")


def parse_bar_day(text: Column) -> Column:
    """Parse the ISO date in ``text`` as a midnight timestamp, or null if the date or optional time is invalid."""
    is_valid = text.rlike(rf"^{_DATE_PATTERN}\z") | parse_bar_time(text).isNotNull()
    return when(is_valid, substring(text, 1, 10)).try_cast("date").cast("timestamp_ntz")


def parse_bar_time(text: Column) -> Column:
    """Parse an ISO timestamp as market time, converting it only if it has an offset. Return null if invalid."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    ).when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        to_market_time(text.try_cast("timestamp_ltz")),
    )
