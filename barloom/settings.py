"""Market and schedule settings shared across jobs."""

from dataclasses import dataclass
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

MARKET_ZONE = "America/New_York"
TRADING_DAYS_PER_YEAR = 252

# Symbol of the total-market index fund.
BENCHMARK = "ZMKT"

# Business dates used by the predefined queries. The underlying jobs take dates as arguments.
AS_OF = date(2025, 3, 13)
TRAIN_UNTIL = date(2024, 10, 31)

NIGHTLY_RUN_TIME = time(22)


def get_nightly_run_time(run_date: date) -> datetime:
    """Return the scheduled time of the nightly jobs on ``run_date``, in market local time."""
    return datetime.combine(run_date, NIGHTLY_RUN_TIME)


def market_now() -> datetime:
    """Return the current time in the market time zone as a naive datetime."""
    return datetime.now(ZoneInfo(MARKET_ZONE)).replace(tzinfo=None)


@dataclass(frozen=True)
class Interval:
    """Configuration for a bar interval: source feed, target table, and backfill and refresh windows."""

    name: str
    table: str
    feed: str
    time: str
    prices: tuple[str, ...]
    backfill_years: int
    refresh_days: int = 5

    @property
    def key(self) -> list[str]:
        return ["symbol", self.time]

    @property
    def values(self) -> list[str]:
        return [*self.prices, "volume"]

    @property
    def intraday(self) -> bool:
        return self.time == "ts"


_OHLC = ("open", "high", "low", "close")

DAILY = Interval(
    "daily",
    "ohlcv_daily",
    "daily_feed",
    "date",
    (*_OHLC, "adj_close"),
    backfill_years=10,
)
HOURLY = Interval(
    "hourly", "ohlcv_hourly", "hourly_feed", "ts", _OHLC, backfill_years=1
)
INTERVALS = (DAILY, HOURLY)
