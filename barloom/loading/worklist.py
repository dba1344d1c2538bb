"""Select the symbols to load. Symbol lists stay DataFrames and are never collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.operators.ranking import with_position
from barloom.operators.stacking import union_intervals
from barloom.settings import Interval

SYMBOLS_PER_REQUEST = 100


def get_active_symbols(securities: DataFrame) -> DataFrame:
    return securities.where("is_active").select("symbol")


def get_pending_symbols(
    securities: DataFrame, load_log: DataFrame, interval: Interval
) -> DataFrame:
    """Return the active symbols that are not logged ``ok`` for the interval, with their ``last_status``."""
    statuses = load_log.where(col("bar_interval") == interval.name).selectExpr(
        "symbol", "status AS last_status"
    )
    return (
        get_active_symbols(securities)
        .join(statuses, "symbol", "left")
        .where("NOT last_status <=> 'ok'")
    )


def first(symbols: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows ordered by symbol, for a trial run. None keeps all rows; 0 keeps none."""
    if limit is None:
        return symbols
    if limit < 0:
        raise ValueError("limit must not be negative")
    return symbols.orderBy("symbol").limit(limit)


def build_request_batches(
    securities: DataFrame,
    load_log: DataFrame,
    limit: int | None = None,
    batch_size: int = SYMBOLS_PER_REQUEST,
) -> DataFrame:
    """Sort each interval's pending symbols and split them into numbered request batches for the downloader."""
    pending = union_intervals(
        lambda interval: first(
            get_pending_symbols(securities, load_log, interval), limit
        )
    )
    numbered = with_position(pending, ["symbol"], ["bar_interval"])
    return numbered.selectExpr("*", f"(position - 1) DIV {batch_size} + 1 AS batch_no")
