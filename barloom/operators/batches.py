"""Helpers for running Python on batches of rows when native Spark operators cannot express the logic."""

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from barloom.operators.series import BY_DATE

ROWS_PER_CALL = 200_000


def register_pickle_by_value(*modules: str) -> None:
    """Register the named modules for pickling by value, so executors do not need the package installed."""
    for name in modules:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def map_series(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    rows_per_call: int = ROWS_PER_CALL,
) -> DataFrame:
    """Apply ``func`` to batches of complete daily series, sorted by symbol and date.

    ``applyInPandas`` would make one call per symbol, and that overhead dominates when most series are
    short. Each batch holds about ``rows_per_call`` rows, and a series is never split across batches.
    """
    register_pickle_by_value(__name__)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, _iter_complete_series(batches, rows_per_call))

    return (
        BY_DATE.spread(df)
        .sortWithinPartitions("symbol", "date")
        .mapInPandas(process_partition, schema)
    )


def _iter_complete_series(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            pdf = pd.concat(buffer, ignore_index=True)
            last_series_start = int((pdf["symbol"] == pdf["symbol"].iloc[-1]).argmax())
            buffer = [pdf.iloc[last_series_start:]]
            if last_series_start:
                yield pdf.iloc[:last_series_start]
    if sum(map(len, buffer)):
        yield pd.concat(buffer, ignore_index=True)
