"""Combine daily and hourly reports into one DataFrame."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from barloom.settings import INTERVALS, Interval


def union_intervals(build_report: Callable[[Interval], DataFrame]) -> DataFrame:
    """Union the output of ``build_report`` for each interval, with ``bar_interval`` as the first column."""
    reports = (
        build_report(interval).selectExpr(f"'{interval.name}' AS bar_interval", "*")
        for interval in INTERVALS
    )
    return reduce(DataFrame.unionByName, reports)
