"""Store status reports: row counts, column profiles and symbol inventory."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barloom.settings import INTERVALS
from barloom.sources import schemas

# A function that reads a store table by name, such as ``Store.read``.
TableReader = Callable[[str], DataFrame]


def get_store_counts(read_table: TableReader) -> DataFrame:
    """Count active securities, bars per interval, and load log rows by interval and status."""
    metric_dfs = {
        "active_securities": read_table("securities").where("is_active"),
        **{
            f"{interval.name}_rows": read_table(interval.table)
            for interval in INTERVALS
        },
    }
    totals = [
        df.selectExpr(
            f"'{metric}' AS metric",
            "'all' AS bar_interval",
            "'all' AS status",
            "count(*) AS n",
        )
        for metric, df in metric_dfs.items()
    ]
    status_counts = (
        read_table("load_log")
        .groupBy("bar_interval", expr("coalesce(status, 'unknown') AS status"))
        .agg(expr("count(*) AS n"))
        .selectExpr("'load_log' AS metric", "*")
    )
    return reduce(DataFrame.unionByName, [*totals, status_counts])


def columns(read_table: TableReader) -> DataFrame:
    """Return the type, row count and null count of every column in the four base tables, scanning each table once."""

    def profile_table(table: str) -> DataFrame:
        df = read_table(table)
        structs = ", ".join(
            f"""named_struct('column_name', '{name}', 'data_type', '{dtype}',
                             'n_rows', count(*), 'n_nulls', count_if({name} IS NULL))"""
            for name, dtype in df.dtypes
        )
        return df.selectExpr(f"array({structs}) AS entries").selectExpr(
            f"'{table}' AS table_name", "inline(entries)"
        )

    return reduce(DataFrame.unionByName, map(profile_table, schemas.STORE))


def get_symbol_inventory(read_table: TableReader) -> DataFrame:
    """Return every catalog entry with its load statuses, bar counts and daily date range."""
    report = read_table("securities").select("symbol", "exchange", "security_type")
    for interval in INTERVALS:
        load_log = read_table("load_log").where(col("bar_interval") == interval.name)
        date_aggs = (
            []
            if interval.intraday
            else [expr("min(date) AS first_date"), expr("max(date) AS last_date")]
        )
        stats = (
            read_table(interval.table)
            .groupBy("symbol")
            .agg(expr(f"count(*) AS {interval.name}_bars"), *date_aggs)
        )
        report = report.join(
            load_log.selectExpr("symbol", f"status AS {interval.name}_status"),
            "symbol",
            "left",
        )
        report = report.join(stats, "symbol", "left")
    return report.fillna(0)
