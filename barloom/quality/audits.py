"""Validity, completeness and consistency reports for stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.functions.market_time import to_utc_time
from barloom.functions.numbers import double
from barloom.loading.worklist import get_active_symbols
from barloom.operators.series import Series, Steps
from barloom.operators.slicing import calculate_sliced
from barloom.research.rollups import sessions
from barloom.settings import DAILY, Interval

SPIKE_FACTOR = 5
CLOSE_TOLERANCE = 0.005

# A theta sketch with 2**14 entries is exact up to that many distinct values, with about 0.8% error beyond.
_SKETCH_BITS = 14


def find_rule_violations(bars: DataFrame, interval: Interval) -> DataFrame:
    """Return one row per bar and violated price or volume ``rule``. A null violates only ``missing_value``."""

    def build_adjacent_closes(series: Series) -> Steps:
        return [{"before": series.lag("close"), "after": series.lead("close")}]

    rules = {
        "missing_value": " OR ".join(f"{name} IS NULL" for name in interval.values),
        "nonpositive_price": f"least({', '.join(interval.prices)}) <= 0",
        "negative_volume": "volume < 0",
        "high_below_low": "high < low",
        "outside_range": "high >= low AND (greatest(open, close) > high OR least(open, close) < low)",
        "spike": f"before > 0 AND after > 0 AND close > {SPIKE_FACTOR} * greatest(before, after)",
    }
    stack_args = ", ".join(
        f"'{rule}', {predicate}" for rule, predicate in rules.items()
    )
    return (
        calculate_sliced(
            bars, Series(interval.time), build_adjacent_closes, before=1, after=1
        )
        .selectExpr(
            "symbol",
            f"CAST({interval.time} AS TIMESTAMP_NTZ) AS bar_time",
            f"stack({len(rules)}, {stack_args}) AS (rule, broken)",
        )
        .where("broken")
        .drop("broken")
    )


def audit_coverage(
    securities: DataFrame, load_log: DataFrame, bars: DataFrame, interval: Interval
) -> DataFrame:
    """Compare each active security's stored bars with the load log and report the first applicable ``finding``."""
    bar_times = bars.selectExpr(
        "symbol", f"CAST({interval.time} AS TIMESTAMP_NTZ) AS bar_time"
    )
    bar_stats = bar_times.groupBy("symbol").agg(
        F.expr("count(*) AS n_bars"),
        F.expr(
            "count(DISTINCT CAST(bar_time AS DATE))"
            if interval.intraday
            else "count(*)"
        ).alias("n_days"),
        F.expr("min(bar_time) AS first_bar"),
        F.expr("max(bar_time) AS last_bar"),
    )
    finding_expr = f"""CASE WHEN n_bars = 0 THEN 'no_bars'
                       WHEN NOT status <=> 'ok' THEN 'not_logged_ok'
                       WHEN NOT last_loaded <=> last_bar THEN 'log_mismatch'
                       WHEN CAST(last_bar AS DATE) < newest_day THEN 'behind'
                       WHEN n_days <= {interval.refresh_days} THEN 'shallow'
                       ELSE 'ok' END"""
    return (
        get_active_symbols(securities)
        .join(bar_stats, "symbol", "left")
        .join(load_log.where(col("bar_interval") == interval.name), "symbol", "left")
        .fillna(0, ["n_bars", "n_days"])
        .withColumn(
            "newest_day",
            bars.selectExpr(f"CAST(max({interval.time}) AS DATE)").scalar(),
        )
        .selectExpr(
            "symbol",
            "n_bars",
            "n_days",
            "first_bar",
            "last_bar",
            "status",
            f"{finding_expr} AS finding",
        )
    )


def reconcile_sessions(
    hourly: DataFrame, daily: DataFrame, tolerance: float = CLOSE_TOLERANCE
) -> DataFrame:
    """Aggregate hourly bars into sessions and compare each with the stored daily bar's close and volume."""
    session_bars = sessions(hourly).drop("vwap")
    reference_bars = daily.selectExpr(
        *DAILY.key, "close AS daily_close", "volume AS daily_volume", "true AS stored"
    )
    finding_expr = f"""CASE WHEN stored IS NULL THEN 'no_daily_bar'
                       WHEN close IS NULL OR daily_close IS NULL THEN 'no_close'
                       WHEN abs(close - daily_close) > {double(tolerance)} * abs(daily_close) THEN 'mismatch'
                       ELSE 'match' END"""
    return session_bars.join(reference_bars, DAILY.key, "left").selectExpr(
        *session_bars.columns,
        "daily_close",
        "try_divide(volume, daily_volume) AS volume_share",
        f"{finding_expr} AS finding",
    )


def summarize_downloads(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars, per UTC download date and for ``all`` dates.

    The total is the union of the daily sketches, so the feed is read once. A theta sketch keeps the
    smallest hashes it has seen, so its estimate is independent of row order and duplicates.
    """
    hash_exprs = {"symbols": "xxhash64(symbol)", "bars": "xxhash64(symbol, date)"}
    daily_sketches = (
        feed.where("symbol IS NOT NULL AND date IS NOT NULL")
        .groupBy(to_utc_time("fetched_at").cast("date").alias("day"))
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"theta_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}")
                for name, expr in hash_exprs.items()
            ),
        )
        .selectExpr(
            "explode(array(CAST(day AS STRING), 'all')) AS fetch_day",
            "n_rows",
            *hash_exprs,
        )
    )
    zero_total = feed.sparkSession.sql("SELECT 'all' AS fetch_day, 0L AS n_rows")
    estimates = (
        f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS n_{name}"
        for name in hash_exprs
    )
    return (
        daily_sketches.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("fetch_day")
        .agg(F.expr("sum(n_rows) AS n_rows"), *map(F.expr, estimates))
    )
