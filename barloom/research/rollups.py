"""Bar resampling and volume aggregations by time period and security group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.indicators.formulas import ADJUSTMENT_FACTOR, DAILY_FORMULAS
from barloom.operators.joins import as_of_join, salted_lookup_join


def add_catalog_labels(
    df: DataFrame, securities: DataFrame, *label_cols: str
) -> DataFrame:
    """Left join catalog columns on symbol, filling unmatched symbols and null values with ``unknown``."""
    return df.join(securities.select("symbol", *label_cols), "symbol", "left").fillna(
        "unknown", label_cols
    )


def sessions(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly bars to one bar per symbol and day, with a close-based VWAP. Nulls are ignored."""
    vwap_filter = "FILTER (WHERE volume > 0 AND close IS NOT NULL)"
    return hourly.groupBy("symbol", expr("CAST(ts AS DATE) AS date")).agg(
        expr("count(*) AS n_bars"),
        expr("min_by(open, ts) FILTER (WHERE open IS NOT NULL) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, ts) FILTER (WHERE close IS NOT NULL) AS close"),
        expr("try_sum(volume) AS volume"),
        expr(
            f"sum(close * volume) {vwap_filter} / sum(double(volume)) {vwap_filter} AS vwap"
        ),
    )


def resample(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample to adjusted bars per symbol and calendar period (any ``trunc`` unit). Volume is not adjusted."""
    stack_args = ", ".join(f"'{period}', trunc(date, '{period}')" for period in periods)
    return (
        bars.where("close > 0 AND adj_close > 0")
        .selectExpr(
            "*", f"stack({len(periods)}, {stack_args}) AS (period, period_start)"
        )
        .groupBy("symbol", "period", "period_start")
        .agg(
            expr("count(*) AS n_bars"),
            expr(
                f"min_by(open * {ADJUSTMENT_FACTOR}, date) FILTER (WHERE open IS NOT NULL) AS adj_open"
            ),
            expr(f"max({DAILY_FORMULAS.high}) AS adj_high"),
            expr(f"min({DAILY_FORMULAS.low}) AS adj_low"),
            expr("max_by(adj_close, date) AS adj_close"),
            expr("try_sum(volume) AS volume"),
        )
    )


def compute_monthly_turnover(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute monthly dollar volume by exchange and security type, with subtotals labelled ``all``.

    Bars are pre-aggregated by symbol and month. Each symbol has one exchange and one type, so the row count
    is an exact distinct symbol count, and the four grouping sets expand only the pre-aggregated rows.
    """
    monthly_df = (
        bars.where("close > 0 AND volume > 0")
        .groupBy("symbol", expr("trunc(date, 'month') AS month_start"))
        .agg(expr("count(*) AS n_bars"), expr("sum(close * volume) AS dollar_volume"))
    )
    label_cols = ("exchange", "security_type")
    grouping_sets = [
        ("month_start", *cols)
        for cols in (label_cols, label_cols[:1], label_cols[1:], ())
    ]
    return (
        add_catalog_labels(monthly_df, securities, *label_cols)
        .groupingSets(grouping_sets, "month_start", *label_cols)
        .agg(
            expr("count(*) AS n_symbols"),
            expr("sum(n_bars) AS n_bars"),
            expr("sum(dollar_volume) AS dollar_volume"),
        )
        .fillna("all", label_cols)
    )


def compute_volume_profile(hourly: DataFrame) -> DataFrame:
    """Compute total volume and mean share of session volume per symbol and hour of day."""
    hourly_volume_df = (
        hourly.where("volume > 0")
        .groupBy(
            "symbol", expr("CAST(ts AS DATE) AS day"), expr("hour(ts) AS hour_of_day")
        )
        .agg(expr("count(*) AS n_bars"), expr("try_sum(volume) AS volume"))
    )
    return (
        hourly_volume_df.selectExpr(
            "*", "dense_rank() OVER (PARTITION BY symbol ORDER BY day) AS session_no"
        )
        .selectExpr(
            "*",
            "volume / sum(double(volume)) OVER (PARTITION BY symbol, day) AS share",
            "max(session_no) OVER (PARTITION BY symbol) AS n_sessions",
        )
        .groupBy("symbol", "hour_of_day")
        .agg(
            expr("sum(n_bars) AS n_bars"),
            expr("try_sum(volume) AS volume"),
            expr("sum(share) / max(n_sessions) AS mean_share"),
        )
    )


def with_daily_context(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Enrich each hourly bar with the close and moving averages of the latest daily bar before its session."""
    daily_metrics_df = DAILY_FORMULAS.apply(
        daily, DAILY_FORMULAS.sma(50), DAILY_FORMULAS.sma(200)
    ).selectExpr(
        "symbol",
        "date",
        "date AS daily_date",
        "close AS prior_close",
        "sma_50",
        "sma_200",
    )
    bars = hourly.selectExpr("symbol", "ts", "close", "CAST(ts AS DATE) AS date")
    context_df = as_of_join(
        bars.select("symbol", "date").distinct(),
        daily_metrics_df,
        "symbol",
        "date",
        strict=True,
    )
    return salted_lookup_join(bars, context_df, ["symbol", "date"], "ts").selectExpr(
        "* EXCEPT (date)", "try_divide(close, prior_close) - 1 AS price_change"
    )
