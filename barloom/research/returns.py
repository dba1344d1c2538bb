"""Daily return calculations shared by the research jobs and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from barloom.operators.calendar import get_latest_days
from barloom.operators.series import BY_DATE

# A daily return outside these bounds is far more likely to be a bad tick than a real price move.
PLAUSIBLE_RETURN_RANGE = (-0.5, 1.0)

RECENT_DAYS = 120


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a positive adjusted close."""
    return bars.where("adj_close > 0")


def with_returns(bars: DataFrame) -> DataFrame:
    """Filter to priced bars and add ``ret``, the return since the previous one (null for a symbol's first bar)."""
    return BY_DATE.spread(filter_priced_bars(bars)).selectExpr(
        "*", f"adj_close / {BY_DATE.lag('adj_close')} - 1 AS ret"
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns, dropping bars with a null return."""
    return with_returns(bars).where("ret IS NOT NULL")


def compute_plausible_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns, dropping nulls and likely bad ticks outside ``PLAUSIBLE_RETURN_RANGE``."""
    return with_returns(bars).where(col("ret").between(*PLAUSIBLE_RETURN_RANGE))


def build_recent_return_vectors(
    bars: DataFrame, n_days: int = RECENT_DAYS
) -> DataFrame:
    """Build a mean-centered unit vector of each symbol's returns over the table's latest ``n_days`` dates.

    The dot product of two such vectors is the correlation of the two symbols. ``deviation`` is the
    returns' sample standard deviation. Symbols with missing dates or constant returns are excluded.
    """
    dates = get_latest_days(bars, col("date"), n_days)
    start_date = lit(dates[0] if dates else None).cast("date")
    prices = filter_priced_bars(bars).select("symbol", "date", "adj_close")
    # Only the last price before the start date is needed; aggregating avoids shuffling the full history.
    history_by_symbol = prices.where(col("date") < start_date).groupBy("symbol")
    prior_closes = history_by_symbol.agg(
        expr("max(date) AS date"), expr("max_by(adj_close, date) AS adj_close")
    )
    returns = compute_daily_returns(
        prices.where(col("date") >= start_date).unionByName(prior_closes)
    )
    return build_unit_vectors(returns, "ret", n_days)


def build_unit_vectors(df: DataFrame, value_col: str, vector_size: int) -> DataFrame:
    """Build a mean-centered unit vector of ``value_col`` per symbol, ordered by date.

    Only symbols with exactly ``vector_size`` rows and non-constant values are included.
    """
    norm_expr = f"(deviation * sqrt({vector_size - 1}))"
    return (
        df.groupBy("symbol")
        .agg(
            expr(
                f"sort_array(collect_list(struct(date, {value_col}))).{value_col} AS values"
            ),
            expr(f"avg({value_col}) AS mean"),
            expr(f"stddev_samp({value_col}) AS deviation"),
        )
        .where(
            f"size(values) = {vector_size} AND array_min(values) < array_max(values) AND deviation > 0"
        )
        .selectExpr(
            "symbol",
            "deviation",
            f"transform(values, x -> (x - mean) / {norm_expr}) AS vector",
        )
    )
