"""Daily cross-sectional market statistics.

Each date contains every symbol, so per-date aggregation and ranking are distributed across tasks.
Running totals are computed last, after aggregating to one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, percentile_approx, product, year

from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.operators.ranking import with_position
from barloom.operators.series import BY_DATE
from barloom.research.returns import (
    compute_daily_returns,
    compute_plausible_returns,
    filter_priced_bars,
)
from barloom.research.rollups import add_catalog_labels
from barloom.screens.trend import DEFAULT_RULES

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, new 52-week highs and lows, and the share above the 200-bar SMA."""
    previous_close = [{"previous": BY_DATE.lag("adj_close")}]
    daily_stats = (
        DAILY_FORMULAS.apply(
            filter_priced_bars(bars),
            previous_close,
            DAILY_FORMULAS.prior_range(),
            DAILY_FORMULAS.sma(200),
        )
        .groupBy("date")
        .agg(
            expr("count(*) AS n_symbols"),
            expr("count_if(adj_close > previous) AS advancers"),
            expr("count_if(adj_close < previous) AS decliners"),
            expr("count_if(adj_close > prior_high) AS new_highs"),
            expr("count_if(adj_close < prior_low) AS new_lows"),
            expr("avg(CAST(adj_close > sma_200 AS DOUBLE)) AS share_above_200"),
        )
    )
    return daily_stats.selectExpr(
        "*", "sum(advancers - decliners) OVER (ORDER BY date) AS ad_line"
    )


def find_top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return each date's top gainers and losers above the trend screen's minimum price and volume.

    Spark optimizes the row number filter into a per-partition top-k before the shuffle.
    """
    liquidity_filter = (
        f"adj_close > {DEFAULT_RULES.min_price} AND volume > {DEFAULT_RULES.min_volume}"
    )
    return (
        compute_daily_returns(bars)
        .where(f"ret <> 0 AND {liquidity_filter}")
        .selectExpr("date", "if(ret > 0, 'gainer', 'loser') AS side", "symbol", "ret")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY date, side ORDER BY abs(ret) DESC, symbol) AS place",
        )
        .where(f"place <= {count}")
        .selectExpr(
            "date", "side", "CAST(place AS BIGINT) AS position", "symbol", "ret"
        )
    )


def compute_return_quantiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each date's return count and approximate quantiles, with a relative rank error of ``1 / accuracy``."""
    daily_quantiles = (
        compute_daily_returns(bars)
        .groupBy("date")
        .agg(
            expr("count(*) AS n"),
            percentile_approx("ret", list(QUANTILES.values()), accuracy).alias("cuts"),
        )
    )
    return daily_quantiles.selectExpr(
        "date", "n", *(f"cuts[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    )


def build_equal_weight_indexes(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Build a base-100 index per security type by compounding mean daily returns, excluding bad ticks."""
    daily_returns = (
        add_catalog_labels(compute_plausible_returns(bars), securities, "security_type")
        .groupBy("security_type", "date")
        .agg(expr("count(*) AS n_symbols"), expr("avg(ret) AS mean_return"))
    )
    growth = product(expr("1 + mean_return")).over(
        Window.partitionBy("security_type").orderBy("date")
    )
    return daily_returns.withColumn("index_level", 100 * growth)


def compute_survivorship_bias(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Compare annual equal-weight returns of all symbols with those of currently active symbols.

    The difference, ``bias``, is how much a backtest overstates returns by omitting delisted
    symbols. Bad ticks are excluded.
    """
    daily_returns = (
        compute_plausible_returns(bars)
        .join(securities.select("symbol", "is_active"), "symbol", "left")
        .groupBy("date")
        .agg(
            expr("avg(ret) AS market"),
            expr("avg(ret) FILTER (WHERE is_active) AS survivor"),
        )
    )
    annual_returns = daily_returns.groupBy(year("date").alias("year")).agg(
        expr("count(*) AS n_days"),
        *(
            expr(f"expm1(sum(log1p({group}))) AS {group}_return")
            for group in ("market", "survivor")
        ),
    )
    return annual_returns.selectExpr("*", "survivor_return - market_return AS bias")


def compute_momentum_deciles(
    bars: DataFrame, lookback: int = 120, horizon: int = 20
) -> DataFrame:
    """Rank symbols into momentum deciles per date and compute each decile's mean forward return."""
    returns = filter_priced_bars(bars).selectExpr(
        "date",
        "symbol",
        f"adj_close / {BY_DATE.lag('adj_close', lookback)} - 1 AS momentum",
        f"{BY_DATE.lead('adj_close', horizon)} / adj_close - 1 AS forward_return",
    )
    ranked_returns = with_position(
        returns.where("momentum IS NOT NULL"),
        ["momentum", "symbol"],
        ["date"],
        size="ranked",
    )
    return ranked_returns.groupBy(
        "date", expr("CAST(10 * (position - 1) DIV ranked + 1 AS INT) AS decile")
    ).agg(
        expr("count(*) AS n_symbols"),
        expr("avg(momentum) AS mean_momentum"),
        expr("avg(forward_return) AS mean_forward_return"),
    )
