"""Backtests of the trend screen and trading signals. Trades fill at the adjusted close with no transaction costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, product, trunc

from barloom.functions.numbers import double
from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.indicators.signals import RSI_BOUNDS, zone
from barloom.operators.calendar import get_month_ends
from barloom.operators.joins import as_of_join
from barloom.operators.ranking import exact_median
from barloom.operators.series import BY_DATE, apply_calculations
from barloom.research.returns import filter_priced_bars
from barloom.screens import trend
from barloom.settings import BENCHMARK
from barloom.sources.scratch import checkpoint, staged


def backtest_trend_portfolio(
    bars: DataFrame,
    securities: DataFrame,
    rules: trend.TrendRules = trend.DEFAULT_RULES,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Backtest an equal-weight portfolio of screen matches, rebalanced at month end, against the benchmark.

    The last available price is carried forward, so a delisted holding is neither dropped nor written off.
    """
    periods = checkpoint(
        get_month_ends(bars).selectExpr(
            "as_of", "lead(as_of) OVER (ORDER BY as_of) AS held_until"
        )
    )
    picks = trend.find_historical_matches(bars, securities, rules).selectExpr(
        "as_of", "symbol", "true AS is_pick"
    )
    benchmark_holdings = periods.select(
        "as_of", lit(benchmark).alias("symbol"), lit(False).alias("is_pick")
    )
    holdings = picks.unionByName(benchmark_holdings).join(
        broadcast(periods.where("held_until IS NOT NULL")), "as_of"
    )
    monthly_closes = (
        filter_priced_bars(bars)
        .groupBy("symbol", trunc("date", "month"))
        .agg(expr("max(date) AS date"), expr("max_by(adj_close, date) AS price"))
        .select("symbol", "date", "price")
    )
    quotes = as_of_join(
        holdings.selectExpr("*", "explode(array(as_of, held_until)) AS date"),
        monthly_closes,
        "symbol",
        "date",
    )
    monthly_returns = (
        quotes.groupBy("symbol", "as_of", "held_until", "is_pick")
        .agg(expr("max_by(price, date) / min_by(price, date) - 1 AS ret"))
        .groupBy("as_of", "held_until")
        .agg(
            expr("count_if(is_pick) AS n_picks"),
            expr("avg(ret) FILTER (WHERE is_pick) AS portfolio_return"),
            expr("max(ret) FILTER (WHERE NOT is_pick) AS benchmark_return"),
        )
        .where("n_picks > 0")
    )
    return monthly_returns.withColumn(
        "growth", product(expr("1 + portfolio_return")).over(Window.orderBy("as_of"))
    )


def backtest_crossovers(bars: DataFrame) -> DataFrame:
    """Buy at each golden cross and sell at the next death cross; open trades are valued at the last price."""
    helper_columns = {
        "bar_no": f"count(*) {BY_DATE.so_far}",
        "last_priced": f"max(if(adj_close > 0, date, NULL)) {BY_DATE.whole}",
    }
    signals = filter_priced_bars(
        DAILY_FORMULAS.apply(bars, DAILY_FORMULAS.trend(), [helper_columns])
    )
    quote_expr = "struct(date, adj_close, bar_no)"
    exit_calculation = [
        {
            "_sale": f"lead(if(death_cross, {quote_expr}, NULL)) IGNORE NULLS {BY_DATE.ordered}",
            "_last": f"last({quote_expr}) {BY_DATE.whole}",
        },
        {"exit": "coalesce(_sale, _last)", "is_open": "_sale IS NULL"},
    ]
    trades = apply_calculations(
        signals.where("golden_cross OR death_cross OR date = last_priced"),
        exit_calculation,
    ).where("golden_cross")
    return trades.selectExpr(
        "symbol",
        "date AS entry_date",
        "exit.date AS exit_date",
        "adj_close AS entry_price",
        "exit.adj_close AS exit_price",
        "exit.adj_close / adj_close - 1 AS trade_return",
        "exit.bar_no - bar_no AS n_bars",
        "is_open",
    )


def backtest_trailing_stop(
    bars: DataFrame, lookback: int = 20, atr_multiplier: float = 3
) -> DataFrame:
    """Backtest a breakout strategy with an average true range (ATR) trailing stop.

    Enter on a close above the previous ``lookback`` closes. Exit on a close more than
    ``atr_multiplier`` ATRs below the peak since entry.

    Whether a signal triggers a trade depends on the current position, so each series is processed
    sequentially. The ``aggregate`` expression runs in the JVM over one array per symbol, bounded
    by the number of trading days, and records alternating entry and exit fills.
    """
    signals = apply_calculations(
        filter_priced_bars(DAILY_FORMULAS.apply(bars, DAILY_FORMULAS.atr(14))),
        DAILY_FORMULAS.prior_range(lookback),
    )
    bar_fields = f"date, adj_close AS price, adj_close > prior_high AS buy, {double(atr_multiplier)} * atr_14 AS leeway"
    trades_expr = """
        aggregate(
            bars,
            named_struct('peak', CAST(NULL AS DOUBLE), 'fills', slice(bars, 1, 0)),
            (held, bar) -> CASE
                WHEN held.peak IS NULL AND bar.buy
                    THEN named_struct('peak', bar.price, 'fills', concat(held.fills, array(bar)))
                WHEN held.peak IS NULL THEN held
                WHEN bar.price < greatest(held.peak, bar.price) - bar.leeway
                    THEN named_struct('peak', CAST(NULL AS DOUBLE), 'fills', concat(held.fills, array(bar)))
                ELSE named_struct('peak', greatest(held.peak, bar.price), 'fills', held.fills)
            END,
            held -> transform(held.fills, (fill, i) -> struct(fill AS entry, get(held.fills, i + 1) AS sale))
        )"""
    return (
        signals.groupBy("symbol")
        .agg(expr(f"sort_array(collect_list(struct({bar_fields}))) AS bars"))
        .selectExpr("*", "element_at(bars, -1) AS last_bar")
        .selectExpr(
            "symbol", "last_bar", f"posexplode({trades_expr}) AS (fill_no, trade)"
        )
        .where("fill_no % 2 = 0")
        .selectExpr(
            "symbol",
            "trade.entry",
            "coalesce(trade.sale, last_bar) AS exit",
            "trade.sale IS NULL AS is_open",
        )
        .selectExpr(
            "symbol",
            "entry.date AS entry_date",
            "exit.date AS exit_date",
            "entry.price AS entry_price",
            "exit.price AS exit_price",
            "exit.price / entry.price - 1 AS trade_return",
            "is_open",
        )
    )


def summarize_forward_returns(
    bars: DataFrame, horizons: tuple[int, ...] = (5, 20, 60)
) -> DataFrame:
    """Compute the count, mean, exact median and hit rate of forward returns per signal and horizon.

    The ``all_bars`` signal matches every bar and serves as the baseline.
    """
    signal_conditions = {
        "golden_cross": "golden_cross",
        "death_cross": "death_cross",
        "oversold": f"{zone('rsi_14', RSI_BOUNDS)} = 'oversold' AND above_sma_200",
        "overbought": f"{zone('rsi_14', RSI_BOUNDS)} = 'overbought'",
        "all_bars": "true",
    }
    forward_prices = [
        {
            f"later_{n}": BY_DATE.lead("if(adj_close > 0, adj_close, NULL)", n)
            for n in horizons
        }
    ]
    # The exact median needs two more passes, so materialize the window results before unpivoting them.
    outcomes = staged(
        filter_priced_bars(
            DAILY_FORMULAS.apply(
                bars, DAILY_FORMULAS.trend(), DAILY_FORMULAS.rsi(), forward_prices
            )
        ).selectExpr(
            "symbol",
            "date",
            *(
                f"{condition} AS {signal}"
                for signal, condition in signal_conditions.items()
            ),
            *(f"later_{n} / adj_close - 1 AS ret_{n}" for n in horizons),
        )
    )
    signal_stack_args = ", ".join(
        f"'{signal}', {signal}" for signal in signal_conditions
    )
    horizon_stack_args = ", ".join(f"{n}, ret_{n}" for n in horizons)
    returns = (
        outcomes.selectExpr(
            "*",
            f"stack({len(signal_conditions)}, {signal_stack_args}) AS (signal, fired)",
        )
        .where("fired")
        .selectExpr(
            "symbol",
            "date",
            "signal",
            f"stack({len(horizons)}, {horizon_stack_args}) AS (horizon, ret)",
        )
        .where("ret IS NOT NULL")
    )
    group_keys = ["signal", "horizon"]
    stats = returns.groupBy(*group_keys).agg(
        expr("count(*) AS n"),
        expr("avg(ret) AS mean_return"),
        expr("avg(CAST(ret > 0 AS DOUBLE)) AS hit_rate"),
    )
    return stats.join(
        exact_median(returns, "ret", group_keys, ["symbol", "date"]), group_keys
    ).selectExpr(*group_keys, "n", "mean_return", "median AS median_return", "hit_rate")
