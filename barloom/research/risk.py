"""Per-symbol risk metrics, both standalone and relative to the benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from barloom.operators.moments import trailing_moments
from barloom.operators.series import BY_DATE, apply_calculations
from barloom.operators.trailing import trailing_top_k
from barloom.research.returns import compute_daily_returns, with_returns
from barloom.settings import BENCHMARK, TRADING_DAYS_PER_YEAR


def compute_risk_summary(bars: DataFrame) -> DataFrame:
    """Compute total return, annualized volatility, Sharpe ratio and max drawdown per symbol with 2+ returns."""
    drawdown_steps = [
        {"_peak": f"max(adj_close) {BY_DATE.so_far}"},
        {
            "drawdown": "1 - adj_close / _peak",
            "peaked": f"max(if(adj_close = _peak, date, NULL)) {BY_DATE.so_far}",
        },
    ]
    summary_df = (
        apply_calculations(with_returns(bars), drawdown_steps)
        .groupBy("symbol")
        .agg(
            expr("count(ret) AS n_returns"),
            expr(
                "max_by(adj_close, date) / min_by(adj_close, date) - 1 AS total_return"
            ),
            expr(f"stddev_samp(ret) * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility"),
            expr(f"avg(ret) * {TRADING_DAYS_PER_YEAR} AS yearly_return"),
            expr("min(struct(-drawdown AS depth, date, drawdown, peaked)) AS trough"),
        )
    )
    return summary_df.where("n_returns >= 2").selectExpr(
        "* EXCEPT (yearly_return, trough)",
        "if(volatility < 1e-12, NULL, yearly_return / volatility) AS sharpe",
        "trough.drawdown AS max_drawdown",
        "if(trough.drawdown > 0, trough.peaked, NULL) AS peak_date",
        "if(trough.drawdown > 0, trough.date, NULL) AS trough_date",
    )


def value_at_risk(
    bars: DataFrame, levels: tuple[int, ...] = (95, 99), length: int = 250
) -> DataFrame:
    """Compute historical one-day value at risk (VaR) and expected shortfall, and flag daily VaR breaches.

    For each confidence ``level`` in percent, the tail is the largest ``100 - level`` percent, rounded up, of the
    previous ``length`` losses. VaR is the smallest loss in the tail and expected shortfall is the tail mean.
    ``breach_rate`` is cumulative per symbol.
    """
    tail_sizes = {level: -(-length * (100 - level) // 100) for level in levels}
    top_losses = trailing_top_k(
        BY_DATE, "loss", length, max(tail_sizes.values()), "worst"
    )
    steps = [
        *top_losses.blocks,
        {"_worst": top_losses.value},
        {"worst": BY_DATE.lag("_worst"), "loss_no": f"row_number() {BY_DATE.ordered}"},
    ]
    losses_df = compute_daily_returns(bars).selectExpr("symbol", "date", "-ret AS loss")
    full_window_df = apply_calculations(losses_df, steps).where(f"loss_no > {length}")
    breach_steps = [
        {
            f"breach_{level}": f"loss - worst[{tail_size - 1}] > 1e-9"
            for level, tail_size in tail_sizes.items()
        },
        {
            f"rate_{level}": f"avg(double(breach_{level})) {BY_DATE.so_far}"
            for level in levels
        },
    ]
    level_structs = ", ".join(
        f"""struct({level} AS level, loss, worst[{tail_size - 1}] AS value_at_risk,
                   ({" + ".join(f"worst[{i}]" for i in range(tail_size))}) / {tail_size} AS expected_shortfall,
                   breach_{level} AS breach, rate_{level} AS breach_rate)"""
        for level, tail_size in tail_sizes.items()
    )
    return apply_calculations(full_window_df, breach_steps).selectExpr(
        "symbol", "date", f"inline(array({level_structs}))"
    )


def compute_rolling_beta(
    bars: DataFrame, benchmark: str = BENCHMARK, length: int = 60
) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation to the benchmark over the trailing ``length`` returns.

    The benchmark has only one return per date, so it is broadcast to avoid shuffling the bars for the join.
    """
    benchmark_df = compute_daily_returns(
        bars.where(col("symbol") == benchmark)
    ).selectExpr("date", "ret AS market")
    moments = trailing_moments(BY_DATE, ["market", "ret"], length)
    products = moments.products
    s_xx = products["market", "market"]
    s_xy = products["market", "ret"]
    s_yy = products["ret", "ret"]
    regression_steps = [
        *moments.blocks,
        {
            "beta": f"try_divide({s_xy}, {s_xx})",
            "correlation": f"try_divide({s_xy}, sqrt({s_xx} * {s_yy}))",
        },
        {
            "alpha": f"{moments.mean['ret']} - beta * {moments.mean['market']}",
            "n_pairs": moments.count,
        },
    ]
    joined_df = compute_daily_returns(bars).join(broadcast(benchmark_df), "date")
    return (
        apply_calculations(joined_df, regression_steps)
        .where(f"n_pairs = {length}")
        .select("symbol", "date", "beta", "alpha", "correlation")
    )
