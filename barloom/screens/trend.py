"""The strong-trend screen: liquid stocks in a sustained uptrend.

A symbol matches if price > 50-bar SMA > 200-bar SMA on most days of the lookback period,
and the 200-bar SMA rose by at least the minimum slope.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, desc, expr

from barloom.functions.numbers import double, round_half_up
from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.indicators.signals import IS_UPTREND
from barloom.operators.calendar import get_month_ends, subtract_months, newest_day
from barloom.operators.history import with_lead_in
from barloom.operators.ranking import with_position

TRADING_DAYS_PER_MONTH = 21
MIN_COVERAGE_PCT = 90

_SLOW_SMA_LENGTH = 200


@dataclass(frozen=True)
class TrendRules:
    """The screen's thresholds. ``min_pct`` and ``min_slope`` are percentages."""

    months: int = 6
    min_pct: float = 80
    min_slope: float = 15
    min_price: float = 5
    min_volume: float = 100_000
    stocks_only: bool = True

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError("the screen looks back at least one month")

    @property
    def min_bars(self) -> int:
        """Minimum bar count per symbol: 90% of the trading days in the lookback period."""
        return self.months * TRADING_DAYS_PER_MONTH * MIN_COVERAGE_PCT // 100

    @property
    def right_kind(self) -> str:
        """SQL predicate for eligible security types. ETFs are excluded even when ``stocks_only`` is False."""
        return (
            "NOT is_etf AND security_type = 'stock'"
            if self.stocks_only
            else "NOT is_etf"
        )

    @property
    def tests(self) -> dict[str, str]:
        """Screen criteria by name, as SQL predicates on the unrounded output of ``compute_trend_stats``."""
        return {
            "history": f"n >= {self.min_bars}",
            "persistence": f"100 * n_strong >= {double(self.min_pct)} * n",
            "slope": f"last_sma > first_sma AND slope >= {double(self.min_slope / 100)}",
            "price": f"last_price > {double(self.min_price)}",
            "volume": f"last_volume > {double(self.min_volume)}",
        }

    @property
    def passes(self) -> str:
        return " AND ".join(self.tests.values())


DEFAULT_RULES = TrendRules()


def _with_moving_averages(bars: DataFrame) -> DataFrame:
    averages = (
        DAILY_FORMULAS.sma(50),
        DAILY_FORMULAS.sma(_SLOW_SMA_LENGTH),
        DAILY_FORMULAS.volume_mean(),
    )
    return DAILY_FORMULAS.apply(bars, *averages).where(
        "sma_50 IS NOT NULL AND sma_200 IS NOT NULL"
    )


def _summarize(sma_df: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate trend statistics by symbol and period, reusing the window functions' partitioning."""
    stats_df = sma_df.groupBy("symbol", *period_cols).agg(
        expr("count(*) AS n"),
        expr(f"count_if({IS_UPTREND}) AS n_strong"),
        expr("min_by(sma_200, date) AS first_sma"),
        expr("max_by(sma_200, date) AS last_sma"),
        expr(
            "max_by(adj_close, date) FILTER (WHERE adj_close IS NOT NULL) AS last_price"
        ),
        expr(
            "max_by(vol_sma_20, date) FILTER (WHERE vol_sma_20 IS NOT NULL) AS last_volume"
        ),
    )
    return stats_df.selectExpr("*", "try_divide(last_sma, first_sma) - 1 AS slope")


def _metric_columns() -> list[Column | str]:
    return [
        round_half_up("100D * n_strong / n", 1).alias("pct_strong"),
        round_half_up("100 * slope", 1).alias("slope_pct"),
        round_half_up("last_price", 2).alias("price"),
        "n",
    ]


def _rank_order() -> list[Column]:
    return [desc("slope_pct"), desc("pct_strong"), asc("symbol")]


def _get_latest_date(bars: DataFrame) -> date:
    """Return the table's latest date, or the epoch for an empty table, where any date gives an empty result."""
    return newest_day(bars) or date(1970, 1, 1)


def compute_trend_stats(
    bars: DataFrame, securities: DataFrame, months: int, min_bars: int = 1
) -> DataFrame:
    """Compute trend statistics for ``securities`` that have both SMAs on at least ``min_bars`` bars in the period.

    The period ends on the latest date in the whole table, not on each symbol's latest date.
    """
    start = subtract_months(_get_latest_date(bars), months)
    recent_df = with_lead_in(
        bars, start, _SLOW_SMA_LENGTH - 1, symbols=securities, min_bars=min_bars
    )
    return _summarize(
        _with_moving_averages(recent_df).where(f"date >= DATE '{start}'")
    ).where(f"n >= {min_bars}")


def matches(
    bars: DataFrame, securities: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return the active securities that pass the screen, unranked."""
    eligible_df = securities.where(f"is_active AND {rules.right_kind}").select(
        "symbol", "name"
    )
    matches_df = compute_trend_stats(
        bars, eligible_df, rules.months, rules.min_bars
    ).where(rules.passes)
    return matches_df.join(eligible_df, "symbol").select(
        "symbol", "name", *_metric_columns()
    )


def screen(
    bars: DataFrame,
    securities: DataFrame,
    rules: TrendRules = DEFAULT_RULES,
    limit: int | None = None,
) -> DataFrame:
    """Return the matches with a ``position`` ranked by descending slope. A ``limit`` of 0 or None keeps all."""
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    matches_df = matches(bars, securities, rules)
    if limit:
        matches_df = matches_df.orderBy(*_rank_order()).limit(limit)
    return with_position(matches_df, _rank_order())


def build_funnel(
    bars: DataFrame, securities: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return each active security's metrics and ``verdict``: the first failed criterion, or ``match``."""
    active_df = securities.where("is_active")
    criteria = {"kind": rules.right_kind, **rules.tests}
    when_clauses = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{name}'"
        for name, predicate in criteria.items()
    )
    return active_df.join(
        compute_trend_stats(bars, active_df, rules.months), "symbol", "left"
    ).select(
        "symbol",
        expr(f"CASE {when_clauses} ELSE 'match' END AS verdict"),
        *_metric_columns(),
    )


def sweep_parameters(
    bars: DataFrame,
    securities: DataFrame,
    months: Sequence[int] = (3, 6, 12),
    min_pcts: Sequence[int] = (70, 80, 90),
    min_slopes: Sequence[int] = (5, 15, 25),
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ranked matches for every parameter combination, computing the moving averages only once."""
    latest_date = _get_latest_date(bars)
    grid = [
        replace(rules, months=m, min_pct=p, min_slope=s)
        for m, p, s in product(months, min_pcts, min_slopes)
    ]
    recent_df = with_lead_in(
        bars,
        subtract_months(latest_date, max(months)),
        _SLOW_SMA_LENGTH - 1,
        symbols=securities.where(f"is_active AND {rules.right_kind}"),
        min_bars=min(params.min_bars for params in grid),
    )
    period_args = ", ".join(
        f"{m}, DATE '{subtract_months(latest_date, m)}'" for m in months
    )
    period_bars_df = _with_moving_averages(recent_df).selectExpr(
        "*", f"stack({len(months)}, {period_args}) AS (months, start)"
    )
    criteria_args = ", ".join(
        f"{params.min_pct}, {params.min_slope}, months = {params.months} AND {params.passes}"
        for params in grid
    )
    param_cols = ["months", "min_pct", "min_slope"]
    matches_df = (
        _summarize(period_bars_df.where("date >= start"), "months")
        .selectExpr(
            "*", f"stack({len(grid)}, {criteria_args}) AS (min_pct, min_slope, passed)"
        )
        .where("passed")
        .select(*param_cols, "symbol", *_metric_columns())
    )
    return with_position(matches_df.drop("price"), _rank_order(), param_cols)


def find_historical_matches(
    bars: DataFrame, securities: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return unranked matches at each month end (``as_of``), using only bars up to that date.

    Delisted securities are included to avoid survivorship bias. The moving averages use trailing windows,
    so they are computed once, and each bar is joined to the few month ends whose lookback period contains it.
    """
    periods_df = get_month_ends(bars).selectExpr(
        "as_of",
        f"add_months(as_of, -{rules.months}) AS start",
        f"explode(transform(sequence(0, {rules.months}), back -> add_months(trunc(as_of, 'month'), -back))) AS month",
    )
    sma_df = _with_moving_averages(
        bars.join(securities.where(rules.right_kind), "symbol", "left_semi")
    )
    period_bars_df = sma_df.selectExpr("*", "trunc(date, 'month') AS month").join(
        broadcast(periods_df), "month"
    )
    stats_df = _summarize(period_bars_df.where("date >= start"), "as_of")
    return stats_df.where(rules.passes).select("as_of", "symbol", *_metric_columns())


def history(
    bars: DataFrame, securities: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ranked matches as of each month end."""
    return with_position(
        find_historical_matches(bars, securities, rules), _rank_order(), ["as_of"]
    )
