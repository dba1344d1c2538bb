"""Per-symbol GARCH(1,1) model (Bollerslev, 1986): the next day's variance is omega, plus alpha times
the current squared residual, plus beta times the current variance.

The long-run variance is fixed at the sample variance (variance targeting), leaving two parameters. An
iteratively refined grid search maximizes the Gaussian likelihood times a prior centered on the best
market-wide parameters. Short series therefore shrink toward the market parameters, while long series
are driven by their own data. The data is partitioned by symbol, and each task vectorizes the variance
recursion across its symbols and candidate parameters.
"""

from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.functions.numbers import double
from barloom.operators.batches import map_series, register_pickle_by_value
from barloom.operators.series import BY_DATE, apply_calculations
from barloom.research.returns import compute_plausible_returns
from barloom.sources.scratch import staged

MAX_PERSISTENCE = 0.999

# The one-sided 99% quantile of the normal distribution.
_Z_99 = 2.3263478740408408

# The search runs over the logits of the persistence (alpha + beta) and of alpha's share of it.
_MARKET_GRID = np.array(list(product(np.linspace(-1, 6, 8), np.linspace(-5, 0, 8))))
_SEARCH_GRID = np.array(list(product(range(-2, 3), repeat=2)), dtype=float)
_FIRST_STEP, _REFINEMENTS, _SHRINK = 1.5, 6, 0.4
# Standard deviation, in logits, of the prior around the market parameters.
_PRIOR_SPREAD = 1.5


def fit(bars: DataFrame) -> DataFrame:
    """Return one row per symbol with its GARCH parameters, next-day volatility and 99% value at risk.

    Uses log returns, excluding bad ticks. The status is ``fitted`` if the returns vary, ``flat`` if they
    have zero variance, and ``pooled`` if there are fewer than two, in which case the market parameters and
    typical variance are used. ``likelihood_gain`` is the log-likelihood gain over a constant-variance model.
    Values above about 3 indicate volatility clustering, and the prior can make it negative.
    """
    register_pickle_by_value(__name__)
    moments = {
        "_mean": f"avg(log1p(ret)) {BY_DATE.whole}",
        "variance": f"var_pop(log1p(ret)) {BY_DATE.whole}",
    }
    squared_residual = {
        "surprise": "try_divide(power(log1p(ret) - _mean, 2), variance)"
    }
    returns = apply_calculations(
        compute_plausible_returns(bars), [moments, squared_residual]
    )
    returns = staged(returns.select("symbol", "date", "variance", "surprise"))
    varying_returns = returns.where("variance > 0").drop("variance")

    deviances = (
        map_series(
            varying_returns, _compute_market_deviances, "point int, deviance double"
        )
        .groupBy("point")
        .sum("deviance")
    )
    market_logits = _MARKET_GRID[
        min(deviances.collect(), key=lambda row: row[::-1], default=[0])[0]
    ]
    fit_schema = (
        "symbol string, alpha double, beta double, next_variance double, gain double"
    )
    estimates = map_series(
        varying_returns,
        partial(_fit_series_parameters, market=market_logits),
        fit_schema,
    )
    sample_stats = returns.groupBy("symbol").agg(
        expr("count(*) AS n_returns"), expr("first(variance) AS own")
    )
    pooled_variance = sample_stats.selectExpr(
        "coalesce(exp(avg(ln(own))), 0D)"
    ).first()[0]
    alpha, beta = map(float, _logits_to_parameters(market_logits))
    return (
        bars.groupBy("symbol")
        .agg(expr("max(date) AS last_date"))
        .join(sample_stats.join(estimates, "symbol", "left"), "symbol", "left")
        .fillna(
            {
                "n_returns": 0,
                "alpha": alpha,
                "beta": beta,
                "next_variance": 1.0,
                "gain": 0.0,
            }
        )
        .withColumn(
            "variance", expr(f"if(n_returns < 2, {double(pooled_variance)}, own)")
        )
        .selectExpr(
            "symbol",
            "last_date",
            "n_returns",
            "CASE WHEN n_returns < 2 THEN 'pooled' WHEN variance = 0 THEN 'flat' ELSE 'fitted' END AS status",
            "variance * (1 - alpha - beta) AS omega",
            "alpha",
            "beta",
            "gain AS likelihood_gain",
            "sqrt(variance) AS long_run_vol",
            "sqrt(variance * next_variance) AS next_day_vol",
            f"-expm1(-{_Z_99}D * sqrt(variance * next_variance)) AS value_at_risk_99",
        )
    )


def _logits_to_parameters(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    persistence, alpha_share = np.moveaxis(1 / (1 + np.exp(-logits)), -1, 0)
    return (
        MAX_PERSISTENCE * persistence * alpha_share,
        MAX_PERSISTENCE * persistence * (1 - alpha_share),
    )


def _group_squared_returns_by_day(
    rows: pd.DataFrame,
) -> tuple[pd.Series, list[np.ndarray]]:
    """Return the series lengths, longest first, and each day's squared standardized residuals (``surprise``).

    With this ordering, the series that have an observation at day t form a prefix.
    """
    sizes = rows.groupby("symbol", sort=False).size()
    longest_first = np.argsort(-sizes.to_numpy(), kind="stable")
    lengths = sizes.to_numpy()[longest_first]
    offsets = (sizes.cumsum() - sizes).to_numpy()[longest_first]
    squared_residuals = rows["surprise"].to_numpy()
    return sizes.iloc[longest_first], [
        squared_residuals[offsets[lengths > t] + t, None] for t in range(lengths[0])
    ]


def _compute_market_deviances(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute the total deviance of the given series at each point of the market grid."""
    sizes, daily_squared_residuals = _group_squared_returns_by_day(rows)
    deviance, _ = _run_variance_filter(
        daily_squared_residuals,
        *_logits_to_parameters(np.tile(_MARKET_GRID, (len(sizes), 1, 1))),
    )
    return pd.DataFrame(
        {"point": range(len(_MARKET_GRID)), "deviance": deviance.sum(axis=0)}
    )


def _fit_series_parameters(rows: pd.DataFrame, market: np.ndarray) -> pd.DataFrame:
    """Estimate each series' maximum a posteriori parameters, with the prior centered on the ``market`` logits."""
    sizes, daily_squared_residuals = _group_squared_returns_by_day(rows)
    series_indices = np.arange(len(sizes))
    center = np.tile(market, (len(sizes), 1))
    for refinement in range(_REFINEMENTS):
        candidates = (
            center[:, None, :] + _SEARCH_GRID * _FIRST_STEP * _SHRINK**refinement
        )
        alpha, beta = _logits_to_parameters(candidates)
        deviance, variance = _run_variance_filter(daily_squared_residuals, alpha, beta)
        best = series_indices, (
            deviance + (((candidates - market) / _PRIOR_SPREAD) ** 2).sum(axis=2)
        ).argmin(axis=1)
        center = candidates[best]
    estimates = {
        "symbol": sizes.index,
        "alpha": alpha[best],
        "beta": beta[best],
        "next_variance": variance[best],
    }
    return pd.DataFrame({**estimates, "gain": (sizes.to_numpy() - deviance[best]) / 2})


def _run_variance_filter(
    daily_squared_residuals: list[np.ndarray], alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the GARCH variance recursion and return each candidate's deviance and next-day variance."""
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    deviance = np.zeros_like(alpha)
    for squared_residuals in daily_squared_residuals:
        active = slice(len(squared_residuals))
        deviance[active] += (
            np.log(variance[active]) + squared_residuals / variance[active]
        )
        variance[active] = (
            omega[active]
            + alpha[active] * squared_residuals
            + beta[active] * variance[active]
        )
    return deviance, variance
