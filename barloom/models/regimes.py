"""Market regime detection with a Gaussian hidden Markov model (Hamilton, 1989).

Spark aggregates all bars into a few features per trading day. The model is fitted on that table, which
has at most 366 rows per year regardless of market size. Labels use the full history, including later
days, so they have look-ahead bias and are not a trading signal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.research.returns import compute_plausible_returns

# State names, in ascending order of mean trend.
REGIMES = ("bear", "sideways", "bull")
SMOOTHING_DAYS = 10
FEATURES = ("trend", "breadth", "volatility")

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5
_MIN_VARIANCE = 0.01
# Transition pseudocounts, which discourage frequent regime switches when the history is short.
_PRIOR_STAYS, _PRIOR_SWITCHES = 10.0, 0.1


def compute_daily_market_features(bars: DataFrame) -> DataFrame:
    """Compute the daily equal-weight return and its rolling mean, breadth (net share of advancers) and volatility."""
    returns = compute_plausible_returns(bars)
    daily_stats = returns.groupBy("date").agg(
        expr("count(*) AS n_symbols"),
        expr("avg(ret) AS market_return"),
        expr("avg(signum(ret)) AS net_up"),
    )
    rolling_window = f"OVER (ORDER BY date ROWS {SMOOTHING_DAYS - 1} PRECEDING)"
    calendar = bars.select("date").distinct()
    return calendar.join(daily_stats, "date", "left").selectExpr(
        "date",
        "coalesce(n_symbols, 0) AS n_symbols",
        "market_return",
        f"avg(market_return) {rolling_window} AS trend",
        f"avg(net_up) {rolling_window} AS breadth",
        f"stddev_samp(market_return) {rolling_window} AS volatility",
    )


def label_regimes(bars: DataFrame) -> DataFrame:
    """Return each trading day's features, most probable ``regime`` and that regime's ``probability``."""
    features_df = compute_daily_market_features(bars)
    features_table = features_df.toArrow().sort_by("date")
    observations = np.column_stack(
        [features_table[name].to_numpy() for name in FEATURES]
    )
    posterior = fit_hmm(observations, len(REGIMES))
    labeled_table = features_table.append_column(
        "regime", pa.array(REGIMES).take(posterior.argmax(axis=1))
    )
    return bars.sparkSession.createDataFrame(
        labeled_table.append_column("probability", pa.array(posterior.max(axis=1)))
    )


def fit_hmm(observations: np.ndarray, num_states: int) -> np.ndarray:
    """Run Baum-Welch on a days-by-features matrix, mean-imputing NaNs, and return each day's state probabilities.

    For determinism, states are initialized from quantile bins of the first feature and sorted by its mean.
    """
    if not len(observations):
        return np.empty((0, num_states))
    masked = np.ma.masked_invalid(observations)
    z_scores = (
        ((masked - masked.mean(axis=0)) / masked.std(axis=0)).filled(0).clip(-4, 4)
    )
    posterior = np.eye(num_states)[
        z_scores[:, 0].argsort(kind="stable").argsort() * num_states // len(z_scores)
    ]
    prior = _PRIOR_SWITCHES + _PRIOR_STAYS * np.eye(num_states)
    transition_counts = posterior[:-1].T @ posterior[1:]
    for _ in range(_MAX_ITERATIONS):
        weights = posterior / (posterior.sum(axis=0) + 1e-12)
        means = weights.T @ z_scores
        variances = np.maximum(weights.T @ z_scores**2 - means**2, _MIN_VARIANCE)
        log_likelihood = (
            -((z_scores[:, None] - means) ** 2 / variances + np.log(variances)).sum(
                axis=2
            )
            / 2
        )
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        previous, (posterior, transition_counts) = posterior, _forward_backward(
            likelihood, _normalize(transition_counts + prior)
        )
        if np.abs(posterior - previous).max() < _TOLERANCE:
            break
    return posterior[:, means[:, 0].argsort(kind="stable")]


def _normalize(weights: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products, up to scale, using a parallel prefix scan instead of a per-day loop."""
    products, stride = matrices.copy(), 1
    while stride < len(products):
        products[stride:] = _normalize(products[:-stride] @ products[stride:], (1, 2))
        stride *= 2
    return products


def _forward_backward(
    likelihood: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm and return daily state probabilities and expected transition counts."""
    step_matrices = transition * likelihood[1:, None, :]
    forward = np.vstack(
        [likelihood[0], likelihood[0] @ _cumulative_matrix_products(step_matrices)]
    )
    backward = _cumulative_matrix_products(step_matrices[::-1].transpose(0, 2, 1)).sum(
        axis=1
    )[::-1]
    backward = np.vstack([backward, np.ones(len(transition))])
    transition_counts = _normalize(
        forward[:-1, :, None] * step_matrices * backward[1:, None, :], (1, 2)
    ).sum(axis=0)
    return _normalize(forward * backward), transition_counts
