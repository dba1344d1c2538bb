"""Leading market factor and risk-parity weights.

Both are defined on the symbol-by-symbol correlation matrix, which is never materialized. If Z
holds one unit return vector per symbol, that matrix is Z Z', so each problem reduces to an
equivalent day-by-day matrix. Spark aggregates this smaller matrix across symbols.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.functions.numbers import double
from barloom.operators.matrices import dot, sum_over_blocks
from barloom.settings import TRADING_DAYS_PER_YEAR
from barloom.sources.scratch import checkpoint

_MAX_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-6


def compute_leading_factor(vectors: DataFrame) -> DataFrame:
    """Compute per-symbol loadings and the explained variance ratio of the first principal component.

    Z'Z has the same leading eigenvalue as the correlation matrix Z Z', and Z maps its eigenvector
    to the loadings. The loadings have unit norm, with the sign chosen so that their sum is positive.
    """
    vectors = checkpoint(vectors)

    def compute_moments(block: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([block, np.ones(len(block))])
        return (augmented.T @ augmented).ravel()

    moments = sum_over_blocks(vectors, "vector", compute_moments)
    if moments is None:
        return vectors.selectExpr("symbol", "0D AS loading", "0D AS explained_share")
    moments = moments.reshape(math.isqrt(len(moments)), -1)
    gram = moments[:-1, :-1]
    vector_sum = moments[-1, :-1]
    n_symbols = moments[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    leading_eigenvector = eigenvectors[:, -1] * np.copysign(
        1, eigenvectors[:, -1] @ vector_sum
    )
    return vectors.select(
        "symbol",
        dot("vector", leading_eigenvector / math.sqrt(eigenvalues[-1])).alias(
            "loading"
        ),
        lit(float(eigenvalues[-1] / n_symbols)).alias("explained_share"),
    )


def compute_risk_parity_weights(
    vectors: DataFrame, shrinkage: float = 0.1
) -> DataFrame:
    """Compute positive weights that sum to 1 and give every symbol an equal risk contribution.

    Correlations are shrunk by ``shrinkage`` (s). Let x be a symbol's weight times its standard
    deviation. Equal risk requires x (s x + (1 - s) z.u) = 1, where u = Z'x is the portfolio's daily
    return vector. Given u, this is one quadratic per symbol; Newton's method finds the fixed point u.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("shrinkage must be above 0 and at most 1")
    vectors = checkpoint(vectors)
    portfolio_returns = _solve_portfolio_returns(vectors, shrinkage)
    raw_weights = vectors.withColumn(
        "pull", dot("vector", (1 - shrinkage) * portfolio_returns)
    ).selectExpr(
        "symbol",
        f"2 / (pull + sqrt(pull * pull + {double(4 * shrinkage)})) / deviation AS size",
        f"deviation * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility",
    )
    return raw_weights.select(
        "symbol",
        (col("size") / raw_weights.agg(F.sum("size")).scalar()).alias("weight"),
        "volatility",
    )


def _solve_portfolio_returns(vectors: DataFrame, shrinkage: float) -> np.ndarray:
    """Solve u = Z'x(u) by Newton's method, with one pass over the symbols per iteration.

    The step is halved whenever it fails to reduce the residual norm.
    """

    def compute_residual_and_jacobian(
        estimate: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        def compute_partial_sums(block: np.ndarray) -> np.ndarray:
            linear_coef = (1 - shrinkage) * (block @ estimate)
            sqrt_discriminant = np.sqrt(linear_coef**2 + 4 * shrinkage)
            exposure = 2 / (linear_coef + sqrt_discriminant)
            return np.vstack(
                [
                    exposure @ block,
                    (1 - shrinkage)
                    * (block.T * (exposure / sqrt_discriminant))
                    @ block,
                ]
            ).ravel()

        sums = sum_over_blocks(vectors, "vector", compute_partial_sums).reshape(
            -1, len(estimate)
        )
        return estimate - sums[0], np.eye(len(estimate)) + sums[1:]

    totals = sum_over_blocks(
        vectors, "vector", lambda block: np.append(block.sum(axis=0), len(block))
    )
    if totals is None:
        return np.zeros(1)
    # Start from equal exposures, scaled so that the risk contributions average 1.
    vector_sum, n_symbols = totals[:-1], totals[-1]
    estimate = vector_sum * math.sqrt(
        n_symbols / (shrinkage * n_symbols + (1 - shrinkage) * vector_sum @ vector_sum)
    )
    step = np.zeros_like(estimate)
    best_residual_norm = math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        residual, jacobian = compute_residual_and_jacobian(estimate + step)
        if np.linalg.norm(residual) >= best_residual_norm:
            step /= 2
            continue
        estimate, best_residual_norm = estimate + step, np.linalg.norm(residual)
        step = -np.linalg.solve(jacobian, residual)
        if np.linalg.norm(step) < _NEWTON_TOLERANCE:
            return estimate + step
    raise RuntimeError("the risk-parity weights did not converge")
