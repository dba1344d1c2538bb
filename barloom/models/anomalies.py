"""Detect anomalous bars by their distance from a fitted distribution.

Fixed rules miss a tick that is wrong by 30%, or a split that was never adjusted. Here a bar's log
returns are scaled by its symbol's typical return, so that low- and high-volatility securities
share one model: a multivariate Student t distribution. The fit downweights outliers, so data
errors do not distort the baseline. The anomaly score is the Mahalanobis distance.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import double
from barloom.operators.joins import lookup_join
from barloom.operators.series import Series, Steps
from barloom.operators.slicing import calculate_sliced
from barloom.settings import Interval
from barloom.sources.scratch import staged

FEATURES = ("jump", "reversal", "gap", "span", "volume_shift")

# Bars beyond this distance are anomalies. The model expects fewer than 1 in 2,000 normal bars to exceed it.
ANOMALY_THRESHOLD = 20
DEGREES_OF_FREEDOM = 4
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 8, 10, 20)

_FITTING_PASSES = 3
# A symbol's typical return is the geometric mean of its absolute log returns, excluding those below the floor
# as unchanged prices. A prior of a few typical-sized pseudo-observations stabilizes it for short series.
_MOVE_FLOOR = 1e-5
_PRIOR_MOVE = 0.01
_PRIOR_WEIGHT = 3


def _moves(series: Series) -> Steps:
    level_lag_1 = series.lag("level")
    level_lag_2 = series.lag("level", 2)
    return [
        {
            "previous_move": f"{level_lag_1} - {level_lag_2}",
            "move": f"level - {level_lag_1}",
            "next_move": f"{series.lead('level')} - level",
        }
    ]


def extract_features(bars: DataFrame, interval: Interval) -> DataFrame:
    """Compute the features of every bar, filling missing features with the neutral value 0.

    Returns are computed between priced bars, so the lookback is two rows regardless of gaps. Each symbol's
    baseline is aggregated over all its bars. Neither depends on how a long series is sliced.
    """
    log_bars = bars.selectExpr(
        *interval.key,
        f"ln({'close' if interval.intraday else 'adj_close'}) AS level",
        "ln(volume) AS log_volume",
        "ln(close) - ln(open) AS body",
        "ln(high) - ln(low) AS extent",
    )
    with_returns = calculate_sliced(
        log_bars.where("level IS NOT NULL"),
        Series(interval.time),
        _moves,
        before=2,
        after=1,
    )
    all_bars = staged(
        with_returns.unionByName(
            log_bars.where("level IS NULL"), allowMissingColumns=True
        )
    )

    log_magnitude = f"if(abs(move) > {double(_MOVE_FLOOR)}, ln(abs(move)), NULL)"
    prior = double(_PRIOR_WEIGHT * math.log(_PRIOR_MOVE))
    baselines = all_bars.groupBy("symbol").agg(
        F.expr(
            f"exp((coalesce(sum({log_magnitude}), 0D) + {prior}) / (count({log_magnitude}) + {_PRIOR_WEIGHT})) AS usual"
        ),
        F.expr("avg(log_volume) AS usual_volume"),
    )
    # Count only the part of the next return that reverses this one, or the bar before a bad tick would be flagged too.
    reversal_sql = "if(move * next_move < 0, signum(next_move) * least(abs(next_move), abs(move)), 0D)"
    features_df = lookup_join(
        all_bars, staged(baselines), ["symbol"], salt_by=interval.time
    ).selectExpr(
        "symbol",
        f"CAST({interval.time} AS TIMESTAMP_NTZ) AS bar_time",
        "level IS NOT NULL AS is_priced",
        *("previous_move", "move", "next_move"),
        "move / usual AS jump",
        f"{reversal_sql} / usual AS reversal",
        "(move - body) / usual AS gap",
        "extent / usual AS span",
        "log_volume - usual_volume AS volume_shift",
    )
    return features_df.fillna(0.0, FEATURES)


def _squared_mahalanobis_sql(center: np.ndarray, scatter: np.ndarray) -> str:
    """Return SQL for the squared Mahalanobis distance, as a sum of squares of whitened features."""
    whitening = np.linalg.inv(np.linalg.cholesky(scatter + 1e-3 * np.eye(len(center))))
    whitened_exprs = (
        " + ".join(
            [
                double(-row @ center),
                *(f"{double(w)} * {name}" for w, name in zip(row, FEATURES) if w),
            ]
        )
        for row in np.tril(whitening)
    )
    return " + ".join(f"({expr}) * ({expr})" for expr in whitened_exprs)


def fit(features_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the t distribution's center and scatter by iteratively reweighted moments, one aggregation per pass."""
    n_features = len(FEATURES)
    center = np.zeros(n_features)
    scatter = 4 * np.eye(n_features)
    pairs = list(combinations_with_replacement((*FEATURES, "1"), 2))
    for _ in range(_FITTING_PASSES):
        weight_sql = f"1 / ({DEGREES_OF_FREEDOM} + {_squared_mahalanobis_sql(center, scatter)}) AS weight"
        weighted = features_df.where("move <> 0").selectExpr(*FEATURES, weight_sql)
        sums = weighted.selectExpr(
            *(f"sum(weight * {a} * {b})" for a, b in pairs)
        ).collect()[0]
        if sums[-1] is None:
            break
        moments = np.zeros((n_features + 1, n_features + 1))
        moments[np.triu_indices(n_features + 1)] = np.array(sums) / sums[-1]
        moments += np.triu(moments, 1).T
        center = moments[-1, :-1]
        scatter = moments[:-1, :-1] - np.outer(center, center)
    return center, scatter


def score(
    bars: DataFrame, interval: Interval, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return every bar with its anomaly ``score`` and a ``finding``.

    The finding is ``normal`` up to the threshold. Above it, the finding is ``bad_tick`` if the next bar
    reverses the move, ``rebound`` for that next bar, ``missed_split`` if the move persists and matches a
    common split ratio, and ``unusual`` otherwise. A bar without a positive close is ``unpriced``.
    """
    features_df = extract_features(bars, interval)
    split_distances_sql = ", ".join(
        f"abs(abs(move) - ln({ratio}))" for ratio in SPLIT_RATIOS
    )
    finding_sql = f"""CASE WHEN NOT is_priced THEN 'unpriced'
                       WHEN score <= {double(threshold)} THEN 'normal'
                       WHEN abs(jump) <= {double(threshold / 2)} THEN 'unusual'
                       WHEN abs(move + previous_move) < abs(move) / 3 THEN 'rebound'
                       WHEN abs(move + next_move) < abs(move) / 3 THEN 'bad_tick'
                       WHEN least({split_distances_sql}) < 0.08D THEN 'missed_split'
                       ELSE 'unusual' END"""
    scored = features_df.selectExpr(
        "*",
        f"if(is_priced, sqrt({_squared_mahalanobis_sql(*fit(features_df))}), NULL) AS score",
    )
    return scored.selectExpr(
        "symbol", "bar_time", "expm1(move) AS ret", "score", f"{finding_sql} AS finding"
    )
