"""Forecast volatility over the next 20 bars from trailing weekly, monthly, quarterly and all-time volatility.

This is the heterogeneous autoregressive (HAR) model of Corsi (2009) in log space, pooled over all symbols
and fitted in one pass. Absolute returns and targets are capped for training, so that a 100x bad tick is
not mistaken for a month of high volatility.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from barloom.functions.numbers import clamp, double
from barloom.models.linear import linear_predictor_sql, build_training_set
from barloom.operators.series import BY_DATE, apply_calculations
from barloom.research.returns import compute_daily_returns
from barloom.sources.scratch import staged

HORIZON = 20

# Lower and upper bounds on daily return magnitudes, applied before the log transform.
CALMEST, WILDEST = 1e-4, 0.2

_LOOKBACKS = {"week": 5, "month": 20, "quarter": 60}
FEATURES = (*_LOOKBACKS, "ever")


def build_examples(bars: DataFrame) -> DataFrame:
    """Build per-bar examples with ``trailing_vol``, the features, and ``realized_vol`` as of ``outcome_date``."""

    def log_mean_sql(total: str, count: str) -> str:
        return f"ln(greatest(({total}) / {count}, {double(CALMEST)}))"

    # Absolute returns are capped, so differencing their cumulative sum is precise enough here.
    lookback_features = {
        name: log_mean_sql(
            f"_moved - {BY_DATE.lag('_moved', length, '0D')}",
            f"least(return_no, {length})",
        )
        for name, length in _LOOKBACKS.items()
    }
    steps = [
        {
            "return_no": f"row_number() {BY_DATE.ordered}",
            "trailing_vol": f"stddev_samp(ret) {BY_DATE.last(HORIZON)}",
            "_moved": f"sum(least(abs(ret), {double(WILDEST)})) {BY_DATE.so_far}",
        },
        {
            **lookback_features,
            "ever": log_mean_sql("_moved", "return_no"),
            "realized_vol": BY_DATE.lead("trailing_vol", HORIZON),
            "outcome_date": BY_DATE.lead("date", HORIZON),
        },
    ]
    features_df = apply_calculations(compute_daily_returns(bars), steps).where(
        f"return_no >= {HORIZON}"
    )
    return features_df.selectExpr(
        "symbol", "date", "trailing_vol", *FEATURES, "realized_vol", "outcome_date"
    )


def forecast(bars: DataFrame, train_until: date) -> DataFrame:
    """Return ``predicted_vol`` for bars after ``train_until``, training on the outcomes known by that date.

    Smaller training sets get stronger regularization. With fewer than two distinct labels the fit is
    undefined, and the forecast falls back to the capped trailing volatility.
    """
    examples = staged(build_examples(bars))
    target = f"ln({clamp('realized_vol', CALMEST, WILDEST)})"
    training_df = build_training_set(
        examples.where(f"outcome_date <= DATE '{train_until}'"), FEATURES, target
    )
    count, has_distinct_labels = training_df.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).collect()[0]
    prediction_sql = clamp("trailing_vol", 0, WILDEST)
    if has_distinct_labels:
        model = LinearRegression(regParam=1e-4 + 1 / count, solver="normal").fit(
            training_df
        )
        prediction_sql = f"exp({linear_predictor_sql(model, FEATURES)})"
    return examples.where(f"date > DATE '{train_until}'").selectExpr(
        "symbol",
        "date",
        "trailing_vol",
        f"{prediction_sql} AS predicted_vol",
        "realized_vol",
    )


def compute_median_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the outcome count and the median absolute errors of the model and ``trailing_vol``."""
    return forecasts.selectExpr(
        "count(realized_vol) AS n",
        "percentile_approx(abs(predicted_vol - realized_vol), 0.5) AS model",
        "percentile_approx(abs(trailing_vol - realized_vol), 0.5) AS trailing_vol",
    )
