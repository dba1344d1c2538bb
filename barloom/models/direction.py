"""Predict whether the next close will be higher, using logistic regression on a symbol's recent bars.

The signal is weak, and all symbols share each day's market move, so a large model would overfit the
noise in a few hundred days. The features are therefore few and bounded, which also makes the model
robust to bad ticks.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from barloom.functions.numbers import clamp, double
from barloom.indicators.formulas import DAILY_FORMULAS
from barloom.models.linear import linear_predictor_sql, build_training_set
from barloom.operators.series import BY_DATE
from barloom.research.returns import filter_priced_bars
from barloom.sources.scratch import staged

MIN_HISTORY_BARS = 20
REGULARIZATION = 0.002
# Divided by the number of examples and added to the penalty, so small samples shrink more toward the base rate.
PRIOR_WEIGHT = 10

FEATURES = (
    "last_move",
    "halted",
    "month_drift",
    "half_year_drift",
    "lifetime_drift",
    "strength",
)


def _drift_sql(window_size: int) -> str:
    """Return SQL for up bars minus down bars as a fraction of the last ``window_size``. Missing history counts as flat."""
    return f"(_net_ups - {BY_DATE.lag('_net_ups', window_size, '0D')}) / {window_size}"


def build_examples(bars: DataFrame) -> DataFrame:
    """Return the features and ``went_up`` label, known on ``outcome_date``, for every bar with enough history."""
    steps = [
        {
            "bar_no": f"row_number() {BY_DATE.ordered}",
            "_move": f"ln(adj_close / {BY_DATE.lag('adj_close')})",
            "went_up": f"{BY_DATE.lead('adj_close')} > adj_close",
            "outcome_date": BY_DATE.lead("date"),
        },
        {
            "_typical_move": f"avg(abs(_move)) {BY_DATE.last(14)}",
            "_net_ups": f"sum(coalesce(signum(_move), 0D)) {BY_DATE.so_far}",
        },
        {
            "last_move": "tanh(coalesce(try_divide(_move, _typical_move), 0D) / 2)",
            "halted": "double(_move = 0 AND volume <=> 0)",
            "month_drift": _drift_sql(20),
            "half_year_drift": _drift_sql(120),
            "lifetime_drift": "_net_ups / (bar_no + 100)",
        },
        {"strength": "rsi_14 / 50 - 1"},
    ]
    features_df = DAILY_FORMULAS.apply(
        filter_priced_bars(bars), steps, DAILY_FORMULAS.rsi(14)
    ).where(f"bar_no > {MIN_HISTORY_BARS}")
    return features_df.selectExpr(
        "symbol", "date", *FEATURES, "went_up", "outcome_date"
    )


def forecast(bars: DataFrame, train_until: date) -> DataFrame:
    """Predict ``prob_up`` for the bars after ``train_until``, alongside the training ``base_rate`` and the label.

    Trains only on examples whose label was known by ``train_until``. Falls back to the base rate only
    when no model can be fitted because the labels or all features are constant.
    """
    examples = staged(build_examples(bars))
    train_df = examples.where(f"outcome_date <= DATE '{train_until}'")
    has_variance_exprs = (
        f"min({name}) < max({name}) AS {name}" for name in (*FEATURES, "went_up")
    )
    train_stats = train_df.selectExpr(
        "count(*) AS n",
        "coalesce(avg(double(went_up)), 0.5D) AS rate",
        *has_variance_exprs,
    ).collect()[0]
    feature_cols = [name for name in FEATURES if train_stats[name]]
    probability_sql = base_rate = double(train_stats.rate)
    if train_stats.went_up and feature_cols:
        # With so few features, Newton's method converges in a few passes over the examples.
        penalty = REGULARIZATION + PRIOR_WEIGHT / train_stats.n
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-3
        )
        model = estimator.fit(build_training_set(train_df, feature_cols, "went_up"))
        probability_sql = (
            f"1 / (1 + exp(-({linear_predictor_sql(model, feature_cols)})))"
        )
    scored = examples.where(f"date > DATE '{train_until}'").selectExpr(
        "*", f"{probability_sql} AS chance"
    )
    return scored.selectExpr(
        "symbol",
        "date",
        f"{clamp('chance', 0.001, 0.999)} AS prob_up",
        "went_up",
        f"{base_rate} AS base_rate",
    )


def compute_log_losses(forecasts: DataFrame) -> DataFrame:
    """Return one row with the labeled example count and the mean log loss of the model and the base-rate baseline."""
    return forecasts.where("went_up IS NOT NULL").selectExpr(
        "count(*) AS n",
        "avg(-ln(if(went_up, prob_up, 1 - prob_up))) AS model",
        "avg(-ln(if(went_up, base_rate, 1 - base_rate))) AS constant",
    )
