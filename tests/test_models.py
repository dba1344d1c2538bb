"""Tests for models: holdout accuracy on synthetic data with known ground truth, look-ahead bias and edge cases."""

import os
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from barloom.models import (
    anomalies,
    direction,
    garch,
    queries,
    regimes,
    security_types,
    volatility,
)
from barloom.research.check_sql import PRICED_BARS
from barloom.settings import DAILY, TRAIN_UNTIL
from barloom.sources.dataset import daily_bars
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    daily_series,
    random_walk,
    security,
    table,
    weekdays,
)

SCORED_BARS = f"""
SELECT symbol, date, lead(ret) OVER w > 0 AS went_up, stddev_samp(ret) OVER (w ROWS 19 PRECEDING) AS trailing_vol,
       if(count(*) OVER ahead = 20, stddev_samp(ret) OVER ahead, NULL) AS realized_vol
FROM ({PRICED_BARS})
WINDOW w AS (PARTITION BY symbol ORDER BY date), ahead AS (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
QUALIFY bar_no > 20 AND date > '{TRAIN_UNTIL}'
"""


def market(spark, log_returns: np.ndarray):
    """Build synthetic daily bars, with one symbol per row of ``log_returns``."""
    series = (
        daily_series(f"S{n:02}", 500 * np.exp(row.cumsum()))
        for n, row in enumerate(log_returns)
    )
    return table(spark, DAILY.table, [bar for bars in series for bar in bars])


def test_direction_model_scores_every_holdout_bar(spark, data_dir):
    result = queries.direction_model(spark, data_dir)
    assert_matches_sql(
        result.drop("prob_up"),
        data_dir,
        f"SELECT symbol, date, went_up FROM ({SCORED_BARS})",
    )
    assert result.where("(prob_up > 0 AND prob_up < 1) IS NOT TRUE").isEmpty()


def test_direction_model_beats_base_rate_on_largest_dataset(spark):
    bars = daily_bars(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    losses = direction.compute_log_losses(direction.forecast(bars, TRAIN_UNTIL)).first()
    assert losses.n > 20_000
    assert losses.model < losses.constant - 0.01


def test_direction_model_learns_mean_reversion_without_lookahead_bias(spark):
    shocks = np.random.default_rng(0).normal(0, 0.01, (20, 301))
    bars = market(spark, shocks[:, 1:] - 0.5 * shocks[:, :-1])
    forecasts = direction.forecast(bars, TRAIN_UNTIL)
    losses = direction.compute_log_losses(forecasts).first()
    assert losses.model < losses.constant - 0.02

    date_filter = col("date") <= date(2024, 11, 5)
    subset_forecasts = direction.forecast(bars.where(date_filter), TRAIN_UNTIL)
    assert_same_rows(
        subset_forecasts.drop("went_up").toArrow(),
        forecasts.where(date_filter).drop("went_up").toArrow(),
    )


def test_volatility_model_scores_every_holdout_bar(spark, data_dir):
    result = queries.volatility_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_vol"),
        data_dir,
        f"SELECT * EXCLUDE (went_up) FROM ({SCORED_BARS})",
    )
    assert result.where("(predicted_vol BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    labelled = result.where("realized_vol IS NOT NULL").toPandas()
    if len(labelled) >= 1000:
        actual = labelled["realized_vol"]
        assert (labelled["predicted_vol"] - actual).abs().median() < 0.8 * (
            actual.median() - actual
        ).abs().median()


def test_volatility_forecast_beats_trailing_volatility_baseline(spark):
    returns = (
        np.random.default_rng(1).normal(size=(30, 300))
        * np.geomspace(0.005, 0.05, 30)[:, None]
    )
    errors = volatility.compute_median_errors(
        volatility.forecast(market(spark, returns), TRAIN_UNTIL)
    ).first()
    assert errors.model < 0.9 * errors.trailing_vol


def test_direction_and_volatility_models_fit_on_fifty_samples(spark):
    bars = market(spark, np.random.default_rng(6).normal(0, 0.01, (1, 150)))
    days = weekdays(150)
    probabilities = direction.forecast(bars, days[70]).toPandas()
    assert (
        probabilities["prob_up"].nunique() > 50
        and probabilities["prob_up"].between(0.1, 0.9).all()
    )
    vols = volatility.forecast(bars, days[89]).toPandas()
    assert (vols["predicted_vol"] != vols["trailing_vol"]).all() and vols[
        "predicted_vol"
    ].between(0.004, 0.025).all()


def test_security_type_model_uses_rare_tokens_in_large_vocabulary(spark):
    filler = [
        " ".join("".join(word) for word in product("abcdefghijkl", repeat=4))
    ] * 12
    rows = [
        security(f"F{n}", name=name, security_type="other")
        for n, name in enumerate(filler)
    ]
    rows += [security(f"S{n}", name="Plain") for n in range(10)]
    rows += [security(f"R{n}", name="Seldom", security_type="right") for n in range(10)]
    predicted = dict(
        security_types.predict(table(spark, "securities", rows))[
            "symbol", "predicted_type"
        ].collect()
    )
    assert (predicted["R0"], predicted["S0"]) == ("right", "stock")


def test_security_type_model_predicts_known_type_for_every_security(spark, data_dir):
    result = queries.security_type_model(spark, data_dir)
    expected_sql = "SELECT symbol, security_type AS stored_type FROM securities"
    assert_matches_sql(result.select("symbol", "stored_type"), data_dir, expected_sql)
    rows = result.toPandas()
    labelled = rows.dropna(subset="stored_type")
    assert rows["predicted_type"].isin(labelled["stored_type"]).all()
    assert rows["confidence"].between(0, 1).all()
    assert (
        len(labelled) < 100
        or (labelled["predicted_type"] == labelled["stored_type"]).mean() >= 0.85
    )


def test_security_type_model_has_no_label_leakage(spark):
    rows = [security(f"S{n}", name=f"Firm {n} Common Stock") for n in range(30)]
    rows += [
        security(f"W{n}", name=f"Firm {n} Warrant", security_type="warrant")
        for n in range(30)
    ]
    rows += [
        security("ODD", name="Unheard Of WARRANT", security_type="unique"),
        security("BLANK", name=None),
    ]
    predicted = dict(
        security_types.predict(table(spark, "securities", rows))[
            "symbol", "predicted_type"
        ].collect()
    )
    assert (predicted["ODD"], predicted["S1"], predicted["W1"]) == (
        "warrant",
        "stock",
        "warrant",
    )
    assert tuple(
        security_types.predict(table(spark, "securities", rows[:1])).first()
    ) == ("S0", "stock", None, None)


def test_risk_segment_clustering_converges(spark, data_dir):
    expected_sql = f"""
        SELECT symbol, stddev_samp(ret) AS volatility,
               avg(close * volume) FILTER (close > 0 AND volume > 0) AS dollar_volume
        FROM ({PRICED_BARS}) GROUP BY symbol HAVING count(ret) >= 20 AND min(ret) < max(ret) AND dollar_volume > 0"""
    result = queries.risk_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), data_dir, expected_sql)
    rows = result.toPandas()
    if len(rows) >= 50:
        points = np.log(rows[["volatility", "dollar_volume"]]).pipe(
            lambda logs: (logs - logs.mean()) / logs.std()
        )
        centroids = points.groupby(rows["segment"]).mean()
        squared_distances = (
            (points.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == list(range(5))
        assert (squared_distances.argmin(axis=1) == rows["segment"]).mean() >= 0.98
        assert squared_distances.min(axis=1).sum() < (points.to_numpy() ** 2).sum() / 2


def test_garch_recovers_true_parameters_from_simulated_returns(spark):
    rng = np.random.default_rng(2)
    returns = np.empty((8, 2500))
    variance = np.full(8, 1e-4)
    for day in range(returns.shape[1]):
        returns[:, day] = np.sqrt(variance) * rng.normal(size=8)
        variance = 5e-6 + 0.1 * returns[:, day] ** 2 + 0.85 * variance
    edge_cases = table(
        spark,
        DAILY.table,
        daily_series("FLAT", [3] * 200) + daily_series("SHORT", random_walk(9, seed=3)),
    )
    fits = (
        garch.fit(market(spark, returns).unionByName(edge_cases))
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )

    assert list(fits["status"]) == ["flat", *["fitted"] * 9]
    assert (fits["alpha"]["SHORT"], fits["beta"]["SHORT"]) == pytest.approx(
        (0.1, 0.85), abs=0.06
    )
    assert fits["alpha"][1:-1].mean() == pytest.approx(0.1, abs=0.015)
    assert fits["beta"][1:-1].mean() == pytest.approx(0.85, abs=0.025)
    np.testing.assert_allclose(fits["next_day_vol"][1:-1], np.sqrt(variance), rtol=0.1)


def test_garch_fit_is_stationary_for_every_symbol(spark, data_dir):
    is_valid_fit = (
        "alpha > 0 AND beta > 0 AND alpha + beta < 1 AND next_day_vol BETWEEN 0 AND 1"
    )
    fits = queries.garch_fit(spark, data_dir).where(is_valid_fit)
    assert_matches_sql(
        fits.select("symbol"), data_dir, "SELECT DISTINCT symbol FROM ohlcv_daily"
    )
    assert fits.selectExpr("coalesce(sum(likelihood_gain), 0)").first()[0] >= 0


def test_label_regimes_recovers_simulated_regimes(spark):
    regime_params = {
        "bear": (-0.008, 0.012),
        "sideways": (0, 0.002),
        "bull": (0.006, 0.004),
    }
    true_regimes = np.repeat(
        ["bull", "bear", "sideways", "bull", "sideways", "bear"], 100
    )
    rng = np.random.default_rng(4)
    market_returns = rng.normal(
        *np.transpose([regime_params[regime] for regime in true_regimes])
    )
    labels = regimes.label_regimes(
        market(spark, market_returns + rng.normal(0, 0.005, (10, len(true_regimes))))
    )
    assert (
        labels.toPandas().sort_values("date")["regime"] == true_regimes
    ).mean() > 0.9


def test_market_regimes_labels_every_trading_day(spark, data_dir):
    labelled = queries.market_regimes(spark, data_dir).where(
        "regime IS NOT NULL AND probability BETWEEN 0.33 AND 1"
    )
    assert_matches_sql(
        labelled.select("date"), data_dir, "SELECT DISTINCT date FROM ohlcv_daily"
    )


@pytest.mark.parametrize("days", [0, 1, 2, 30])
def test_fit_hmm_handles_short_history_with_nan_or_constant_features(days):
    for value in (np.nan, 0.0):
        np.testing.assert_allclose(
            regimes.fit_hmm(np.full((days, 3), value), 3).sum(axis=1), np.ones(days)
        )


def test_detects_and_classifies_injected_anomalies(spark):
    # Inject two anomalies: a tick that is off by 30% and an unadjusted two-for-one split.
    returns = (
        np.random.default_rng(5).normal(size=(12, 300))
        * np.geomspace(0.002, 0.02, 12)[:, None]
    )
    returns[3, 100:102] += np.log(1.3) * np.array([1, -1])
    returns[9, 200] -= np.log(2)
    scored = (
        anomalies.score(market(spark, returns), DAILY)
        .where("finding <> 'normal'")
        .toPandas()
    )
    days = pd.to_datetime(weekdays(300))
    assert set(zip(scored["symbol"], scored["bar_time"], scored["finding"])) == {
        ("S03", days[100], "bad_tick"),
        ("S03", days[101], "rebound"),
        ("S09", days[200], "missed_split"),
    }


def test_anomaly_model_scores_every_stored_bar(spark, data_dir):
    scored = queries.bar_anomaly_model(spark, data_dir).where(
        "finding = 'unpriced' OR score BETWEEN 0 AND 1e9"
    )
    expected_sql = """
        SELECT 'daily' AS bar_interval, symbol, date::TIMESTAMP AS bar_time FROM ohlcv_daily
        UNION ALL SELECT 'hourly', symbol, ts FROM ohlcv_hourly"""
    assert_matches_sql(
        scored.select("bar_interval", "symbol", "bar_time"), data_dir, expected_sql
    )
