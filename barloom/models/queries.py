"""Entry points that run the models on a data directory. Holdout metrics are logged against a naive baseline."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.models import (
    anomalies,
    direction,
    garch,
    regimes,
    security_types,
    segments,
    volatility,
)
from barloom.operators.stacking import union_intervals
from barloom.settings import TRAIN_UNTIL
from barloom.sources.dataset import daily_bars, read_table, securities
from barloom.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def direction_model(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability that the next close is higher, for every bar after the training period."""
    forecasts = direction.forecast(daily_bars(spark, data_dir), train_until)
    log.info(
        "out-of-sample log loss: %s",
        direction.compute_log_losses(forecasts).collect()[0].asDict(),
    )
    return forecasts.drop("base_rate")


def volatility_model(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Forecast volatility over the next 20 bars, for every bar after the training period."""
    forecasts = volatility.forecast(daily_bars(spark, data_dir), train_until)
    log.info(
        "out-of-sample median absolute error: %s",
        volatility.compute_median_errors(forecasts).collect()[0].asDict(),
    )
    return forecasts


def security_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog entry's type out of fold, to impute missing labels and detect likely mislabels."""
    predictions = checkpoint(security_types.predict(securities(spark, data_dir)))
    for security_type, count, accuracy in sorted(
        security_types.accuracy_by_type(predictions).collect()
    ):
        log.info("held-out accuracy for %s: %.3f of %d", security_type, accuracy, count)
    return predictions


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by volatility and liquidity."""
    return segments.segment(daily_bars(spark, data_dir))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each symbol's daily returns and forecast next-day volatility and value at risk."""
    return garch.fit(daily_bars(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day as bear, sideways or bull using a market-wide hidden Markov model."""
    return regimes.label_regimes(daily_bars(spark, data_dir))


def bar_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily and hourly bars against a learned baseline and flag suspected bad ticks and missed splits."""
    return union_intervals(
        lambda interval: anomalies.score(
            read_table(spark, data_dir, interval.table), interval
        )
    )
