"""Helpers for Spark ML linear models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.functions.numbers import double


def build_training_set(
    examples: DataFrame, features: Iterable[str], label: str
) -> DataFrame:
    """Build an estimator's ``features`` vector and numeric ``label`` columns from SQL expressions."""
    feature_vector = array_to_vector(expr(f"array({', '.join(features)})"))
    return examples.select(
        feature_vector.alias("features"), expr(f"double({label}) AS label")
    )


def linear_predictor_sql(model, features: Iterable[str]) -> str:
    """Return a fitted model's linear predictor as a SQL expression, so scoring uses Spark code generation."""
    terms = (
        f"{double(weight)} * ({feature})"
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return " + ".join([double(model.intercept), *terms])
