"""K-means market segmentation by volatility and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from barloom.functions.numbers import double
from barloom.research.returns import with_returns
from barloom.sources.scratch import checkpoint

MIN_RETURNS = 20
MEASURES = ("volatility", "dollar_volume")


def build_risk_profiles(bars: DataFrame) -> DataFrame:
    """Compute daily volatility and mean dollar volume for symbols with enough returns and nonzero variance."""
    return (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            expr("stddev_samp(ret) AS volatility"),
            expr(
                "avg(close * volume) FILTER (WHERE close > 0 AND volume > 0) AS dollar_volume"
            ),
            expr(f"count(ret) >= {MIN_RETURNS} AS seasoned"),
        )
        .where("seasoned AND volatility > 0 AND dollar_volume > 0")
        .drop("seasoned")
    )


def segment(bars: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Assign each risk profile a ``segment``, numbered in ascending order of volatility.

    Both measures span orders of magnitude, so they are log-transformed and standardized before clustering.
    """
    profiles = checkpoint(
        build_risk_profiles(bars)
        .hint("rebalance", "symbol")
        .sortWithinPartitions("symbol")
    )
    count, *log_stats = profiles.selectExpr(
        "count(*)",
        *(f"array(avg(ln({name})), stddev_pop(ln({name})))" for name in MEASURES),
    ).collect()[0]
    if count < 2:
        return profiles.withColumn("segment", lit(0))
    z_scores = (
        f"(ln({name}) - {double(mean)}) / {double(stddev or 1)}"
        for name, (mean, stddev) in zip(MEASURES, log_stats)
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(z_scores)})"))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=5e-3).fit(features_df)
    volatilities = [center[0] for center in model.clusterCenters()]
    clusters_by_volatility = sorted(
        range(len(volatilities)), key=volatilities.__getitem__
    )
    segment_id = array_position(lit(clusters_by_volatility), col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment_id.cast("int").alias("segment")
    )
