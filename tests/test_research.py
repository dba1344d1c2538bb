"""Tests for the numerical and approximate queries against brute-force NumPy results."""

import numpy as np
import pandas as pd
import pytest

from barloom.quality.audits import summarize_downloads
from barloom.quality.queries import feed_distinct_approx
from barloom.research import factors, queries, similarity
from barloom.research.check_sql import PRICED_BARS, RECENT_RETURNS
from barloom.screens.check_sql import TREND_MATCHES
from tests.support import run_sql, collect_sorted_tuples, weekdays


def recent_returns(data_dir: str, condition: str = "true") -> pd.DataFrame:
    returns = run_sql(
        data_dir, f"FROM ({RECENT_RETURNS}) WHERE {condition}"
    ).to_pandas()
    return returns.pivot(index="date", columns="symbol", values="ret")


def risk_contributions(returns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    covariance = np.atleast_2d(np.cov(returns))
    return weights * ((0.9 * covariance + 0.1 * np.diag(np.diag(covariance))) @ weights)


def test_market_factor_matches_leading_eigenvector(spark, data_dir):
    returns = recent_returns(data_dir)
    result = queries.market_factor(spark, data_dir).toPandas().sort_values("symbol")
    assert list(result["symbol"]) == list(returns.columns)
    if len(result):
        eigvals, eigvecs = np.linalg.eigh(returns.corr())
        np.testing.assert_allclose(
            result["loading"], eigvecs[:, -1] * np.sign(eigvecs[:, -1].sum()), atol=1e-9
        )
        np.testing.assert_allclose(
            result["explained_share"], eigvals[-1] / len(eigvals)
        )


def test_risk_parity_equalizes_risk_contributions_of_trend_matches(spark, data_dir):
    returns = recent_returns(
        data_dir, f"symbol IN (SELECT symbol FROM ({TREND_MATCHES}))"
    )
    result = (
        queries.risk_parity_weights(spark, data_dir).toPandas().sort_values("symbol")
    )
    assert list(result["symbol"]) == list(returns.columns)
    if len(result):
        contributions = risk_contributions(
            returns.to_numpy().T, result["weight"].to_numpy()
        )
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-9)
        np.testing.assert_allclose(result["volatility"], returns.std() * np.sqrt(252))
        assert result["weight"].min() > 0
        assert result["weight"].sum() == pytest.approx(1)


@pytest.mark.parametrize("count", [1, 1500])
def test_risk_parity_handles_single_symbol_and_more_symbols_than_days(spark, count):
    rng = np.random.default_rng(0)
    returns = rng.normal(1, 1, (count, 3)) @ rng.normal(size=(3, 120)) + rng.normal(
        size=(count, 120)
    )
    centred = returns - returns.mean(axis=1, keepdims=True)
    rows = [
        (n, float(row.std(ddof=1)), (row / np.linalg.norm(row)).tolist())
        for n, row in enumerate(centred)
    ]
    weights = factors.compute_risk_parity_weights(
        spark.createDataFrame(rows, ["symbol", "deviation", "vector"])
    )
    contributions = risk_contributions(
        returns, weights.toPandas().sort_values("symbol")["weight"].to_numpy()
    )
    np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-8)


def test_return_quantile_rank_error_is_within_half_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT date, list(ret ORDER BY ret) FROM ({PRICED_BARS}) WHERE bar_no > 1 GROUP BY 1",
    )
    returns = dict(zip(*exact.to_pydict().values()))
    result = queries.return_quantiles_approx(spark, data_dir).collect()
    assert {row.date: row.n for row in result} == {
        day: len(values) for day, values in returns.items()
    }
    for day, n, *estimates in result:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            low, high = np.clip(
                [np.floor((q - 0.005) * n), np.ceil((q + 0.005) * n + 1)], 1, n
            ).astype(int)
            assert returns[day][low - 1] <= estimate <= returns[day][high - 1]


def test_approximate_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    expected_sql = """
        SELECT coalesce(day, 'all'), count(*), count(DISTINCT symbol), count(DISTINCT (symbol, date))
        FROM (SELECT *, fetched_at::DATE::VARCHAR AS day FROM daily_feed WHERE symbol IS NOT NULL AND date IS NOT NULL)
        GROUP BY ROLLUP (day) ORDER BY 1"""
    expected = list(zip(*run_sql(data_dir, expected_sql).to_pydict().values()))
    for row, expected_row in zip(
        collect_sorted_tuples(feed_distinct_approx(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert row[:2] == expected_row[:2]
        assert row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_approximate_distinct_counts_ignore_duplicates_and_row_order(spark):
    feed = spark.range(0, 200_000, 1, 1).selectExpr(
        "string(id DIV 4) AS symbol",
        "date_from_unix_date(int(id % 4)) AS date",
        "timestamp_seconds(id % 2 * 86400) AS fetched_at",
    )
    columns = ("fetch_day", "n_symbols", "n_bars")
    estimates = collect_sorted_tuples(summarize_downloads(feed), *columns)
    assert estimates[-1][1:] == pytest.approx((50_000, 200_000), rel=0.05)
    assert (
        collect_sorted_tuples(
            summarize_downloads(feed.union(feed).repartition(7)), *columns
        )
        == estimates
    )


def assert_approximate_neighbors(result: pd.DataFrame, prices: pd.DataFrame) -> None:
    """Assert that the neighbors have correct ranks and distances, and at least 90% recall.

    ``prices`` must have one row of 60 prices per symbol, sorted by symbol.
    """
    z_scores = (
        prices.sub(prices.mean(axis=1), axis=0)
        .div(prices.std(axis=1, ddof=0), axis=0)
        .to_numpy()
    )
    distances = np.sqrt(np.maximum(120 - 2 * z_scores @ z_scores.T, 0))
    np.fill_diagonal(distances, np.inf)
    k = min(5, len(prices) - 1)
    result = result.sort_values(["symbol", "distance", "neighbor"])
    symbol_idx = prices.index.get_indexer(result["symbol"])
    neighbor_idx = prices.index.get_indexer(result["neighbor"])
    assert list(result["position"]) == list(range(1, k + 1)) * len(prices)
    np.testing.assert_allclose(
        result["distance"], distances[symbol_idx, neighbor_idx], atol=1e-6
    )
    assert (
        result["distance"] <= np.sort(distances)[symbol_idx, k - 1] + 1e-6
    ).mean() >= 0.9


def test_similar_charts_meet_recall_threshold(spark, data_dir):
    latest_prices_sql = """
        SELECT symbol, list(adj_close ORDER BY date)[-60:] AS prices FROM ohlcv_daily WHERE adj_close > 0
        GROUP BY symbol HAVING count(*) >= 60 AND list_min(prices) < list_max(prices) ORDER BY symbol"""
    latest_prices = run_sql(data_dir, latest_prices_sql).to_pydict()
    result = queries.similar_charts_approx(spark, data_dir).toPandas()
    if len(latest_prices["symbol"]) > 1:
        assert_approximate_neighbors(
            result, pd.DataFrame(latest_prices["prices"], latest_prices["symbol"])
        )
    else:
        assert result.empty


def test_similar_charts_meet_recall_threshold_when_most_cells_are_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "SHAPES_PER_CELL", 30)
    walks = 100 + np.random.default_rng(1).normal(size=(3000, 60)).cumsum(axis=1)
    prices = pd.DataFrame(walks, [f"S{n:04}" for n in range(len(walks))], weekdays(60))
    bars = (
        prices.stack().rename_axis(["symbol", "date"]).rename("adj_close").reset_index()
    )
    assert_approximate_neighbors(
        similarity.find_similar_charts(spark.createDataFrame(bars)).toPandas(), prices
    )
