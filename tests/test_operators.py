"""Tests for the generic operators against brute-force results, using skewed inputs spread across many partitions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from barloom.operators import graph, joins, ranking, trailing
from barloom.operators.batches import map_series
from barloom.operators.calendar import subtract_months
from barloom.operators.joins import as_of_join, broadcast_if_small, salted_lookup_join
from barloom.operators.moments import trailing_moments
from barloom.operators.neighbors import VectorBlocks
from barloom.operators.series import Series, apply_calculations
from tests.support import daily_series, get_executed_plan, table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(0, 600))
def test_subtract_months_matches_pandas(day, months):
    assert (
        subtract_months(day, months)
        == (pd.Timestamp(day) - pd.DateOffset(months=months)).date()
    )


def test_trailing_sum_and_max_match_reference_across_window_lengths(spark):
    values = np.random.default_rng(0).normal(size=700)
    values[[0, 3, 50, 51, 699]] = np.nan
    df = spark.createDataFrame(
        [("A", t, None if np.isnan(v) else float(v)) for t, v in enumerate(values)]
    )
    series = Series("t")
    lengths = (1, 2, 7, 8, 53, 252, 601, 2000)
    windows = {}
    for n in lengths:
        windows[f"sum_{n}"] = trailing.trailing_sum(series, "v", n, "sum", decay=0.99)
        windows[f"max_{n}"] = trailing.trailing_max(series, "v", n, "max")
    steps = [[*window.blocks, {name: window.value}] for name, window in windows.items()]
    result = (
        apply_calculations(df.toDF("symbol", "t", "v"), *steps)
        .toPandas()
        .sort_values("t")
    )

    for n in lengths:
        weighted_sums = np.convolve(np.nan_to_num(values), 0.99 ** np.arange(n))[
            : len(values)
        ]
        np.testing.assert_allclose(result[f"sum_{n}"], weighted_sums, atol=1e-11)
        np.testing.assert_array_equal(
            result[f"max_{n}"], pd.Series(values).rolling(n, min_periods=1).max()
        )


@pytest.mark.parametrize("length", [7, 60])
def test_trailing_covariance_is_numerically_stable_with_large_mean(spark, length):
    x, y = 1e6 + np.random.default_rng(1).normal(size=(2, 90))
    df = spark.createDataFrame(
        pd.DataFrame({"symbol": "A", "t": range(90), "x": x, "y": y})
    )
    window = trailing_moments(Series("t"), ["x", "y"], length)
    steps = [
        *window.blocks,
        {
            "cov": f"{window.products['x', 'y']} / {window.count}",
            "mean": window.mean["y"],
        },
    ]
    last_row = apply_calculations(df, steps).where("t = 89").first()
    assert last_row["cov"] == pytest.approx(
        np.cov(x[-length:], y[-length:], bias=True)[0, 1], abs=1e-9
    )
    assert last_row["mean"] == pytest.approx(y[-length:].mean(), rel=1e-14)


def test_trailing_variance_ignores_nulls_and_is_zero_for_constant_values(spark):
    values = [
        None,
        *np.random.default_rng(5).normal(size=60).tolist(),
        *[None] * 25,
        7.5,
        *[0.1, None, 0.1] * 20,
    ]
    df = spark.createDataFrame(
        [("A", t, v) for t, v in enumerate(values)], "symbol string, t int, v double"
    )
    series, steps = Series("t"), {}
    for n in (1, 2, 11, 20, 44):
        window = trailing_moments(series, ["v"], n)
        pooled_variance = f"try_divide({window.products['v', 'v']}, {window.count})"
        steps[n] = [
            *window.blocks,
            {
                f"pooled_{n}": pooled_variance,
                f"plain_{n}": f"var_pop(v) {series.last(n)}",
            },
        ]
    result = apply_calculations(df, *steps.values()).toPandas()
    for n in steps:
        np.testing.assert_allclose(
            result[f"pooled_{n}"], result[f"plain_{n}"], rtol=1e-12, atol=0
        )


def test_with_position_matches_row_number_when_group_spans_partitions(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 0) AS grp", "hash(id) % 10 AS score"
    )
    ranked = ranking.with_position(df, [desc("score"), "id"], ["grp"], size="size")
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY grp ORDER BY score DESC, id)",
        "count(*) OVER (PARTITION BY grp)",
    )
    assert collect_sorted_tuples(ranked) == collect_sorted_tuples(expected)
    assert (
        ranked.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_exact_median_handles_ties_even_counts_and_wide_ranges(spark):
    rng = np.random.default_rng(2)
    groups = {
        "one": [0.25],
        "apart": [-0.5, 0.75],
        "tied": [0.0] * 500 + list(rng.normal(size=300)),
        "narrow": list(rng.normal(0, 1e-7, 1000)),
        "wide": list(rng.normal(1e6, 1e5, 1001)),
    }
    rows = [
        (name, n, float(value))
        for name, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame([*rows, ("one", 1, None)], "grp string, n int, v double")
    medians = dict(ranking.exact_median(df, "v", ["grp"], ["n"]).collect())
    assert medians == {name: np.median(values) for name, values in groups.items()}


def test_salted_lookup_join_matches_left_join_and_distributes_hot_key(spark):
    df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id END AS key"
    )
    lookup = spark.range(0, 4000, 3).selectExpr("id AS key", "string(id) AS name")
    joined = salted_lookup_join(df, lookup, ["key"], "id")
    assert collect_sorted_tuples(joined, "id", "name") == collect_sorted_tuples(
        df.join(lookup, "key", "left"), "id", "name"
    )
    assert (
        joined.groupBy(spark_partition_id())
        .agg(count("name").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 700
    )


def test_lookup_join_distributes_duplicate_rows_and_null_keys(spark):
    df = spark.range(4000).selectExpr("if(id % 2 = 0, 0, NULL) AS key")
    joined = joins.lookup_join(
        df,
        spark.range(3).selectExpr("id AS key", "'found' AS name"),
        ["key"],
        joins.DEFAULT_SALT_EXPR,
    )
    partition_counts = (
        joined.groupBy("name", spark_partition_id())
        .count()
        .toPandas()
        .fillna("missing")
    )
    assert partition_counts.groupby("name")["count"].sum().to_dict() == {
        "found": 2000,
        "missing": 2000,
    }
    assert partition_counts["count"].max() < 500


def test_keys_beyond_salted_key_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    df = spark.range(100).selectExpr("id", "id % 5 AS key")
    lookup = spark.range(5).selectExpr("id AS key", "-id AS name")
    assert collect_sorted_tuples(
        salted_lookup_join(df, lookup, ["key"], "id"), "id", "name"
    ) == [(n, -(n % 5)) for n in range(100)]


def test_broadcasts_only_within_row_count_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    df = spark.range(100)
    assert "Broadcast" in get_executed_plan(
        df.join(broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(spark.range(11)), "id")
    )
    assert "SortMergeJoin" not in get_executed_plan(
        joins.lookup_join(df, spark.range(10), ["id"], "id")
    )
    assert "SortMergeJoin" in get_executed_plan(
        joins.lookup_join(df, spark.range(11), ["id"], "id")
    )


def test_as_of_join_returns_latest_row_including_null_values(spark):
    history = spark.createDataFrame(
        [("A", 2, 20), ("A", 4, None)], "key string, t int, v int"
    )
    probes = spark.createDataFrame(
        [("A", 1), ("A", 2), ("A", 3), ("A", 5), ("B", 9)], "key string, t int"
    )
    assert [
        row[2] for row in collect_sorted_tuples(as_of_join(probes, history, "key", "t"))
    ] == [None, 20, 20, None, None]
    assert [
        row[2]
        for row in collect_sorted_tuples(
            as_of_join(probes, history, "key", "t", strict=True)
        )
    ][:3] == [None, None, 20]


def test_map_series_passes_complete_sorted_series_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lengths = {f"S{n}": 1 + n * n % 41 for n in range(40)}
    bars = table(
        session,
        "ohlcv_daily",
        [bar for s, n in lengths.items() for bar in daily_series(s, range(n))],
    )

    def summarize(pdf):
        return (
            pdf.groupby("symbol")
            .agg(n=("close", "size"), last=("close", "last"))
            .reset_index()
        )

    summaries = map_series(
        bars, summarize, "symbol string, n long, last double", rows_per_call=10
    )
    assert collect_sorted_tuples(summaries) == sorted(
        (symbol, n, n - 1) for symbol, n in lengths.items()
    )


def test_resolve_chains_handles_long_chain_and_high_fan_in(spark):
    edges = spark.range(140).selectExpr(
        "id AS node", "if(id < 40, id + 1, if(id = 40, 999, 20)) AS target"
    )
    assert collect_sorted_tuples(graph.resolve_chains(edges)) == [
        (n, 999, 41 - n if n <= 40 else 22) for n in range(140)
    ]


def min_reachable_nodes(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency | adjacency.T | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = (reachable.astype(float) @ reachable) > 0
    return reachable.argmax(axis=1)


def test_connected_components_match_brute_force_on_shuffled_path_and_random_edges(
    spark,
):
    rng = np.random.default_rng(3)
    path = rng.permutation(30)
    edges = np.vstack(
        [np.column_stack([path[:-1], path[1:]]), rng.integers(30, 90, (35, 2))]
    )
    adjacency = np.zeros((90, 90), dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = True
    labels = graph.connected_components(
        spark.createDataFrame(edges.tolist(), "a long, b long")
    )
    assert collect_sorted_tuples(labels) == [
        (n, root) for n, root in enumerate(min_reachable_nodes(adjacency)) if n != root
    ]


@pytest.fixture(scope="module")
def cloud(spark):
    """Return a vector index of clustered points and their pairwise distance matrix.

    A third of the points are identical, and the block size is much smaller than the dataset.
    """
    rng = np.random.default_rng(4)
    points = rng.normal(size=(12, 4))[rng.integers(0, 12, 300)] * 4 + rng.normal(
        size=(300, 4)
    )
    points[::3] = points[0]
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    vectors = spark.createDataFrame(
        [(f"{n:03}", p.tolist()) for n, p in enumerate(points)], ["id", "vector"]
    )
    return VectorBlocks(vectors, block_size=60), distances


def test_nearest_neighbors_are_exact_and_break_ties_by_smallest_id(cloud):
    index, distances = cloud
    result = index.nearest(4).toPandas().sort_values(["id", "position"])
    expected_ids = np.argsort(distances, axis=1, kind="stable")[:, :4]
    np.testing.assert_array_equal(result["other"].astype(int), expected_ids.ravel())
    np.testing.assert_allclose(
        result["distance"], np.take_along_axis(distances, expected_ids, axis=1).ravel()
    )


def test_nearest_neighbors_match_brute_force_with_empty_blocks(spark):
    returns = np.random.default_rng(5).normal(size=(24, 120))
    vectors = spark.createDataFrame(
        [(f"{n:02}", row.tolist()) for n, row in enumerate(returns)], ["id", "vector"]
    )
    result = (
        VectorBlocks(vectors, block_size=2)
        .nearest(5)
        .toPandas()
        .sort_values(["id", "position"])
    )
    expected_ids = np.linalg.norm(returns[:, None] - returns, axis=2).argsort(axis=1)[
        :, 1:6
    ]
    np.testing.assert_array_equal(result["other"].astype(int), expected_ids.ravel())


def test_distance_join_counts_all_neighbors_and_preserves_connectivity_with_fewer_edges(
    cloud,
):
    index, distances = cloud
    in_radius = distances <= 1.5
    edges = index.within(1.5).toPandas().astype(int)
    np.testing.assert_array_equal(
        np.bincount(edges["id"], edges["partners"], len(in_radius)),
        in_radius.sum(axis=1),
    )
    adjacency = np.zeros_like(in_radius)
    adjacency[edges["id"], edges["other"]] = True
    np.testing.assert_array_equal(
        min_reachable_nodes(adjacency), min_reachable_nodes(in_radius)
    )
    assert len(edges) < in_radius.sum() / 5
