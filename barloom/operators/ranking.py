"""Row numbering and exact medians within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, expr, row_number

from barloom.functions.numbers import clamp
from barloom.operators.joins import find_hot_keys, lookup_join
from barloom.sources.scratch import cached, checkpoint

# Up to this many rows, sorting in a single task is faster than a distributed sort.
ROWS_PER_TASK = 250_000

_BUCKETS_PER_UNIT = 4096


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` by ``order`` within ``groups``. ``size`` names an optional group size column.

    ``order`` must have no ties, and group keys must not be null. ``row_number`` processes a whole
    group in one task, so it is used only after a count confirms that every group is small.
    """
    with cached(rows):
        rank_fn = (
            _rank_by_window
            if find_hot_keys(rows, groups, ROWS_PER_TASK).isEmpty()
            else _rank_across_partitions
        )
        ranked = rank_fn(rows, order, groups)
    return ranked.selectExpr(
        *rows.columns, "position", *([f"_size AS {size}"] if size else [])
    )


def _rank_by_window(
    rows: DataFrame, order: Sequence[Column | str], groups: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*groups).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "position": row_number().over(window).cast("bigint"),
        "_size": count("*").over(unbounded_window),
    }
    return checkpoint(rows.withColumns(rank_cols))


def _rank_across_partitions(
    rows: DataFrame, order: Sequence[Column | str], groups: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, number rows within each partition, then offset by cumulative partition counts."""
    sorted_df = rows.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    # Range bounds are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    counts = partitioned.groupBy(*groups, "_slice").agg(
        expr("count(*) AS _rows"), expr("min(_serial) AS _first")
    )
    window = Window.partitionBy(*groups).orderBy("_slice")
    offsets = counts.select(
        "*",
        F.sum("_rows").over(window).alias("_through"),
        F.sum("_rows")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_size"),
    )
    with_offsets = lookup_join(
        partitioned, checkpoint(offsets), [*groups, "_slice"], salt_by="_serial"
    )
    return with_offsets.withColumn(
        "position", expr("_through - _rows + _serial - _first + 1")
    )


def exact_median(
    rows: DataFrame, value: str, groups: Sequence[str], unique_key: Sequence[str]
) -> DataFrame:
    """Compute the ``median`` of non-null ``value`` per group, averaging the middle two for an even count.

    Spark's built-in ``median`` holds a group's distinct values in one task's memory. This function
    uses a histogram to find the buckets containing the middle rows and sorts only those. It is exact
    for any values and fastest when the median is between -1 and 1, as it is for returns.

    ``unique_key`` identifies a row within its group, so equal values can be distributed across tasks.
    The number of groups must be bounded. ``rows`` is read twice.
    """
    bucket_expr = f"floor({clamp(value, -1, 1)} * {_BUCKETS_PER_UNIT})"
    bucketed = rows.where(f"{value} IS NOT NULL").selectExpr(
        *groups, *unique_key, value, f"{bucket_expr} AS _bucket"
    )
    window = Window.partitionBy(*groups)
    median_buckets = (
        bucketed.groupBy(*groups, "_bucket")
        .agg(expr("count(*) AS _rows"))
        .withColumns(
            {
                "_through": F.sum("_rows").over(window.orderBy("_bucket")),
                "_all": F.sum("_rows").over(window),
            }
        )
        .selectExpr(
            *groups,
            "_bucket",
            "_rows",
            "(_all + 1) DIV 2 - (_through - _rows) AS _lower",
            "_all DIV 2 + 1 - (_through - _rows) AS _upper",
        )
        .where("_lower <= _rows AND _upper >= 1")
        .drop("_rows")
    )
    bucket_keys = [*groups, "_bucket"]
    ranked = with_position(
        bucketed.join(broadcast(median_buckets), bucket_keys),
        [value, *unique_key],
        bucket_keys,
    )
    return (
        ranked.where("position IN (_lower, _upper)")
        .groupBy(*groups)
        .agg(avg(value).alias("median"))
    )
