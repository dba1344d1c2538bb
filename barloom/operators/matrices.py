"""Linear algebra on tall-and-skinny matrices distributed by row."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barloom.functions.numbers import double
from barloom.operators.batches import register_pickle_by_value


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def sum_over_blocks(
    df: DataFrame, column: str, block_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Sum ``block_func(block)``, a 1-D array, over all row blocks of the matrix in ``column``.

    Each task computes a partial sum and Spark aggregates these element-wise, so the driver collects only
    one array's worth of data. Returns None if ``df`` is empty.
    """
    register_pickle_by_value(__name__, block_func.__module__)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_func(as_matrix(batch[column])) for batch in batches if len(batch)
        )
        if np.ndim(total):
            yield pa.record_batch({"entry": np.arange(len(total)), "value": total})

    partial_sums = df.select(column).mapInArrow(
        sum_partition, "entry long, value double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("entry")["value"].to_numpy() if len(totals) else None


def dot(column: str, weights: np.ndarray) -> Column:
    """Return the dot product of an array column and a constant vector."""
    weights_sql = f"array({', '.join(map(double, weights))})"
    return expr(
        f"aggregate(zip_with({column}, {weights_sql}, (x, w) -> x * w), 0D, (total, x) -> total + x)"
    )
