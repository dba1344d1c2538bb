"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    percentile_approx,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from barloom.llm.arrays import split_batches, coalesce_batches
from barloom.operators.joins import can_broadcast

# Bytes of text per Python call. This bounds the memory used by intermediate arrays.
BYTES_PER_CALL = 2 << 20

_MAX_ID = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class BroadcastModel[Model]:
    """Broadcasts a size-bounded model along with its code, so executors do not need the package installed."""

    def __init__(self, spark: SparkSession, model: Model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Model:
        """The deserialized model, for use inside tasks."""
        return cloudpickle.loads(self._pickled.value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to roughly the amount of text processed per Python call.

    Spark's default is many times larger, and each task holds several off-heap copies of a batch.
    An explicitly configured batch size is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BYTES_PER_CALL)


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def id_from_sort_key(sort_key: Column) -> Column:
    """Convert an ``id_sort_key`` value back to its ``doc_id``."""
    return nullif(sort_key, lit(_MAX_ID))


def document_keys() -> dict[str, Column]:
    """Return key expressions that distinguish documents even when ids are null or duplicated."""
    return {"doc": id_sort_key(), "variant": xxhash64("text")}


def null_safe_key(name: str) -> Column:
    """Return the column as a join key that treats null as a distinct value."""
    return coalesce(concat(lit("="), col(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    docs: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    *,
    narrow: bool = False,
) -> tuple[DataFrame, Column]:
    """Left-join ``lookup_df`` (one row per key) as a single struct column to avoid name collisions.

    ``keys`` maps columns of ``lookup_df`` to expressions over ``docs``. Returns the joined DataFrame and
    the struct column, which the caller must drop. A hash join avoids sorting the texts. Set ``narrow``
    if ``lookup_df`` is materialized and has fixed-width rows; it is then counted and broadcast if small.
    """
    struct_col = unique_column_name(docs, "fact")
    aliases = {key: unique_column_name(docs, f"fact_{key}") for key in keys}
    packed = lookup_df.select(
        *(col(key).alias(name) for key, name in aliases.items()),
        struct("*").alias(struct_col),
    )
    packed = packed.hint(
        "broadcast" if narrow and can_broadcast(lookup_df) else "shuffle_hash"
    )
    joined = docs.join(
        packed, [keys[key] == col(name) for key, name in aliases.items()], "left"
    )
    return joined.drop(*aliases.values()), col(struct_col)


def derive_columns(
    df: DataFrame,
    column: str,
    function: Callable[..., Sequence[pa.Array | np.ndarray]],
    schema: str,
    *,
    also: Sequence[str] = (),
    keep: bool = True,
    per_call: int = BYTES_PER_CALL,
    gather: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to size-bounded batches of ``column``.

    Columns in ``also`` are passed as extra arguments. If ``keep`` is false, ``column`` is dropped before rows
    return to the JVM. With ``gather``, input batches are coalesced to fill a call and returned in small batches.
    """
    derived_schema = StructType.fromDDL(schema)
    df = df.drop(*(name for name in derived_schema.names if name != column))
    passthrough = [
        field
        for field in df.schema
        if field.name != column or (keep and column not in derived_schema.names)
    ]
    passthrough_names = [field.name for field in passthrough]
    output_schema = StructType(passthrough + derived_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            coalesce_batches(batches, column, per_call) if gather else batches,
            column,
            per_call,
        ):
            computed = function(*batch.select([column, *also]).columns)
            output = pa.record_batch(
                [*batch.select(passthrough_names).columns, *computed],
                names=output_schema.names,
            )
            yield from (
                split_batches([output], column, BYTES_PER_CALL)
                if gather and keep
                else [output]
            )

    return df.mapInArrow(process_batches, output_schema)


def with_range_partition(
    df: DataFrame, key: Column, count: int, name: str
) -> DataFrame:
    """Add a partition id column that splits ``key`` into at most ``count`` ranges with similar row counts.

    Unlike ``repartitionByRange``, this reads only the key to compute the bounds and embeds them in the
    plan, so every evaluation of the result uses the same ranges. The key must be numeric and non-null.
    """
    if count < 2:
        return df.withColumn(name, lit(0))
    key_col = unique_column_name(df, "range_key")
    df = df.drop(name).withColumn(key_col, key.cast("double"))
    quantiles = expr(f"array({', '.join(f'{i / count}D' for i in range(1, count))})")
    bounds = df.agg(
        percentile_approx(key_col, quantiles, max(10_000, 4 * count))
    ).first()[0] or [0.0]
    bucketed = Bucketizer(
        splits=[-np.inf, *sorted(set(bounds)), np.inf], inputCol=key_col, outputCol=name
    ).transform(df)
    return bucketed.withColumn(name, col(name).cast("int")).drop(key_col)


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin. Hash partitioning would cause skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("bucket", col("bucket").cast("int"))
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
    )


def task_count(df: DataFrame, total_size: int | None, max_per_task: int) -> int:
    """Return the number of tasks needed to process ``total_size`` with at most ``max_per_task`` each.

    The count is raised to use all cores, as long as the tasks do not become too small.
    """
    total_size = total_size or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        total_size // max_per_task + 1, min(cores, 16 * total_size // max_per_task)
    )
