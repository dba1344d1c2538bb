"""Working space that outlives an executor: checkpoints and job folders under ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barloom.sources import folders

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. If it is unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="barloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder for the lifetime of the application."""
    return folders.create_temporary(spark, shared_folder(spark), label)


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder for persistent output with no explicit destination."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads from it."""
    rows.write.parquet(path, compression=compression)
    log.info("wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as temporary Parquet files.

    Prefer this to ``checkpoint`` for large results, since later reads benefit from column pruning.
    """
    spark = rows.sparkSession
    folder = folders.create_temporary(
        spark, _scoped_temp_folder.get() or shared_folder(spark), "staged"
    )
    return written(rows, f"{folder}/rows", compression)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to storage that survives executor loss, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context. Lineage is preserved, so lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context. Use it when every step is ``staged``."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables ``staged`` in this context on exit. Save the final result elsewhere with ``written``."""
    with folders.temporary(spark, shared_folder(spark), "steps") as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)
