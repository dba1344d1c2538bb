"""Table change notifications within a Spark application, regardless of which object performed the write."""

from collections.abc import Callable, Hashable

from pyspark.sql import SparkSession

from barloom.sources import folders

_listeners: dict[Hashable, tuple[tuple[str, str], Callable[[], object]]] = {}


def register_listener(
    spark: SparkSession, path: str, name: Hashable, callback: Callable[[], object]
) -> None:
    """Run ``callback`` after each write to the table at ``path``. Replaces any listener with the same ``name``."""
    _listeners[name] = _get_table_key(spark, path), callback


def unregister_listener(name: Hashable) -> None:
    _listeners.pop(name, None)


def notify_listeners(spark: SparkSession, path: str) -> None:
    changed_key = _get_table_key(spark, path)
    for table_key, callback in list(_listeners.values()):
        if table_key == changed_key:
            callback()


def _get_table_key(spark: SparkSession, path: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, folders.qualify_path(spark, path)
