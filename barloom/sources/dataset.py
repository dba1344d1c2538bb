"""Readers for a data directory containing plain ``<table>.parquet`` datasets, a store, or both."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.settings import DAILY, HOURLY
from barloom.sources import folders, schemas
from barloom.sources.scratch import create_work_folder
from barloom.sources.store import Layout, Store


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, for_lookups: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    A store table without a ``<table_name>.parquet`` falls back to the store in ``data_dir``, where a
    missing table reads as empty. ``fetch_failures`` is optional, since a nightly run may have no failed
    downloads. Any other missing input, or a missing directory, raises an error.
    """
    if table_name in schemas.STORE and _is_parquet_missing(spark, data_dir, table_name):
        return Store(spark, data_dir).read(table_name, for_lookups)
    if table_name == "fetch_failures" and _is_parquet_missing(
        spark, data_dir, table_name
    ):
        return schemas.empty(spark, schemas.INPUTS[table_name])
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _is_parquet_missing(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return not folders.exists(
        spark, f"{data_dir}/{table_name}.parquet"
    ) and folders.exists(spark, data_dir)


def daily_bars(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Read the daily bars, optionally filtered to one symbol."""
    if symbol is None:
        return read_table(spark, data_dir, DAILY.table)
    if _is_parquet_missing(spark, data_dir, DAILY.table):
        return Store(spark, data_dir).read_symbol(DAILY, symbol)
    return read_table(spark, data_dir, DAILY.table).where(col("symbol") == symbol)


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOURLY.table)


def get_max_hourly_series_length(spark: SparkSession, data_dir: str) -> int | None:
    """Return an upper bound on hourly bars per symbol from store metadata, or None if unavailable."""
    return (
        Store(spark, data_dir).bars(HOURLY).longest_series()
        if _is_parquet_missing(spark, data_dir, HOURLY.table)
        else None
    )


def securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "securities")


def import_tables(
    store: Store, data_dir: str, *table_names: str, shuffle: bool = True
) -> None:
    """Overwrite store tables from a data directory. The copies are independent, so they run concurrently."""

    def copy_table(table_name: str) -> None:
        store.tables[table_name].replace(
            read_table(store.spark, data_dir, table_name), shuffle=shuffle
        )

    with ThreadPoolExecutor(len(schemas.STORE)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(store.spark)(copy_table), name)
            for name in table_names
        ]
        for future in futures:
            future.result()


def create_working_copy(
    spark: SparkSession, data_dir: str, *table_names: str, layout: Layout | None = None
) -> Store:
    """Copy tables to a new store in the shared directory, for jobs that must not modify the originals.

    The store is short-lived and has few partitions, so input splits are copied without a shuffle.
    """
    store = Store(spark, create_work_folder(spark, "store"), layout)
    import_tables(store, data_dir, *table_names, shuffle=False)
    return store
