"""Load entry points for a data directory. Each load writes to its own copy of the store and reads back the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.loading import frames, loads, worklist
from barloom.loading.compaction import compact
from barloom.loading.loads import Landing
from barloom.operators.stacking import union_intervals
from barloom.settings import AS_OF, DAILY, HOURLY, Interval
from barloom.sources.dataset import read_table, securities, create_working_copy
from barloom.sources.scratch import new_output_path, written
from barloom.sources.store import Layout, Store


def _prepare_store_and_landing(
    spark: SparkSession, data_dir: str, interval: Interval, layout: Layout | None = None
) -> tuple[Store, Landing]:
    store = create_working_copy(
        spark, data_dir, "securities", "load_log", interval.table, layout=layout
    )
    return store, Landing.read(spark, data_dir, interval)


def backfill_daily(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill ten years for every pending active security and return the daily table."""
    store, landing = _prepare_store_and_landing(spark, data_dir, DAILY)
    loads.backfill(store, landing, as_of)
    return store.read(DAILY.table)


def backfill_hourly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill one year for every pending active security and return the hourly table."""
    store, landing = _prepare_store_and_landing(spark, data_dir, HOURLY)
    loads.backfill(store, landing, as_of)
    return store.read(HOURLY.table)


def refresh_daily(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Refresh the last five trading days for all active securities and return the daily table."""
    store, landing = _prepare_store_and_landing(spark, data_dir, DAILY)
    loads.refresh(store, landing, as_of)
    return store.read(DAILY.table)


def refresh_hourly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh the last five trading days for all active securities and return the hourly table."""
    store, landing = _prepare_store_and_landing(spark, data_dir, HOURLY)
    loads.refresh(store, landing, as_of)
    return store.read(HOURLY.table)


def reload_daily(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Reload all active securities to fix stale price adjustments, and report the changes per symbol."""
    return loads.reload(*_prepare_store_and_landing(spark, data_dir, DAILY), as_of)


def backfill_restart(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Simulate a worst-case interruption of a daily backfill, restart it, and return the load log.

    The backfill has two stages. When interrupted, the first is logged and the second has written its bars
    but no log rows. The restart recovers its state from the store directory alone.
    """
    store, landing = _prepare_store_and_landing(
        spark, data_dir, DAILY, Layout(buckets=2)
    )
    load = loads.plan_backfill(
        store.read("securities"), store.read("load_log"), landing, as_of
    )
    completed_stage, interrupted_stage = load.in_stages(store.layout.buckets)
    loads.run(store, completed_stage)
    store.bars(DAILY).upsert(interrupted_stage.bars)

    reopened_store = Store(spark, store.path)
    loads.backfill(reopened_store, landing, as_of)
    return reopened_store.read("load_log")


def refresh_log(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Record each symbol's outcome for both nightly refreshes and return the load log."""
    store = create_working_copy(spark, data_dir, "load_log")
    securities_df = securities(spark, data_dir)

    def get_outcomes(interval: Interval) -> DataFrame:
        refresh_load = loads.plan_refresh(
            securities_df, Landing.read(spark, data_dir, interval), as_of
        )
        return refresh_load.outcomes().drop("bar_interval")

    store.load_log.upsert(union_intervals(get_outcomes))
    return store.read("load_log")


def load_summary(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Dry-run the backfill and refresh for both intervals, and return each load's bar and outcome counts."""
    securities_df = securities(spark, data_dir)
    load_log = read_table(spark, data_dir, "load_log")

    def compute_totals(interval: Interval) -> DataFrame:
        landing = Landing.read(spark, data_dir, interval)
        backfill = loads.total(
            loads.plan_backfill(securities_df, load_log, landing, as_of).outcomes()
        )
        refresh = loads.total(
            loads.plan_refresh(securities_df, landing, as_of).outcomes()
        )
        return backfill.selectExpr("'backfill' AS job", "*").unionByName(
            refresh.selectExpr("'refresh' AS job", "*")
        )

    return union_intervals(compute_totals).selectExpr("job", "* EXCEPT (job)")


def pending_symbols(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the downloader's work list: pending active securities, in request batches of 100."""
    return worklist.build_request_batches(
        securities(spark, data_dir), read_table(spark, data_dir, "load_log"), limit
    )


def bars_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the vendor's wide frames into bars in market time, with the store's column names and types."""
    return frames.unpivot(read_table(spark, data_dir, "wide_frames"))


def load_wide_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide frames into both bar tables, and return the written bars with their outcome."""
    store = create_working_copy(spark, data_dir, DAILY.table, HOURLY.table)
    return frames.load_frames(store, read_table(spark, data_dir, "wide_frames"))


def feed_compaction(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compact the daily feed to the latest bar per key, with its revision count, and write the result."""
    compacted = compact(read_table(spark, data_dir, DAILY.feed), DAILY)
    return written(compacted, path or new_output_path(spark, "compacted-feed"))
