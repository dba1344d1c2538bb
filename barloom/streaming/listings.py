"""Stream listing lines into the catalog, one complete day at a time.

A micro-batch may contain only part of a day, and applying it would delist the missing securities.
Each line therefore includes its day's line count and the previous listing date. Lines are buffered
until their day is complete, and days are merged strictly in order.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barloom.catalog.universe import build_daily_universes
from barloom.catalog.update import apply_universes
from barloom.settings import get_nightly_run_time
from barloom.sources import folders, schemas
from barloom.sources.store import Store
from barloom.streaming.runner import StreamJob

MANIFEST_LINES_SCHEMA = schemas.extend(
    schemas.INPUTS["listing_lines"], day_lines=schemas.BIGINT, previous_day=schemas.DATE
)


def with_manifest(lines: DataFrame) -> DataFrame:
    """Add ``day_lines`` and ``previous_day`` (null for the first day) to complete days of lines before landing."""
    line_counts_df = lines.groupBy("file_date").agg(expr("count(*) AS day_lines"))
    manifest_df = line_counts_df.selectExpr(
        "*", "lag(file_date) OVER (ORDER BY file_date) AS previous_day"
    )
    return schemas.conform_to_schema(
        lines.join(broadcast(manifest_df), "file_date"), MANIFEST_LINES_SCHEMA
    )


def _get_ready_days(pending_df: DataFrame, last_applied: date) -> list[date]:
    """Return the days that are ready to merge, in order, stopping at the first incomplete or missing day."""
    day_status_df = pending_df.groupBy("file_date").agg(
        expr("count(*) >= max(day_lines) AS whole"),
        expr("max(previous_day) AS previous_day"),
    )
    ready_days = [last_applied]
    for day, is_complete, previous_day in sorted(day_status_df.collect()):
        if not is_complete or (previous_day and previous_day > ready_days[-1]):
            break
        ready_days.append(day)
    return ready_days[1:]


def track_catalog(store: Store, lines: DataFrame) -> StreamJob:
    """Merge each listing day into the catalog once it and all earlier days are complete."""
    spark = store.spark
    buffer_table = store.table(
        "arrived_listing_lines",
        MANIFEST_LINES_SCHEMA,
        ["file_date", "line_id"],
        "file_date",
    )
    progress_path = f"{buffer_table.path}/applied"

    def process_batch(batch_df: DataFrame) -> None:
        buffer_table.upsert(batch_df.distinct())
        last_applied = max(
            folders.list_children(spark, progress_path), default=date.min.isoformat()
        )
        pending_df = buffer_table.read(
            [day for day in buffer_table.partitions() if day > last_applied]
        )
        ready_days = _get_ready_days(pending_df, date.fromisoformat(last_applied))
        if ready_days:
            universes = build_daily_universes(
                buffer_table.read([day.isoformat() for day in ready_days])
            )
            apply_universes(
                store, universes, {day: get_nightly_run_time(day) for day in ready_days}
            )
            folders.touch(spark, f"{progress_path}/{ready_days[-1]}")

    return StreamJob(lines, process_batch)
