"""Build streaming jobs by name, reading from an inbox with one folder per input."""

from pyspark.sql import DataFrame

from barloom.settings import DAILY, HOURLY
from barloom.sources import schemas
from barloom.sources.store import Store
from barloom.streaming import bars, listings, monitors
from barloom.streaming.runner import StreamJob, read_inbox

JOB_NAMES = ("daily", "hourly", "indicators", "sessions", "alerts", "health", "catalog")


def build_job(
    name: str, store: Store, inbox_path: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build the named streaming job.

    Each table supports a single writer, so run only one of ``daily`` and ``indicators``, and only one
    of ``hourly`` and ``sessions``.
    """

    def read_stream(folder: str) -> DataFrame:
        schema = (
            listings.MANIFEST_LINES_SCHEMA
            if folder == "listing_lines"
            else schemas.INPUTS[folder]
        )
        return read_inbox(
            store.spark, f"{inbox_path}/{folder}", schema, files_per_batch
        )

    match name:
        case "daily":
            return bars.load_bars(store, DAILY, read_stream(DAILY.feed))
        case "hourly":
            return bars.load_bars(store, HOURLY, read_stream(HOURLY.feed))
        case "indicators":
            return bars.track_indicators(store, read_stream(DAILY.feed))
        case "sessions":
            return bars.build_sessions(store, read_stream(HOURLY.feed))
        case "alerts":
            return monitors.watch_ranges(
                store, store.read(DAILY.table), read_stream(DAILY.feed)
            )
        case "health":
            return monitors.watch_feeds(
                store, read_stream(DAILY.feed), read_stream(HOURLY.feed)
            )
        case "catalog":
            return listings.track_catalog(store, read_stream("listing_lines"))
    raise ValueError(f"{name!r} is not one of {JOB_NAMES}")
