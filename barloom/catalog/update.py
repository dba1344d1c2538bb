"""Merge daily listings into the stored catalog: insert, update, reactivate and delist securities."""

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at, when

from barloom.catalog.universe import ATTRIBUTES, build_daily_universes
from barloom.functions.market_time import timestamp_ntz_literal
from barloom.operators.calendar import newest_day
from barloom.settings import get_nightly_run_time
from barloom.sources.store import Store

log = logging.getLogger(__name__)


def merge_universes(
    securities: DataFrame, universes: DataFrame, run_times: Mapping[date, datetime]
) -> DataFrame:
    """Merge daily universes into the catalog in a single join, timestamping each day's update from ``run_times``.

    A listed symbol takes the values of its latest listing, including nulls, and keeps its ``first_seen``.
    A symbol is deactivated once, by the first update that omits it. No rows are deleted, and the
    merge is idempotent.
    """
    days = sorted(run_times)
    # A symbol's last update is the run that delists it, or the latest run if it is still listed.
    update_days = zip(days, [*days[1:], days[-1]])
    updated_at_by_day = create_map(
        *(
            item
            for day, update_day in update_days
            for item in (lit(day), timestamp_ntz_literal(run_times[update_day]))
        )
    )
    listed = universes.groupBy("symbol").agg(
        expr("min(file_date) AS first_day"),
        expr("max(file_date) AS last_day"),
        expr(f"max_by(struct({', '.join(ATTRIBUTES)}), file_date) AS entry"),
    )
    updated_at = (
        when(expr("entry IS NOT NULL"), try_element_at(updated_at_by_day, "last_day"))
        .when(expr("NOT is_active"), col("updated_at"))
        .otherwise(timestamp_ntz_literal(run_times[days[0]]))
    )
    return (
        securities.selectExpr("*", "true AS known")
        .join(listed, "symbol", "full")
        .withColumn("updated_at", updated_at)
        .selectExpr(
            "symbol",
            *(
                f"if(entry IS NULL, {name}, entry.{name}) AS {name}"
                for name in ATTRIBUTES
            ),
            f"last_day <=> DATE '{days[-1]}' AS is_active",
            "if(known, first_seen, first_day) AS first_seen",
            "coalesce(last_day, last_seen) AS last_seen",
            "updated_at",
        )
    )


def apply_universes(
    store: Store, universes: DataFrame, run_times: Mapping[date, datetime]
) -> None:
    """Write the merged catalog, committing upserts and deactivations atomically."""
    store.securities.replace(
        merge_universes(store.read("securities"), universes, run_times)
    )


def update_catalog(
    store: Store,
    lines: DataFrame,
    today: date | None = None,
    now: datetime | None = None,
) -> int:
    """Merge the latest listing files into the catalog, creating it if needed, and return the active security count.

    ``today`` defaults to the files' date and ``now`` to that day's nightly run time. Even truncated
    files are applied, so validate them first with ``listings.audit_listing_files``.
    """
    latest_date = newest_day(lines, "file_date")
    if latest_date is None:
        store.securities.create()
    else:
        today = today or latest_date
        universe = build_daily_universes(
            lines.where(col("file_date") == latest_date)
        ).withColumn("file_date", lit(today))
        apply_universes(store, universe, {today: now or get_nightly_run_time(today)})
    active_count = store.read("securities").where("is_active").count()
    log.info("the catalog has %d active securities", active_count)
    return active_count
