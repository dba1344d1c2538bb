"""Unpivot the vendor's wide frames (one column per ticker and field) into long-format bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from barloom.functions.market_time import parse_bar_day, parse_bar_time
from barloom.functions.numbers import is_present, round_volume
from barloom.loading.feeds import get_latest_per_key
from barloom.operators.stacking import union_intervals
from barloom.settings import DAILY, Interval
from barloom.sources.scratch import checkpoint
from barloom.sources.store import Store


def unpivot(frames: DataFrame) -> DataFrame:
    """Return one bar, in market time, per frame row and ticker that has a close and a valid time.

    Frames differ in width and column order, so cells are exploded and then pivoted by field name.
    Each row's cells are combined map-side, so only complete bars are shuffled.
    """
    is_daily = col("bar_interval") == DAILY.name
    raw_time = col("bar_time")
    id_cols = ["row_id", "frame_id", "bar_interval"]
    cells = (
        frames.withColumn(
            "bar_time",
            when(is_daily, parse_bar_day(raw_time)).otherwise(parse_bar_time(raw_time)),
        )
        .where("bar_time IS NOT NULL")
        .selectExpr(
            *id_cols,
            "bar_time",
            "get(symbols, 0) AS sole",
            "inline(arrays_zip(headers, cells)) AS (header, cell)",
        )
        .where(is_present("cell"))
        .selectExpr(
            "*",
            "coalesce(header.ticker, sole) AS symbol",
            "replace(lower(header.field), ' ', '_') AS field",
        )
        .where(
            f"symbol IS NOT NULL AND (bar_interval = '{DAILY.name}' OR field <> 'adj_close')"
        )
    )
    bars = cells.groupBy(*id_cols, "symbol", "bar_time").agg(
        *(
            expr(f"max(if(field = '{name}', cell, NULL)) AS {name}")
            for name in DAILY.values
        )
    )
    return bars.where("close IS NOT NULL").withColumn("volume", round_volume("volume"))


def load_frames(store: Store, frames: DataFrame) -> DataFrame:
    """Upsert the frames' bars into both bar tables, keeping the most recently landed bar per key.

    A replaced bar keeps its ``seq``, so a late-arriving feed row with a lower ``seq`` cannot overwrite it.
    Returns the written bars read back from the store, each with its ``outcome``: ``inserted`` or ``replaced``.
    """

    def load_interval(interval: Interval) -> DataFrame:
        table = store.bars(interval)
        unpivoted = unpivot(frames.where(col("bar_interval") == interval.name))
        with_time_key = unpivoted.withColumn(
            interval.time, col("bar_time").cast(table.schema[interval.time].dataType)
        )
        bars = checkpoint(get_latest_per_key(with_time_key, interval, "row_id"))
        affected_partitions = table.partitions_of(bars)
        existing = table.read(affected_partitions).selectExpr(
            *interval.key, "seq", "true AS held"
        )
        updates = checkpoint(bars.join(existing, interval.key, "left"))
        table.upsert(updates)
        upserted = table.read(affected_partitions).join(
            updates.select(*interval.key, "held"), interval.key
        )
        return upserted.selectExpr(
            "symbol",
            f"CAST({interval.time} AS TIMESTAMP_NTZ) AS bar_time",
            *(
                name if name in interval.values else f"CAST(NULL AS DOUBLE) AS {name}"
                for name in DAILY.values
            ),
            "if(held, 'replaced', 'inserted') AS outcome",
        )

    return union_intervals(load_interval)
