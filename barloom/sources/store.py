"""The store: the securities catalog, two bar tables and the load log in one folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barloom.settings import INTERVALS, Interval
from barloom.sources import folders, schemas
from barloom.sources.table import Table

PERIODS = ("year", "quarter", "month", "week")


def symbol_bucket(num_buckets: int) -> str:
    """Return the SQL expression for a symbol's zero-based hash bucket."""
    return f"pmod(xxhash64(symbol), {num_buckets})"


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme for the bar tables. It determines how much data lookups scan and compactions rewrite.

    The default suits gigabytes; for terabytes, choose shorter periods and enough symbol buckets
    to keep each partition to a few tens of gigabytes.
    """

    daily_period: str = "year"
    hourly_period: str = "month"
    buckets: int = 1

    def __post_init__(self) -> None:
        if (
            not {self.daily_period, self.hourly_period} <= set(PERIODS)
            or self.buckets < 1
        ):
            raise ValueError(
                f"a layout needs periods among {PERIODS} and at least one bucket"
            )

    def __str__(self) -> str:
        return f"{self.daily_period}-{self.hourly_period}-{self.buckets}"

    @classmethod
    def parse(cls, text: str) -> "Layout":
        daily_period, hourly_period, buckets = text.split("-")
        return cls(daily_period, hourly_period, int(buckets))

    def partition(self, interval: Interval, time_col: str | None = None) -> str:
        """Return the SQL partition expression for bars, or for derived rows whose time column is ``time_col``."""
        period = self.hourly_period if interval.intraday else self.daily_period
        period_start = f"trunc(CAST({time_col or interval.time} AS DATE), '{period}')"
        return (
            period_start
            if self.buckets == 1
            else f"concat({period_start}, '_', {symbol_bucket(self.buckets)})"
        )


class Store:
    """The four core tables under ``path``. The ``layout`` is set and persisted when the store is created.

    Bar files also store the ``seq`` of each bar's source feed row, which streams use to distinguish
    corrections from late arrivals; ``read`` omits it. The load log is partitioned by interval, so
    daily and hourly loads can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = self._settle(layout)
        self.securities = self.table(
            "securities", schemas.STORE["securities"], ["symbol"]
        )
        self.load_log = self.table(
            "load_log",
            schemas.STORE["load_log"],
            ["symbol", "bar_interval"],
            "bar_interval",
        )
        bar_tables = {
            interval.table: self._bar_table(interval) for interval in INTERVALS
        }
        self.tables = {
            "securities": self.securities,
            **bar_tables,
            "load_log": self.load_log,
        }

    def _settle(self, requested: Layout | None) -> Layout:
        saved_layouts = folders.list_children(self.spark, f"{self.path}/layout")
        current = Layout.parse(saved_layouts[0]) if saved_layouts else Layout()
        if requested in (None, current):
            return current
        if folders.list_children(self.spark, self.path):
            raise ValueError(
                f"{self.path} has the layout {current}; import it into a new store to change that"
            )
        folders.touch(self.spark, f"{self.path}/layout/{requested}")
        return requested

    def _bar_table(self, interval: Interval) -> Table:
        schema = schemas.extend(schemas.STORE[interval.table], seq=schemas.BIGINT)
        # A daily series has at most one row per day, so series length is only tracked for intraday bars.
        path = f"{self.path}/{interval.table}"
        series_col = "symbol" if interval.intraday else None
        merge_by = None if interval.intraday else ["symbol"]
        return Table(
            self.spark,
            path,
            schema,
            interval.key,
            self.layout.partition(interval),
            series_col,
            merge_by,
        )

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        partition: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Table:
        """Return a table in the store's folder. Jobs use this to keep derived tables alongside the core ones."""
        return Table(
            self.spark, f"{self.path}/{name}", schema, key, partition, options=options
        )

    def bars(self, interval: Interval) -> Table:
        return self.tables[interval.table]

    def read(self, name: str, for_lookups: bool = False) -> DataFrame:
        """Read a snapshot of a core table. Later writes do not affect the returned DataFrame.

        ``for_lookups`` enables bucket pruning: a single-symbol filter opens only that bucket's files.
        Queries without such a filter incur an extra predicate evaluation per row.
        """
        file_predicate = None
        if (
            for_lookups
            and self.layout.buckets > 1
            and name in (interval.table for interval in INTERVALS)
        ):
            file_predicate = f"instr(_metadata.file_path, concat('_', {symbol_bucket(self.layout.buckets)}, '/part-')) > 0"
        return (
            self.tables[name]
            .read(file_test=file_predicate)
            .selectExpr(*schemas.STORE[name].names)
        )

    def read_since(self, interval: Interval, start_date: date) -> DataFrame:
        """Read bars from the period containing ``start_date`` onward, without listing older files."""
        table = self.bars(interval)
        period_starts = {
            part: date.fromisoformat(part.partition("_")[0])
            for part in table.partitions()
        }
        cutoff = max(
            (start for start in period_starts.values() if start <= start_date),
            default=date.min,
        )
        return table.read(
            [part for part, start in period_starts.items() if start >= cutoff]
        ).drop("seq")

    def read_symbol(self, interval: Interval, symbol: str) -> DataFrame:
        """Read one symbol's bars without listing or opening files in other buckets."""
        table, partitions = self.bars(interval), None
        if self.layout.buckets > 1:
            symbol_df = self.spark.sql("SELECT ? AS symbol", [symbol])
            bucket = symbol_df.selectExpr(symbol_bucket(self.layout.buckets)).first()[0]
            partitions = [
                part for part in table.partitions() if part.endswith(f"_{bucket}")
            ]
        return table.read(partitions).where(col("symbol") == symbol).drop("seq")

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer use, across core and derived tables."""
        tables = (
            self.table(name, StructType(), [])
            for name in folders.list_children(self.spark, self.path)
        )
        return [folder for table in tables for folder in table.superseded()]

    def initialize(self) -> None:
        """Create absent tables and bring an older catalog up to date. A second call writes nothing."""
        for table in self.tables.values():
            table.create()
        self.securities.add_missing_columns()
