"""Window calculations over time series.

A calculation is a list of steps, and a step maps new column names to SQL expressions over earlier
columns. Spark makes one pass over the rows for each step that contains window functions, so
independent calculations are merged to share passes. All passes share one shuffle and one sort.

A daily series has one row per date, so the size of a window partition is bounded by the date range
(about 2,500 rows for ten years) regardless of table size.
"""

from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame

Steps = list[dict[str, str]]


def merge_steps(*calculations: Steps) -> Steps:
    """Merge calculations by step index: all first steps together, then all second steps, and so on."""
    return [
        {name: expr for step in steps for name, expr in step.items()}
        for steps in zip_longest(*calculations, fillvalue={})
    ]


def apply_calculations(df: DataFrame, *calculations: Steps) -> DataFrame:
    """Add the calculated columns, dropping the intermediate ones that start with an underscore.

    A column name identifies one expression, so existing columns are not recomputed. This preserves
    a running total over a full series when the other columns are computed on only its latest rows.
    """
    existing, intermediate = set(df.columns), []
    for step in merge_steps(*calculations):
        missing = [name for name in step if name not in existing]
        df = df.selectExpr("*", *(f"{step[name]} AS {name}" for name in missing))
        existing.update(missing)
        intermediate += [name for name in missing if name.startswith("_")]
    return df.drop(*intermediate)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's full number of shuffle partitions.

    Adaptive query execution (AQE) sizes tasks by input bytes, which leaves cores idle when a small input
    causes heavy computation or large output. An explicit count stops AQE from coalescing the partitions.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Series:
    """Builds SQL windows partitioned by ``keys`` and ordered by ``time``. Lengths are in rows, not days."""

    time: str = "date"
    keys: tuple[str, ...] = ("symbol",)

    def _over(self, frame: str = "") -> str:
        return (
            f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.time} {frame})"
        )

    @property
    def ordered(self) -> str:
        return self._over()

    @property
    def so_far(self) -> str:
        return self._over("ROWS UNBOUNDED PRECEDING")

    @property
    def whole(self) -> str:
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    @property
    def age(self) -> str:
        """SQL for the number of later rows in the series, computed without a second, descending sort."""
        return f"count(*) {self.whole} - row_number() {self.ordered}"

    def last(self, length: int) -> str:
        """Return a ``length``-row window ending at the current row. For long lookbacks see ``operators.trailing``."""
        return self._over(f"ROWS {length - 1} PRECEDING")

    def lag(self, expr: str, offset: int = 1, default: str = "NULL") -> str:
        return f"lag({expr}, {offset}, {default}) {self.ordered}" if offset else expr

    def lead(self, expr: str, offset: int = 1) -> str:
        return f"lead({expr}, {offset}) {self.ordered}"

    def spread(self, df: DataFrame) -> DataFrame:
        return spread(df, *self.keys)

    def newest(self, df: DataFrame, length: int) -> DataFrame:
        """Return the latest ``length`` rows of each series. Spark applies the limit before the shuffle."""
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.time} DESC)"
        return _filter_by_window(df, row_number_expr, f"<= {length}")

    def since(self, df: DataFrame, start: str, lookback: int) -> DataFrame:
        """Return each series from ``start`` (a SQL expression) onward, plus the preceding ``lookback`` rows."""
        return _filter_by_window(
            df, f"{self.lead(self.time, lookback)} < {start}", "IS NOT TRUE"
        )


def _filter_by_window(df: DataFrame, window_expr: str, predicate: str) -> DataFrame:
    """Keep rows where ``window_expr`` satisfies ``predicate``. Filters cannot contain window functions directly."""
    return (
        df.selectExpr("*", f"{window_expr} AS _tested")
        .where(f"_tested {predicate}")
        .drop("_tested")
    )


BY_DATE = Series("date")
BY_HOUR = Series("ts")
