"""Join helpers: size-aware broadcast joins, salted joins and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, broadcast, desc, expr, last, lit, struct

from barloom.sources.scratch import checkpoint

BROADCAST_ROWS = 1_000_000

# Target rows per salt bucket. A key with more rows than this is considered hot.
ROWS_PER_SALT = 250_000
# Only the hottest keys are salted. Any key past this limit holds at most 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 50_000

# Salt for scanned rows that may be exact duplicates. Uses the scan position, which is stable across task retries.
DEFAULT_SALT_EXPR = "monotonically_increasing_id()"


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow table is small enough to broadcast. Runs a count, so ``df`` should be materialized."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow derived table and broadcast it if it is small; otherwise leave it to a shuffle join.

    Spark would also determine the size at runtime, but only after it has started shuffling the large side.
    """
    df = checkpoint(df)
    return broadcast(df) if can_broadcast(df) else df


def find_hot_keys(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the values of ``keys`` with more than ``threshold`` rows, and their counts as ``n_rows``."""
    return (
        rows.groupBy(*keys)
        .agg(expr("count(*) AS n_rows"))
        .where(f"n_rows > {threshold}")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``rows`` to a narrow, materialized ``lookup_df``, broadcasting it if small and salting otherwise."""
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), "left")
    return salted_lookup_join(rows, lookup_df, on, salt_by)


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join potentially skewed ``rows`` to a ``lookup_df`` with one row per join key.

    Rows with a hot key are salted by the SQL expression ``salt_by``, and the lookup row is replicated per
    salt. Other keys are not split. Rows with a null key never match and can go to any partition.
    """
    on = list(on)
    hot_keys = (
        find_hot_keys(rows, on, ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.selectExpr(*on, f"ceil(n_rows / {ROWS_PER_SALT}) AS _salts")
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salted_df = (
        rows.withColumn("_salt", expr(f"xxhash64({salt_by})"))
        .join(salt_counts, on, "left")
        .withColumn(
            "_salt",
            expr(f"if({has_null_key}, _salt, pmod(_salt, coalesce(_salts, 1)))"),
        )
    )
    replicated_df = lookup_df.join(salt_counts, on, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], "left").drop("_salt", "_salts")


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Join each probe row to the latest ``history`` row with the same ``key`` at or before its ``time_col``.

    With ``strict``, the history row must be strictly earlier. Unmatched rows get null history columns.
    Both sides are unioned and forward-filled per key, which avoids the row explosion of a range join.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    combined_df = probes.withColumn("_probe", lit(True)).unionByName(
        history.select(
            key,
            time_col,
            struct(*value_cols).alias("_known"),
            lit(False).alias("_probe"),
        ),
        allowMissingColumns=True,
    )
    window = (
        Window.partitionBy(key)
        .orderBy(time_col, desc("_probe") if strict else asc("_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = combined_df.withColumn(
        "_known", last("_known", ignorenulls=True).over(window)
    )
    return filled_df.where("_probe").select(*probes.columns, "_known.*")
