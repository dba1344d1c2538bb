"""Cleaning and rounding of numeric columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_BIGINT_LIMIT = float(2**63)


def double(value: float) -> str:
    """Format ``value`` as a SQL DOUBLE literal; a bare ``0.15`` would be parsed as a DECIMAL."""
    return f"{float(value)!r}D"


def is_present(column: str) -> Column:
    """Check that the value is neither null nor NaN. The vendor uses both for missing data."""
    return expr(f"{column} IS NOT NULL AND NOT isnan({column})")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every price."""
    return expr(f"nanvl({column}, NULL)")


def round_volume(column: str) -> Column:
    """Round a volume to BIGINT using half-even rounding. NaN and out-of-range values become null."""
    limit = double(_BIGINT_LIMIT)
    return expr(
        f"if({column} >= -{limit} AND {column} < {limit}, CAST(rint({column}) AS BIGINT), NULL)"
    )


def round_half_up(value: str, decimals: int) -> Column:
    """Round half up on the binary double, not its decimal string: 1.005 is stored just below the tie and gives 1.0."""
    scale = double(10**decimals)
    return expr(f"round(({value}) * {scale}) / {scale}")


def clamp(value: str, low: float, high: float) -> str:
    """Return SQL that clamps ``value`` to the given bounds. Unlike ``least`` and ``greatest``, it preserves nulls."""
    low_sql, high_sql = double(low), double(high)
    return f"CASE WHEN {value} < {low_sql} THEN {low_sql} WHEN {value} > {high_sql} THEN {high_sql} ELSE {value} END"
