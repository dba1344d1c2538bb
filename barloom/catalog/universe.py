"""The universe of listed securities: one clean, classified row per symbol and listing day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from barloom.catalog import listings
from barloom.functions.symbols import (
    exchange_name,
    security_type,
    strip,
    to_vendor_symbol,
)
from barloom.operators.calendar import newest_day, build_day_index
from barloom.operators.joins import salted_lookup_join
from barloom.sources.scratch import staged

ATTRIBUTES = (
    "source_symbol",
    "name",
    "exchange",
    "is_etf",
    "security_type",
    "market_category",
    "financial_status",
)

# A change in any of these columns starts a new version in the listing history.
TRACKED_COLUMNS = ("name", "exchange", "security_type", "financial_status")


def _candidate_entries(lines: DataFrame) -> DataFrame:
    """Return each cleaned ``entry`` with its normalized ``symbol``, excluding test issues and blank symbols.

    Deduplication keeps the lowest ``precedence`` per date and symbol: nasdaq feed first, then earliest line.
    """
    is_nasdaq = expr("feed = 'nasdaq'")
    entry = struct(
        strip("raw_symbol").alias("source_symbol"),
        strip("security_name").alias("name"),
        when(is_nasdaq, "NASDAQ")
        .otherwise(exchange_name(strip("exchange_code")))
        .alias("exchange"),
        expr("etf <=> 'Y' AS is_etf"),
        when(is_nasdaq, strip("market_category")).alias("market_category"),
        when(is_nasdaq, strip("financial_status")).alias("financial_status"),
    )
    derived_columns = {
        "symbol": to_vendor_symbol("raw_symbol"),
        "entry": entry,
        "precedence": struct(~is_nasdaq, "line_id"),
    }
    return (
        listings.entries(lines)
        .withColumns(derived_columns)
        .where("symbol <> '' AND NOT test_issue <=> 'Y'")
    )


def build_daily_universes(lines: DataFrame) -> DataFrame:
    """Build the universe for each ``file_date`` by deduplicating on symbol and classifying each security."""
    return (
        _candidate_entries(lines)
        .groupBy("file_date", "symbol")
        .agg(expr("min_by(entry, precedence) AS entry"))
        .select("file_date", "symbol", "entry.*")
        .withColumn("security_type", security_type("symbol", "name", col("is_etf")))
        .selectExpr("file_date", "symbol", *ATTRIBUTES)
    )


def build_latest_universe(lines: DataFrame) -> DataFrame:
    """Build the universe for the latest ``file_date``. Older files are not parsed."""
    latest_lines = lines.where(col("file_date") == newest_day(lines, "file_date"))
    return build_daily_universes(latest_lines).drop("file_date")


def find_symbol_collisions(lines: DataFrame) -> DataFrame:
    """Return the entries dropped when deduplicating by date and symbol, alongside the retained entry.

    Most are harmless duplicates. A row with ``differs`` set may be a distinct security.
    """
    dedup_key = ["file_date", "symbol"]
    candidates = staged(
        _candidate_entries(lines).select(
            *dedup_key, "line_id", "feed", "entry", "precedence"
        )
    )
    deduplicated = candidates.groupBy(*dedup_key).agg(
        expr("min_by(struct(line_id, entry), precedence) AS kept"),
        expr("count(*) AS n_claims"),
    )
    return (
        salted_lookup_join(
            candidates, deduplicated.where("n_claims > 1"), dedup_key, salt_by="line_id"
        )
        .where("line_id <> kept.line_id")
        .selectExpr(
            *dedup_key,
            "line_id",
            "feed",
            "entry.source_symbol",
            "entry.name",
            "kept.line_id AS kept_line_id",
            "kept.entry.name AS kept_name",
            "entry <> kept.entry AS differs",
        )
    )


def diff_catalog(securities: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the symbols that merging ``universe`` would add, delist, relist or amend, with the changed ``fields``."""
    changed_fields_sql = ", ".join(
        f"if(stored.{name} <=> listed.{name}, NULL, '{name}')" for name in ATTRIBUTES
    )
    change_type_sql = """CASE WHEN stored IS NULL THEN 'added'
                     WHEN listed IS NULL THEN if(stored.is_active IS FALSE, NULL, 'delisted')
                     WHEN stored.is_active IS NOT TRUE THEN 'relisted'
                     WHEN fields <> '' THEN 'amended' END"""
    return (
        securities.selectExpr("symbol", "struct(*) AS stored")
        .join(universe.selectExpr("symbol", "struct(*) AS listed"), "symbol", "full")
        .selectExpr(
            "*",
            f"if(stored IS NULL OR listed IS NULL, '', concat_ws(', ', {changed_fields_sql})) AS fields",
        )
        .selectExpr(
            "symbol",
            f"{change_type_sql} AS change",
            "fields",
            "stored.name AS old_name",
            "listed.name AS new_name",
        )
        .where("change IS NOT NULL")
    )


def build_scd2_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per symbol and run of listing days with unchanged ``TRACKED_COLUMNS``.

    ``valid_to`` is exclusive, and null for current versions. A version also ends if the symbol misses a listing day.
    """
    window_spec = f"PARTITION BY symbol, {', '.join(TRACKED_COLUMNS)} ORDER BY day_no"
    return (
        build_daily_universes(lines)
        .join(build_day_index(lines, "file_date"), "file_date")
        .selectExpr("*", f"day_no - row_number() OVER ({window_spec}) AS run")
        .groupBy("symbol", *TRACKED_COLUMNS, "run")
        .agg(
            expr("min(file_date) AS valid_from"),
            expr("max_by(next_day, day_no) AS valid_to"),
        )
        .select("symbol", "valid_from", "valid_to", *TRACKED_COLUMNS)
    )


def reclassify(securities: DataFrame) -> DataFrame:
    """Reapply the classification rules and flag securities whose stored type differs or is missing."""
    classified = securities.withColumn(
        "ruled", security_type("symbol", "name", col("is_etf"))
    )
    return classified.selectExpr(
        "symbol", "ruled AS security_type", "NOT ruled <=> security_type AS changed"
    )
