"""Predefined catalog queries over a data folder. Queries that modify data run on a copy."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import lineage, listings, universe
from barloom.catalog.update import update_catalog
from barloom.sources.dataset import read_table, securities, create_working_copy
from barloom.sources.scratch import new_output_path, written


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of all landed listing files into string columns."""
    return listings.entries(read_table(spark, data_dir, "listing_lines"))


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines rejected by ``listing_scan``. Each could cause an incorrect delisting."""
    return listings.find_malformed_lines(read_table(spark, data_dir, "listing_lines"))


def listing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing files per feed and day, flagging truncated or undersized feeds."""
    return listings.audit_listing_files(read_table(spark, data_dir, "listing_lines"))


def universe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current universe from the latest listing files: one normalized, classified row per security."""
    return universe.build_latest_universe(read_table(spark, data_dir, "listing_lines"))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries dropped when deduplicating by date and symbol, alongside the retained entry."""
    return universe.find_symbol_collisions(read_table(spark, data_dir, "listing_lines"))


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the catalog update, returning the symbols it would add, delist, relist or amend."""
    return universe.diff_catalog(
        securities(spark, data_dir), universe_snapshot(spark, data_dir)
    )


def universe_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the point-in-time history of listings as a table and return it."""
    history = universe.build_scd2_history(read_table(spark, data_dir, "listing_lines"))
    return written(history, path or new_output_path(spark, "universe-history"))


def update_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest listing files into a stored copy of the catalog and return it."""
    store = create_working_copy(spark, data_dir, "securities")
    update_catalog(store, read_table(spark, data_dir, "listing_lines"))
    return store.read("securities")


def security_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each security by symbol and name, and flag mismatches with the stored type."""
    return universe.reclassify(securities(spark, data_dir))


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each symbol to its current ticker, following any number of ticker changes."""
    return lineage.resolve_current_symbols(securities(spark, data_dir))
