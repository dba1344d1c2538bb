"""Predefined data-quality queries over a data directory. Queries that modify tables use a working copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barloom.operators.stacking import union_intervals
from barloom.quality import adjustments, audits, gaps, quarantine
from barloom.settings import AS_OF, DAILY, Interval
from barloom.sources.dataset import (
    daily_bars,
    hourly_bars,
    read_table,
    securities,
    create_working_copy,
)
from barloom.sources.scratch import new_output_path


def feed_quarantine(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, path: str | None = None
) -> DataFrame:
    """Split both feeds into accepted and quarantined rows, and return the latter with reasons and row counts."""
    output_dir = path or new_output_path(spark, "validated-feeds")
    catalog = securities(spark, data_dir)

    def quarantine_interval(interval: Interval) -> DataFrame:
        feed = read_table(spark, data_dir, interval.feed)
        rejected_df = quarantine.quarantine_invalid_rows(
            feed, catalog, interval, as_of, f"{output_dir}/{interval.name}"
        )
        return rejected_df.groupBy("seq", "symbol", "reason").agg(
            expr("count(*) AS copies")
        )

    return union_intervals(quarantine_interval)


def feed_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of symbols and bars, per download date and overall."""
    return audits.summarize_downloads(read_table(spark, data_dir, DAILY.feed))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing trading days within each symbol's daily history."""
    return gaps.find(daily_bars(spark, data_dir))


def gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill interior gaps in the daily table from the landed feed, and return the inserted bars."""
    return gaps.fill_gaps(
        create_working_copy(spark, data_dir, DAILY.table),
        read_table(spark, data_dir, DAILY.feed),
    )


def stale_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose stored adjusted closes predate a split or dividend and need a full reload."""
    return adjustments.find_stale_symbols(
        daily_bars(spark, data_dir), read_table(spark, data_dir, DAILY.feed)
    )


def restate_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale stale adjusted closes without downloading their history again, and return the changed bars."""
    return adjustments.restate_adjusted_closes(
        create_working_copy(spark, data_dir, DAILY.table),
        read_table(spark, data_dir, DAILY.feed),
    )


def implied_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends from changes in the adjustment factor."""
    return adjustments.infer_corporate_actions(daily_bars(spark, data_dir))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily and hourly bars that violate basic price and volume rules."""
    return union_intervals(
        lambda interval: audits.find_rule_violations(
            read_table(spark, data_dir, interval.table), interval
        )
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog, load log and bars to flag symbols that are missing, stale or wrongly marked complete."""
    catalog = securities(spark, data_dir)
    load_log = read_table(spark, data_dir, "load_log")

    def audit_interval(interval: Interval) -> DataFrame:
        return audits.audit_coverage(
            catalog, load_log, read_table(spark, data_dir, interval.table), interval
        )

    return union_intervals(audit_interval).selectExpr("symbol", "* EXCEPT (symbol)")


def hourly_daily_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly bars by session and reconcile them with the stored daily bars."""
    return audits.reconcile_sessions(
        hourly_bars(spark, data_dir), daily_bars(spark, data_dir)
    )
