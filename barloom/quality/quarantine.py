"""Validation of landed feed rows before a load."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from barloom.functions.numbers import is_present
from barloom.loading.feeds import is_on_or_before
from barloom.operators.joins import DEFAULT_SALT_EXPR, lookup_join
from barloom.settings import Interval

log = logging.getLogger(__name__)


def validate(
    feed: DataFrame, securities: DataFrame, interval: Interval, as_of: date
) -> DataFrame:
    """Add a rejection ``reason`` column to the feed, null for valid rows.

    Every row is preserved, so frequently polled symbols cannot be pre-aggregated to reduce skew
    in the catalog join.
    """
    reason = (
        when(isnull("symbol"), "no_symbol")
        .when(isnull(interval.time), "no_time")
        .when(~is_present("close"), "no_close")
        .when(~is_on_or_before(interval, as_of), "future")
        .when(isnull("listed"), "unknown_symbol")
        .when(~col("listed"), "inactive_symbol")
    )
    catalog = securities.selectExpr("symbol", "is_active IS TRUE AS listed")
    return lookup_join(feed, catalog, ["symbol"], salt_by=DEFAULT_SALT_EXPR).select(
        *feed.columns, reason.alias("reason")
    )


def quarantine_invalid_rows(
    feed: DataFrame,
    securities: DataFrame,
    interval: Interval,
    as_of: date,
    output_dir: str,
) -> DataFrame:
    """Write the feed in one pass to ``verdict=accepted`` and ``verdict=rejected`` partitions in a new directory.

    Returns the rejected rows read back from the output. Raises ``RuntimeError`` if the accepted
    and rejected row counts do not sum to the feed's row count.
    """
    validated_df = validate(feed, securities, interval, as_of).selectExpr(
        "*", "if(reason IS NULL, 'accepted', 'rejected') AS verdict"
    )
    validated_df.write.partitionBy("verdict").parquet(output_dir)
    written_df = feed.sparkSession.read.schema(validated_df.schema).parquet(output_dir)
    verdicts = written_df.select("verdict").unionByName(
        feed.selectExpr("'landed' AS verdict")
    )
    count_exprs = (
        f"count_if(verdict = '{verdict}')"
        for verdict in ("landed", "accepted", "rejected")
    )
    n_landed, n_accepted, n_rejected = verdicts.selectExpr(*count_exprs).collect()[0]
    if n_accepted + n_rejected != n_landed:
        raise RuntimeError(
            f"{output_dir} holds {n_accepted} accepted and {n_rejected} rejected rows of {n_landed} landed"
        )
    log.info(
        "%s feed: %d rows accepted and %d rejected, in %s",
        interval.name,
        n_accepted,
        n_rejected,
        output_dir,
    )
    return written_df.where("verdict = 'rejected'").drop("verdict")
