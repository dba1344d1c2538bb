"""Output formats for ranked screen matches: a one-row watchlist, a symbol list, or CSV files."""

import logging

from pyspark.sql import DataFrame

from barloom.sources.scratch import new_output_path

log = logging.getLogger(__name__)

SYMBOLS_SUFFIX = "-symbols"


def build_watchlist(ranked_df: DataFrame) -> DataFrame:
    """Return one row with the match count and comma-separated symbols in rank order, to paste into a terminal.

    All symbols are collected into one value, so use this on a screen with a limit; ``export_csv`` handles any size.
    """
    sorted_symbols_expr = "sort_array(collect_list(struct(position, symbol))).symbol"
    return ranked_df.selectExpr(
        "count(*) AS n_matches", f"array_join({sorted_symbols_expr}, ', ') AS symbols"
    )


def export_csv(ranked_df: DataFrame, path: str) -> None:
    """Write the matches to a new directory of CSV files, in rank order within and across the files."""
    ranked_df.orderBy("position").write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_screen_results(ranked_df: DataFrame, csv_path: str | None = None) -> str:
    """Write the symbols as text in rank order, log the count and output path, and return that path.

    If ``csv_path`` is set, export the matches there and write the symbols alongside; else use the shared directory.
    """
    if csv_path:
        export_csv(ranked_df, csv_path)
        log.info("matches written to %s", csv_path)
    symbols_path = (
        csv_path or new_output_path(ranked_df.sparkSession, "matches")
    ).rstrip("/") + SYMBOLS_SUFFIX
    ranked_df.orderBy("position").select("symbol").write.text(symbols_path)
    log.info("%d matches, symbols written to %s", ranked_df.count(), symbols_path)
    return symbols_path
