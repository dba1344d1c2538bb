"""Test the CLI end to end, from the initial load to screening."""

import csv
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from barloom import cli
from tests.support import (
    NASDAQ_HEADER,
    feed_row,
    listing_lines,
    collect_sorted_tuples,
    weekdays,
    write_dataset,
)

TODAY = date(2025, 3, 13)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    """Load a store as of two days before ``TODAY`` and return the store and landing paths.

    OLD already matches the screen; YOUNG matches only once today's bars are loaded.
    """
    root = tmp_path_factory.mktemp("cli")
    bars = [
        (symbol, day, float(price))
        for symbol, count in (("OLD", 400), ("YOUNG", 312))
        for day, price in zip(weekdays(count, TODAY), np.linspace(10, 100, count))
    ]
    landing = write_dataset(
        root / "landing",
        listing_lines=listing_lines(
            ("nasdaq", TODAY, [NASDAQ_HEADER, "OLD|Old Inc.", "YOUNG|Young Inc."])
        ),
        daily_feed=[
            feed_row(seq, *bar, adj_close=bar[2], volume=2e5)
            for seq, bar in enumerate(bars)
        ],
    )
    cli.main(
        [
            "first-run",
            str(root / "store"),
            "--landing",
            landing,
            "--as-of",
            "2025-03-11",
        ]
    )
    return str(root / "store"), landing


def test_nightly_rerun_flags_same_new_matches_and_keeps_indicators_current(
    folders, capsys
):
    store, landing = folders
    cli.main(["update-indicators", store])
    for attempt in (1, 2):
        cli.main(["nightly", store, "--landing", landing, "--as-of", str(TODAY)])
        (report,) = Path(store, "reports", str(TODAY), f"matches-{attempt}").glob(
            "*.csv"
        )
        rows = csv.DictReader(report.read_text().splitlines())
        assert [(row["symbol"], row["is_new"]) for row in rows] == [
            ("YOUNG", "true"),
            ("OLD", "false"),
        ]
    cli.main(["sql", store, "SELECT concat('until ', max(date)) FROM indicators_daily"])
    assert f"until {TODAY}" in capsys.readouterr().out


def test_read_commands_print_results(folders, capsys):
    store, _ = folders
    expected = {
        ("status", store): "v_indicators_daily, v_ema_daily",
        (
            "screen",
            store,
            "--months",
            "3",
            "--any-type",
            "--min-slope",
            "5",
        ): "Old Inc.",
        ("chart", store, "old", "--start", "2025-03-10"): "2025-03-11",
        ("chart", store, "young", "--years", "5000"): "YOUNG",
        (
            "sql",
            store,
            "SELECT max(rsi_14) AS top FROM v_indicators_daily JOIN securities USING (symbol)",
        ): "100.0",
    }
    for arguments, text in expected.items():
        cli.main(arguments)
        assert text in capsys.readouterr().out


def test_predefined_query_runs_on_store(spark, folders, tmp_path):
    cli.main(
        ["query", folders[0], "security_classify", "--out", str(tmp_path / "types")]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "types"))) == [
        ("OLD", "stock", False),
        ("YOUNG", "stock", False),
    ]


def test_keep_in_sets_output_path_and_rejects_read_only_queries(
    spark, folders, tmp_path
):
    cli.main(
        [
            "query",
            folders[1],
            "universe_history",
            "--keep-in",
            str(tmp_path / "history"),
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "history")), "symbol"
    ) == [("OLD",), ("YOUNG",)]
    with pytest.raises(SystemExit, match="writes nothing"):
        cli.main(
            [
                "query",
                folders[0],
                "market_breadth",
                "--keep-in",
                str(tmp_path / "unused"),
            ]
        )


def test_saved_settings_apply_to_all_commands(folders, tmp_path, capsys):
    store = str(tmp_path / "store")
    cli.main(["init", store, "--import-from", folders[0]])
    cli.main(["update-indicators", store])
    cli.main(["settings", store, "--rsi", "7", "--roc", "10,60"])
    paths_before = set(Path(store).rglob("*"))
    cli.main(["settings", store, "--rsi", "7"])
    cli.main(["compact", store])
    assert set(Path(store).rglob("*")) == paths_before

    capsys.readouterr()
    for command, *arguments in (
        ["sql", "FROM v_indicators_daily"],
        ["sql", "FROM indicators_daily"],
        ["chart", "old"],
    ):
        cli.main([command, store, *arguments, "--rows", "1"])
        output = capsys.readouterr().out
        assert (
            "rsi_7" in output
            and "roc_10" in output
            and "100.0" in output
            and "rsi_14" not in output
        )
    cli.main(["status", store])
    assert "rsi=7" in capsys.readouterr().out


def test_invalid_or_suspect_input_exits_with_error_message(folders):
    store, landing = folders
    with pytest.raises(SystemExit, match="NOBODY has no daily bars"):
        cli.main(["chart", store, "nobody"])
    for command in ("update-universe", "nightly"):
        with pytest.raises(SystemExit, match="cut off"):
            cli.main([command, store, "--landing", landing, "--refuse-suspect"])
    with pytest.raises(SystemExit, match="no store at"):
        cli.main(["refresh", f"{store}-mistyped", "daily", "--landing", landing])


def test_rejects_out_of_range_arguments_before_execution(capsys):
    with pytest.raises(SystemExit):
        cli.main(["screen", "anywhere", "--limit", "-1"])
    assert "--limit: must be at least 0" in capsys.readouterr().err
