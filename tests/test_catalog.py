"""Test listing file parsing and catalog updates."""

from datetime import date, datetime

from barloom.catalog import lineage, listings, universe
from barloom.catalog.update import update_catalog
from barloom.sources.listing_files import read_listing_files
from tests.support import (
    NASDAQ_HEADER,
    OTHER_HEADER,
    listing_lines,
    security,
    table,
    collect_sorted_tuples,
)

DAY = date(2025, 3, 13)


def make_listing_lines(spark, *entries: str, day: date = DAY):
    return table(
        spark,
        "listing_lines",
        listing_lines(("nasdaq", day, [NASDAQ_HEADER, *entries])),
    )


def test_parses_quoted_and_short_lines_and_flags_malformed_lines(spark):
    # The last two lines are deliberately malformed.
    long_name = 'x|""' * 20_000
    lines = make_listing_lines(
        spark,
        f'A|"{long_name}"|Q',
        "NA",
        ' B |"Blue" Mills||',
        'C|"Open|Q',
        "D|1|2|3|4|5|6",
    )
    assert collect_sorted_tuples(
        listings.entries(lines), "raw_symbol", "security_name", "market_category"
    ) == [
        (" B ", '"Blue" Mills', None),
        ("A", long_name.replace('""', '"'), "Q"),
        ("NA", None, None),
    ]
    assert collect_sorted_tuples(
        listings.find_malformed_lines(lines), "line_id", "fault"
    ) == [(4, "unclosed_quote"), (5, "extra_fields")]


def test_header_applies_across_large_line_id_gaps(spark):
    lines = make_listing_lines(spark, "A|First", "B|Second").selectExpr(
        "line_id * 7000000 AS line_id", "* EXCEPT (line_id)"
    )
    assert collect_sorted_tuples(
        listings.entries(lines), "raw_symbol", "security_name"
    ) == [("A", "First"), ("B", "Second")]


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    files = {
        "nasdaq": [
            NASDAQ_HEADER,
            *(f"S{n % 100}|Entry {n}" for n in range(300)),
            listings.FOOTER,
        ],
        "other": [OTHER_HEADER, "S1|Elsewhere|N|N|N", "T.A|Class A|N|N|N"],
    }
    for feed, file_lines in files.items():
        partition_dir = tmp_path / f"feed={feed}" / f"file_date={DAY}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "listing.txt").write_text("\r\n".join(file_lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")

    lines = read_listing_files(session, str(tmp_path))
    names = dict(
        universe.build_daily_universes(lines).select("symbol", "name").collect()
    )
    assert names == {f"S{n}": f"Entry {n}" for n in range(100)} | {"T-A": "Class A"}
    assert listings.find_suspect_feeds(lines, DAY) == ["other"]


def test_update_adds_renames_delists_and_relists_idempotently(spark, store):
    seen_date = date(2020, 1, 2)
    updated_at = datetime(2020, 1, 2, 22)
    stored = {
        "first_seen": seen_date,
        "last_seen": seen_date,
        "updated_at": updated_at,
        "name": "Stored",
    }
    flags = {
        "RENAMED": True,
        "DELISTED": True,
        "UNSURE": None,
        "BACK": False,
        "LONGGONE": False,
    }
    store.securities.replace(
        table(
            spark,
            "securities",
            [security(s, is_active=f, **stored) for s, f in flags.items()],
        )
    )
    lines = make_listing_lines(spark, "NEW|Fresh", "RENAMED|", "BACK|Returned")
    today = date(2025, 3, 14)
    now = datetime(2025, 3, 14, 6, 30)

    for _ in range(2):
        assert update_catalog(store, lines, today, now) == 3
        assert collect_sorted_tuples(
            store.read("securities"), "symbol", "name", "is_active", *list(stored)[:3]
        ) == [
            ("BACK", "Returned", True, seen_date, today, now),
            ("DELISTED", "Stored", False, seen_date, seen_date, now),
            ("LONGGONE", "Stored", False, seen_date, seen_date, updated_at),
            ("NEW", "Fresh", True, today, today, now),
            ("RENAMED", None, True, seen_date, today, now),
            ("UNSURE", "Stored", False, seen_date, seen_date, now),
        ]


def test_missing_listing_files_do_not_delist_securities(spark, store):
    store.securities.replace(table(spark, "securities", [security("A")]))
    assert update_catalog(store, table(spark, "listing_lines", [])) == 1


def test_resolves_current_symbols_with_skewed_names(spark, many_tasks):
    same_name_df = spark.range(6000).selectExpr(
        "format_string('S%04d', id) AS symbol",
        "'Same Name Inc.' AS name",
        "id % 3 = 2 AS is_active",
        "date_add(DATE '2020-01-01', int(id % 3 * 10)) AS first_seen",
        "date_add(DATE '2020-01-08', int(id % 3 * 10)) AS last_seen",
    )
    changed_df = lineage.resolve_current_symbols(same_name_df).where("n_changes > 0")
    assert collect_sorted_tuples(
        changed_df.groupBy("current_symbol", "n_changes").count()
    ) == [("S0002", 1, 2000), ("S0002", 2, 2000)]
