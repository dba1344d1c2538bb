"""Test line deduplication on hand-computed cases and against a SQL reference on the full corpus."""

from barloom.llm import check_sql, queries
from barloom.llm.lines import drop_duplicate_lines
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, sql_rows, sorted_rows

NOTICE = "All rights reserved"


def cleaned(spark, rows, **options):
    result = drop_duplicate_lines(documents(spark, rows), **options)
    return sorted_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )


def test_line_dedup_matches_sql_without_arrow_udfs(spark, corpus_dir):
    result = queries.line_dedup(spark, corpus_dir)
    assert sorted_rows(result.collect()) == sql_rows(
        corpus_dir, check_sql.DEDUPLICATED_LINES
    )
    assert "Arrow" not in result._jdf.queryExecution().executedPlan().toString()


def test_keeps_duplicate_line_only_for_smallest_doc_id(spark, many_tasks):
    rows = [
        (2, f"own line of two\n \t{NOTICE.upper()}\v\r\nshort one\nÉtude numéro un"),
        (1, f"{NOTICE}\nshort one\n{NOTICE}\nétude numéro un\n"),
        (3, f"{NOTICE}\nétude NUMéRO un"),
        (4, f" {NOTICE}\n🙂🙂🙂🙂🙂🙂🙂🙂🙂\n0123456789"),
        (5, "🙂🙂🙂🙂🙂🙂🙂🙂🙂\n0123456789"),
    ]
    assert cleaned(spark, rows) == [
        (1, rows[1][1], 5, 0),
        (2, "own line of two\nshort one\nÉtude numéro un", 4, 1),
        (3, "", 2, 2),
        (4, rows[3][1], 3, 0),
        (5, "🙂🙂🙂🙂🙂🙂🙂🙂🙂", 2, 1),
    ]


def test_min_docs_counts_documents_and_keep_first_can_be_disabled(spark):
    rows = [
        (1, f"{NOTICE}\nonly in two texts\nonly in two texts"),
        (2, f"only in two texts\n{NOTICE}"),
        (3, NOTICE),
    ]
    assert [row[3] for row in cleaned(spark, rows, min_docs=3, keep_first=False)] == [
        1,
        1,
        1,
    ]


def test_handles_nulls_duplicate_rows_and_long_text(spark):
    long_text = "\n".join(f"line number {number}\n{NOTICE}" for number in range(50_000))
    rows = [(1, NOTICE), (1, NOTICE), (2, None), (3, ""), (None, NOTICE)]
    rows += [(4, f"a\n{NOTICE}"), (4, "b\nc"), (5, long_text)]
    expected = [(1, NOTICE, 1, 0)] * 2 + [
        (2, "", 1, 0),
        (3, "", 1, 0),
        (4, "a", 2, 1),
        (4, "b\nc", 2, 0),
    ]
    expected += [
        (5, long_text.replace(f"\n{NOTICE}", ""), 100_000, 50_000),
        (None, "", 1, 1),
    ]
    assert cleaned(spark, rows) == expected


def test_preserves_extra_columns_and_handles_empty_input(spark):
    result = drop_duplicate_lines(
        documents(spark, [(1, NOTICE), (2, NOTICE)], clashing=True), counts=False
    )
    assert sorted_rows(result.collect()) == [
        (1, NOTICE, *["mine"] * len(CONFLICTING_COLUMNS)),
        (2, "", *["mine"] * len(CONFLICTING_COLUMNS)),
    ]
    assert cleaned(spark, []) == []
