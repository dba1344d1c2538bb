"""Tests for keyed tables, the store and the scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc, lit, raise_error

from barloom.plans import status
from barloom.settings import DAILY
from barloom.sources import schemas, scratch
from barloom.sources.dataset import read_table
from barloom.sources.journal import Journal
from barloom.sources.store import Layout, Store
from barloom.sources.table import ConcurrentWriteError
from tests.support import (
    count_nodes,
    daily_series,
    table,
    collect_sorted_tuples,
    weekdays,
)

OLD, NEW = date(2023, 5, 1), date(2025, 3, 10)


def bars(spark, symbol: str, closes: dict, **overrides):
    return table(
        spark,
        DAILY.table,
        daily_series(symbol, list(closes.values()), list(closes), **overrides),
    )


def files(store: Store) -> set[Path]:
    return set(Path(store.path).rglob("*"))


def test_upsert_replaces_entire_rows_and_rewrites_only_affected_partitions(
    spark, store
):
    daily = store.bars(DAILY)
    daily.replace(bars(spark, "A", {OLD: 1, NEW: 2}))
    snapshot_df = store.read(DAILY.table)
    first_write = daily.last_write()
    daily.upsert(
        bars(spark, "A", {NEW: 3}, volume=None).unionByName(bars(spark, "B", {NEW: 4}))
    )

    assert collect_sorted_tuples(
        store.read(DAILY.table), "symbol", "close", "volume"
    ) == [
        ("A", 1, 200_000),
        ("A", 3, None),
        ("B", 4, 200_000),
    ]
    assert collect_sorted_tuples(snapshot_df, "close") == [(1,), (2,)]
    assert daily.partitions(written_after=first_write) == ["2025-01-01"]
    assert daily.superseded() == [f"{daily.path}/{first_write}/part=2025-01-01"]


def test_retention_includes_derived_tables_and_ignores_unmanaged_files(spark, store):
    derived = store.table("derived", schemas.build_struct(id=schemas.BIGINT), ["id"])
    derived.upsert(spark.range(1))
    first_write = derived.last_write()
    derived.upsert(spark.range(2))
    spark.range(1).write.parquet(f"{store.path}/daily_feed.parquet")
    assert store.superseded() == [f"{derived.path}/{first_write}"]


def test_failed_write_is_not_visible_and_does_not_block_later_writes(spark, store):
    daily = store.bars(DAILY)
    daily.replace(bars(spark, "A", {NEW: 1}))
    with pytest.raises(SparkRuntimeException):
        daily.replace(
            store.read(DAILY.table).withColumn("close", raise_error("symbol"))
        )
    bars(spark, "A", {NEW: 9}).write.parquet(
        f"{daily.path}/00000007-some/part=2025-01-01"
    )
    assert collect_sorted_tuples(daily.read(), "close") == [(1,)]

    daily.upsert(bars(spark, "B", {NEW: 2}))
    assert collect_sorted_tuples(daily.read(), "close") == [(1,), (2,)]
    assert f"{daily.path}/00000007-some" in daily.superseded()


def test_legacy_table_without_journal_preserves_rows(spark, store):
    legacy_path = Path(store.bars(DAILY).path, "00000001-5be1a0c4-full")
    bars(spark, "A", {OLD: 1}).write.parquet(f"{legacy_path}/part=2023-01-01")
    (legacy_path / "_COMPLETE").touch()
    store.initialize()
    store.bars(DAILY).upsert(bars(spark, "A", {NEW: 2}))
    assert (
        collect_sorted_tuples(store.read(DAILY.table), "close") == [(1,), (2,)]
        and store.superseded() == []
    )


def test_upsert_keeps_existing_row_with_higher_precedence(spark, store):
    daily = store.bars(DAILY)
    for seq in (5, 3):
        daily.upsert(
            bars(spark, "A", {NEW: seq}).withColumn("seq", lit(seq)), prefer=desc("seq")
        )
    assert collect_sorted_tuples(daily.read(), "close") == [(5,)]


@pytest.mark.parametrize("rewrite_share", [0, 100], ids=["large", "small"])
@pytest.mark.parametrize(
    ("by_seq", "closes"), [(False, [1, 2, 2, 2]), (True, [1, 2, 1, 2])]
)
def test_small_and_large_upserts_store_the_same_rows(
    spark, store, monkeypatch, rewrite_share, by_seq, closes
):
    def make_batch(close: int, **seq_by_symbol: int):
        rows = [(symbol, NEW, close, seq) for symbol, seq in seq_by_symbol.items()]
        return spark.createDataFrame(
            rows, "symbol string, date date, close int, seq long"
        )

    monkeypatch.setattr("barloom.sources.table.REWRITE_SHARE", rewrite_share)
    daily = store.bars(DAILY)
    daily.upsert(make_batch(1, A=5, B=5, C=5))
    assert daily.upsert(
        make_batch(2, B=6, C=4, D=1), desc("seq") if by_seq else None
    ) == {"2025-01-01"}
    assert collect_sorted_tuples(daily.read(), "symbol", "close") == list(
        zip("ABCD", closes)
    )


def test_sparse_upsert_writes_only_changed_rows_and_compaction_preserves_data(
    spark, store
):
    days, daily = weekdays(2600), store.bars(DAILY)
    daily.replace(bars(spark, "A", dict.fromkeys(days, 1)))
    daily.upsert(bars(spark, "A", dict.fromkeys(days[::260], 2)))
    assert spark.read.parquet(f"{daily.path}/{daily.last_write()}").count() == 10
    assert count_nodes(daily.read(), "Exchange") == 0 and daily.superseded() == []

    daily.upsert(bars(spark, "A", {days[0]: 3, date(2030, 1, 2): 4}, volume=None))
    expected = {day: (day, 2 if day in days[::260] else 1, 200_000) for day in days}
    expected |= {days[0]: (days[0], 3, None), None: (date(2030, 1, 2), 4, None)}
    assert collect_sorted_tuples(daily.read(), "date", "close", "volume") == list(
        expected.values()
    )
    assert len(daily.compact()) == 10 and daily.compact() == []
    assert collect_sorted_tuples(daily.read(), "date", "close", "volume") == list(
        expected.values()
    )
    assert count_nodes(daily.read(), "BroadcastHashJoin") == 0


def test_excess_deltas_are_merged_without_rewriting_base_files(
    spark, store, monkeypatch, many_tasks
):
    monkeypatch.setattr("barloom.sources.table.MAX_DELTAS", 2)
    days = weekdays(200, date(2024, 12, 2))
    daily = store.bars(DAILY)
    daily.replace(bars(spark, "A", dict.fromkeys(days, 0)))
    base_files = set(daily.read().inputFiles())
    for close in range(1, 6):
        daily.upsert(bars(spark, "A", {days[0]: close, days[close]: close}))
    assert collect_sorted_tuples(
        daily.read().where("close > 0"), "date", "close"
    ) == list(zip(days, [5, 1, 2, 3, 4, 5]))
    assert (
        base_files < set(daily.read().inputFiles())
        and len(daily.read().inputFiles()) <= len(base_files) + 2
    )


@pytest.mark.parametrize("broadcast_rows", [3, 1000], ids=["shuffled", "broadcast"])
def test_large_micro_batches_write_deltas_and_small_batch_compacts_them(
    spark, store, monkeypatch, broadcast_rows
):
    def make_batch(close: int, **seq_by_symbol: int | None):
        rows = [(symbol, NEW, close, seq) for symbol, seq in seq_by_symbol.items()]
        return spark.createDataFrame(
            rows, "symbol string, date date, close int, seq long"
        )

    monkeypatch.setattr("barloom.operators.joins.BROADCAST_ROWS", broadcast_rows)
    daily = store.bars(DAILY)
    daily.replace(make_batch(0, A=None, B=9, C=5, D=None, E=9, F=1))
    base_files = set(daily.read().inputFiles())
    daily.upsert(make_batch(1, E=None))
    daily.upsert_newer(make_batch(2, A=7, B=7, C=5, G=7), "seq")
    daily.upsert_newer(make_batch(3, A=6, E=2, F=None, G=8), "seq")
    assert collect_sorted_tuples(daily.read(), "symbol", "close") == list(
        zip("ABCDEFG", [2, 0, 2, 0, 3, 0, 3])
    )
    assert base_files < set(daily.read().inputFiles())

    daily.upsert_newer(make_batch(4, D=1), "seq")
    assert collect_sorted_tuples(daily.read(), "symbol", "close") == list(
        zip("ABCDEFG", [2, 0, 2, 4, 3, 0, 3])
    )
    assert daily.compact() == []


def test_exactly_one_concurrent_writer_claims_a_journal_version(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        claim_results = list(
            pool.map(
                lambda writer_id: Journal(spark, str(tmp_path)).claim(
                    1, str(writer_id)
                ),
                range(8),
            )
        )
    assert sum(claim_results) == 1 and Journal(spark, str(tmp_path)).latest() == str(
        claim_results.index(True)
    )


def test_concurrent_commit_after_conflict_check_is_not_lost(spark, store, monkeypatch):
    daily = store.bars(DAILY)
    concurrent_writer = Store(spark, store.path).bars(DAILY)
    original_claim = daily._journal.claim

    def claim_after_concurrent_upsert(*args):
        concurrent_writer.upsert(bars(spark, "B", {NEW: 2}))
        return original_claim(*args)

    monkeypatch.setattr(daily._journal, "claim", claim_after_concurrent_upsert)
    for write in (daily.upsert, daily.replace):
        with pytest.raises(ConcurrentWriteError):
            write(bars(spark, "A", {NEW: 1}))
    assert collect_sorted_tuples(daily.read(), "symbol") == [("B",)]


def test_small_upserts_do_not_accumulate_small_files(spark, store):
    for symbol in "ABC":
        store.bars(DAILY).upsert(bars(spark, symbol, {NEW: 1}))
    assert len(store.read(DAILY.table).inputFiles()) == 1


def test_conflicting_upsert_fails_without_overwriting_concurrent_commit(
    spark, store, monkeypatch
):
    daily = store.bars(DAILY)
    concurrent_writer = Store(spark, store.path).bars(DAILY)
    original_write = daily._write

    def write_after_concurrent_upsert(*args):
        concurrent_writer.upsert(bars(spark, "B", {NEW: 2}))
        return original_write(*args)

    monkeypatch.setattr(daily, "_write", write_after_concurrent_upsert)
    with pytest.raises(ConcurrentWriteError):
        daily.upsert(bars(spark, "A", {NEW: 1}))
    daily.upsert(bars(spark, "A", {OLD: 3}))
    assert collect_sorted_tuples(daily.read(), "symbol", "close") == [
        ("A", 3),
        ("B", 2),
    ]


def test_replace_file_count_is_independent_of_input_partition_count(spark, store):
    df = spark.range(0, 400, 1, 20).selectExpr(
        "string(id) AS symbol", "make_date(2020 + id % 4, 1, 2) AS date"
    )
    store.bars(DAILY).replace(df)
    assert len(store.read(DAILY.table).inputFiles()) == 4


def test_layout_is_persisted_and_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    layout = Layout("month", "week", buckets=4)
    rows = [
        bar for symbol in "ABCDEFGH" for bar in daily_series(symbol, [1, 2], [OLD, NEW])
    ]
    Store(spark, str(tmp_path), layout).bars(DAILY).replace(
        table(spark, DAILY.table, rows)
    )

    daily = Store(spark, str(tmp_path)).bars(DAILY)
    first_write = daily.last_write()
    daily.upsert(bars(spark, "A", {OLD: 7}))
    (rewritten_partition,) = daily.partitions(written_after=first_write)
    assert rewritten_partition.startswith("2023-05-01_")
    assert (
        daily.read().count()
        == len(rows)
        > 2 * daily.read([rewritten_partition]).count()
    )
    with pytest.raises(ValueError, match="month-week-4"):
        Store(spark, str(tmp_path), Layout())


def test_missing_store_tables_read_as_empty_but_missing_feeds_raise(spark, tmp_path):
    assert collect_sorted_tuples(
        status.get_store_counts(Store(spark, str(tmp_path)).read), "metric", "n"
    ) == [
        ("active_securities", 0),
        ("daily_rows", 0),
        ("hourly_rows", 0),
    ]
    assert read_table(spark, str(tmp_path), "fetch_failures").isEmpty()
    for data_dir, table_name in (
        (tmp_path, "daily_feed"),
        (tmp_path / "mistyped", "securities"),
    ):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            read_table(spark, str(data_dir), table_name)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        scratch.shared_folder(
            make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session({}))
