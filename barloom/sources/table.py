"""A keyed, merge-on-read Parquet table whose upsert cost is roughly proportional to batch size.

Parquet has no MERGE, and a job that overwrites its own input loses rows if it fails partway, so
existing files are immutable. Each write creates a new folder, then commits it atomically by
claiming the next version in the table's journal::

    ohlcv_daily/00000001-5be1a0c4-full/part=2024-01-01/    base
    ohlcv_daily/00000001-5be1a0c4-full/part=2025-01-01/    superseded
    ohlcv_daily/00000002-93d07f2e-some/part=2025-01-01/    base
    ohlcv_daily/00000003-07c3d911-delta/part=2024-01-01/   delta rows that override the base

Uncommitted writes are invisible, and a DataFrame is a snapshot of the table at the time it was read.
Each partition supports one writer at a time. This module never deletes files; see ``Table.superseded``.
"""

import json
import sys
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import chain, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc,
    desc_nulls_last,
    expr,
    lag,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from barloom.operators import joins
from barloom.operators.series import spread
from barloom.sources import changes, folders
from barloom.sources.journal import Journal
from barloom.sources.schemas import conform_to_schema, empty
from barloom.sources.scratch import cached

# An upsert rewrites its partitions only once delta rows plus incoming rows reach this fraction of the base rows.
REWRITE_SHARE = 0.25
# Maximum number of deltas per partition. They are merged into one rather than exceeding this limit.
MAX_DELTAS = 16

_PART, _ONLY_PART = "part", "all"
_FULL = "full"
_SOME = "some"
_DELTA = "delta"
_MERGED = "merged"
# Number of a partition's existing layers retained by each kind of write (None retains all).
_LAYERS_KEPT = {_FULL: 0, _SOME: 0, _MERGED: 1, _DELTA: None}


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because another job committed to the same partition first."""


class _Commit(NamedTuple):
    """A write's folder and partitions. For deltas, ``rows`` holds an upper bound on each partition's row count."""

    folder: str
    rows: dict[str, int]
    longest_series: int = 0

    @property
    def kind(self) -> str:
        return self.folder.rpartition("-")[2]


class _Layer(NamedTuple):
    path: str
    rows: int


# Maps each partition to its stack of layers: the base followed by its deltas, oldest first.
_Layers = dict[str, list[_Layer]]


class Table:
    """A Parquet table whose rows are unique by ``key``.

    ``partition`` is a SQL expression over the key with low, bounded cardinality, such as the year of a date.
    If a ``series`` column is given, each write records the maximum row count for any one of its values.
    ``merge_by`` is an optional subset of the key with few rows per value. Large deltas are merged with
    their bases by shuffling on those columns, so readers that group by them avoid a second shuffle.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: str | None = None,
        series: str | None = None,
        merge_by: Sequence[str] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition = partition
        self.series = series
        self.merge_by = list(merge_by or key)
        self.options = dict(options or {})
        self._journal = Journal(spark, f"{path}/_commits")

    def last_write(self) -> str:
        """Return the folder name of the latest commit, or "" if the table does not exist."""
        return next((commit.folder for commit in self._commits()), "")

    def exists(self) -> bool:
        return bool(self._commits())

    def read(
        self, partitions: Collection[str] | None = None, file_test: str | None = None
    ) -> DataFrame:
        """Read a snapshot of all or the given partitions. A missing table reads as empty, a missing column as null.

        ``file_test`` is a SQL predicate that relates the key to ``_metadata.file_path`` and must hold for
        every row. When a query filters on a specific key, Spark prunes the files that fail the predicate.
        """
        return self._scan(self._layers(partitions), file_test)

    def partitions(self, written_after: str = "") -> list[str]:
        """List non-empty partitions as strings, optionally only those changed since a ``last_write`` value."""
        return sorted(
            {
                part
                for commit in self._commits_after(written_after)
                for part in commit.rows
            }
        )

    def replaced_after(self, folder: str) -> bool:
        """Return whether the table was fully rewritten since ``folder``, a ``last_write`` value.

        If so, rows may have been deleted. Upserts alone never delete rows.
        """
        return any(commit.kind == _FULL for commit in self._commits_after(folder))

    def longest_series(self) -> int:
        """Return an upper bound on the row count of any one ``series``, using only the journal."""
        active_folders = {
            layer.path.split("/")[-2]
            for layers in self._layers().values()
            for layer in layers
        }
        return sum(
            commit.longest_series
            for commit in self._commits()
            if commit.folder in active_folders
        )

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by target partition."""
        return dict(rows.groupBy(self._part().cast("string")).count().collect())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            folder = self._next_folder(_FULL)
            empty(self.spark, self.schema).write.parquet(f"{self.path}/{folder}")
            self._journal.claim(1, json.dumps(_Commit(folder, {})))

    def add_missing_columns(self) -> None:
        """Rewrite the table if its base files lack a declared column, filling the missing values with nulls."""
        paths = (layers[0].path for layers in self._layers().values())
        if any(
            set(self.schema.names) - set(self.spark.read.parquet(path).columns)
            for path in paths
        ):
            self.replace(self.read())

    def replace(self, rows: DataFrame, *, shuffle: bool = True) -> None:
        """Overwrite the table with ``rows``, which must be unique by key.

        With ``shuffle=False``, each task writes a file to every partition it has rows for.
        """
        snapshot = self._layers()
        prepared_df = self._placed(rows)
        self._commit(
            self._write(self._gathered(prepared_df) if shuffle else prepared_df, _FULL),
            snapshot,
        )

    def upsert(self, rows: DataFrame, prefer: Column | None = None) -> set[str]:
        """Upsert ``rows``, which must be unique by key. A match overwrites every column, even with nulls.

        If the sort order ``prefer`` is given, a stored row is kept when it sorts before the incoming row.
        Returns the affected partitions. If another job has concurrently written to any of them,
        raises ``ConcurrentWriteError`` and leaves the table unchanged.
        """
        with cached(rows):
            return self._upsert(rows, prefer)

    def upsert_newer(self, rows: DataFrame, version_col: str) -> set[str]:
        """Upsert a streaming micro-batch, keeping stored rows that have a higher value in ``version_col``.

        A stream processing a backlog produces consecutive large batches, each of which would rewrite the
        previous one's output. To avoid this write amplification, they are also written as deltas, up to
        ``MAX_DELTAS``. The next small batch or ``compact`` call compacts them together.
        """
        with cached(rows):
            return self._upsert(rows, desc_nulls_last(version_col), version_col)

    def compact(self) -> list[str]:
        """Merge deltas into their bases without changing the table's contents. Return the compacted partitions."""
        snapshot = {
            part: layers for part, layers in self._layers().items() if len(layers) > 1
        }
        if snapshot:
            folder = self._write(
                self._ranged(self._placed(self._scan(snapshot))), _SOME
            )
            self._commit(folder, snapshot, dict.fromkeys(snapshot, 0))
        return sorted(snapshot)

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer use, for a retention job to delete between loads."""
        live_commits = {commit.folder: commit for commit in self._commits()}
        last_write = self.last_write()
        active_paths = {
            layer.path for layers in self._layers().values() for layer in layers
        }
        stale_paths = []
        for folder in self._writes():
            paths = (
                {self._folder_of(folder, part) for part in live_commits[folder].rows}
                if folder in live_commits
                else set()
            )
            if paths & active_paths or (
                folder in live_commits and folder.endswith(_FULL)
            ):
                stale_paths += sorted(paths - active_paths)
            elif folder < last_write:
                stale_paths.append(f"{self.path}/{folder}")
        return stale_paths

    def _part(self) -> Column:
        return expr(self.partition) if self.partition else lit(_ONLY_PART)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.schema).withColumn(_PART, self._part())

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so that each partition's task count scales with its size."""
        return df.hint("rebalance", _PART) if self.partition else df

    def _ranged(self, df: DataFrame) -> DataFrame:
        """Range-partition to balance tasks despite skew and enable file skipping for single-symbol queries."""
        return df.repartitionByRange(_PART, *self.key) if self.partition else df

    def _upsert(
        self, rows: DataFrame, prefer: Column | None, version_col: str | None = None
    ) -> set[str]:
        row_counts = self.partitions_of(rows)
        if not row_counts:
            return set()
        snapshot = self._layers(row_counts)
        incoming_df = self._placed(rows)
        count = sum(row_counts.values())
        rewrite_threshold = (
            REWRITE_SHARE * self._bases(snapshot.values()).count() if snapshot else 0
        )
        can_defer_rewrite = (
            version_col and snapshot and max(map(len, snapshot.values())) <= MAX_DELTAS
        )
        if can_defer_rewrite and (
            count >= rewrite_threshold or count > joins.BROADCAST_ROWS
        ):
            self._commit(
                self._write(
                    self._not_older(snapshot, incoming_df, version_col), _DELTA
                ),
                snapshot,
                row_counts,
            )
        elif count + _count_delta_rows(snapshot.values()) >= rewrite_threshold:
            self._commit(
                self._rewrite(snapshot, incoming_df, prefer), snapshot, row_counts
            )
        else:
            if prefer is not None:
                incoming_df = self._unbeaten(
                    incoming_df, count, self._scan(snapshot), prefer
                )
            self._add_delta(snapshot, incoming_df, row_counts)
        return set(row_counts)

    def _not_older(
        self, snapshot: _Layers, incoming_df: DataFrame, version_col: str
    ) -> DataFrame:
        """Drop incoming rows older than the stored version, using one shuffle with the stored keys and versions."""
        versions_df = self._layered(list(snapshot.values())).select(
            self._part().alias(_PART), *self.key, version_col, "_layer"
        )
        stored_df = versions_df.where(f"_layer > 0 OR {version_col} IS NOT NULL")
        combined_df = self._ranged(
            incoming_df.unionByName(stored_df, allowMissingColumns=True)
        )
        stored_version = lag(version_col).over(
            Window.partitionBy(_PART, *self.key).orderBy(asc_nulls_last("_layer"))
        )
        updates_df = combined_df.withColumn("_held", stored_version).where(
            f"_layer IS NULL AND (_held IS NULL OR {version_col} >= _held)"
        )
        return updates_df.drop("_layer", "_held")

    def _rewrite(
        self, snapshot: _Layers, incoming_df: DataFrame, prefer: Column | None
    ) -> str:
        """Merge the incoming rows with ``snapshot`` in one shuffle and write the result as new base files."""
        merged_df = self._ranged(incoming_df)
        if snapshot:
            merged_df = self._first(
                self._ranged(
                    _union_with_stored_flag(
                        self._placed(self._scan(snapshot)), incoming_df
                    )
                ),
                prefer,
                "_stored",
            )
        return self._write(
            merged_df.drop("_stored"), _SOME if self.partition else _FULL
        )

    def _unbeaten(
        self, incoming_df: DataFrame, count: int, stored_df: DataFrame, prefer: Column
    ) -> DataFrame:
        """Drop incoming rows whose stored row sorts earlier by ``prefer``. Reads only the key and sort columns."""
        matched_df = self._placed(
            stored_df.join(
                _broadcast_if_small(incoming_df.select(*self.key), count),
                self.key,
                "left_semi",
            )
        )
        retained_keys_df = (
            self._first(
                _union_with_stored_flag(matched_df, incoming_df), prefer, "_stored"
            )
            .where("_stored")
            .select(*self.key)
        )
        return incoming_df.join(
            _broadcast_if_small(retained_keys_df, count), self.key, "left_anti"
        )

    def _add_delta(
        self, snapshot: _Layers, incoming_df: DataFrame, row_counts: dict[str, int]
    ) -> None:
        kind = _DELTA
        if max(map(len, snapshot.values())) > MAX_DELTAS:
            deltas_df = self._placed(self._newest_deltas(list(snapshot.values())))
            kind = _MERGED
            incoming_df = self._first(
                _union_with_stored_flag(deltas_df, incoming_df), "_stored"
            ).drop("_stored")
            row_counts = {
                part: count + _count_delta_rows([snapshot.get(part, [])])
                for part, count in row_counts.items()
            }
        self._commit(
            self._write(self._gathered(incoming_df), kind), snapshot, row_counts
        )

    def _first(self, rows: DataFrame, *order_by: Column | str | None) -> DataFrame:
        """Deduplicate by key, keeping the first row according to ``order_by``."""
        key_window = Window.partitionBy(*[_PART] * (_PART in rows.columns), *self.key)
        rank = row_number().over(
            key_window.orderBy(*(column for column in order_by if column is not None))
        )
        return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")

    def _write(self, df: DataFrame, kind: str) -> str:
        """Write ``df`` to a new folder, which is invisible to readers until it is committed."""
        folder = self._next_folder(kind)
        writer = df.sortWithinPartitions(_PART, *self.key).write.options(**self.options)
        writer.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        return folder

    def _commit(
        self,
        folder: str,
        snapshot: _Layers,
        row_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Commit ``folder`` if the partitions in ``row_counts`` (all by default) still match ``snapshot``.

        Uses optimistic concurrency control: it checks for conflicts at one journal version and claims the
        next, so no other write can commit in between.
        """
        parts = self._parts_in(folder)
        max_series_length = 0
        if self.series and parts:
            lengths_df = (
                self._files([self._folder_of(folder, part) for part in parts])
                .groupBy(self.series)
                .count()
            )
            max_series_length = lengths_df.agg(F.max("count")).first()[0]
        entry = json.dumps(
            _Commit(
                folder,
                {part: row_counts[part] if row_counts else 0 for part in parts},
                max_series_length,
            )
        )
        while True:
            version = self._journal.version()
            if self._layers(row_counts, version) != snapshot:
                raise ConcurrentWriteError(
                    f"another job wrote to {self.path} during this write; run it again"
                )
            if self._journal.claim(version + 1, entry):
                return changes.notify_listeners(self.spark, self.path)

    def _writes(self) -> list[str]:
        """List all write folders, including incomplete and uncommitted ones."""
        return [
            name
            for name in folders.list_children(self.spark, self.path)
            if name.endswith(tuple(_LAYERS_KEPT))
        ]

    def _next_folder(self, kind: str) -> str:
        last_number = max(
            (int(folder.partition("-")[0]) for folder in self._writes()), default=0
        )
        return f"{last_number + 1:08d}-{uuid.uuid4().hex[:8]}-{kind}"

    def _folder_of(self, folder: str, part: str) -> str:
        return f"{self.path}/{folder}/{_PART}={part}"

    def _commits(self, version: int | None = None) -> list[_Commit]:
        """Return the commits from ``version`` (the latest by default) back to the last full write, newest first."""
        versions = range(self._journal.version() if version is None else version, 0, -1)
        commits = []
        for commit in chain(
            (_Commit(*json.loads(self._journal.entry(n))) for n in versions),
            self._before_journal,
        ):
            commits.append(commit)
            if commit.kind == _FULL:
                break
        return commits

    @cached_property
    def _before_journal(self) -> list[_Commit]:
        """Legacy commits, newest first. Releases that predate the journal used a ``_COMPLETE`` marker file."""
        markers = folders.glob_paths(self.spark, f"{self.path}/*/_COMPLETE")
        legacy_folders = sorted(
            (marker.split("/")[-2] for marker in markers), reverse=True
        )
        return [
            _Commit(folder, dict.fromkeys(self._parts_in(folder), 0), sys.maxsize)
            for folder in legacy_folders
        ]

    def _parts_in(self, folder: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in folders.list_children(self.spark, f"{self.path}/{folder}")
            if "=" in name
        ]

    def _commits_after(self, folder: str) -> Iterable[_Commit]:
        return takewhile(lambda commit: commit.folder != folder, self._commits())

    def _layers(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> _Layers:
        layers: _Layers = {}
        for commit in reversed(self._commits(version)):
            for part in (
                commit.rows.keys()
                if partitions is None
                else commit.rows.keys() & partitions
            ):
                new_layer = _Layer(
                    self._folder_of(commit.folder, part), commit.rows[part]
                )
                layers[part] = [
                    *layers.get(part, [])[: _LAYERS_KEPT[commit.kind]],
                    new_layer,
                ]
        return dict(sorted(layers.items()))

    def _scan(self, layers: _Layers, file_test: str | None = None) -> DataFrame:
        """Merge bases and deltas on read. Bases are not shuffled if the journal's delta counts allow a broadcast."""
        base_only_df = self._bases(
            [stack for stack in layers.values() if len(stack) == 1], file_test
        )
        if not (
            stacks_with_deltas := [stack for stack in layers.values() if len(stack) > 1]
        ):
            return base_only_df
        if _count_delta_rows(stacks_with_deltas) > joins.BROADCAST_ROWS:
            merged_df = self._first(
                spread(self._layered(stacks_with_deltas, file_test), *self.merge_by),
                desc("_layer"),
            )
            return base_only_df.unionByName(merged_df.drop("_layer"))
        deltas_df = self._newest_deltas(stacks_with_deltas, file_test)
        delta_keys_df = broadcast(deltas_df.select(*self.key))
        return base_only_df.unionByName(
            self._bases(stacks_with_deltas, file_test).join(
                delta_keys_df, self.key, "left_anti"
            )
        ).union(deltas_df)

    def _layered(
        self, stacks: list[list[_Layer]], file_test: str | None = None
    ) -> DataFrame:
        """Read all row versions, tagged with their ``_layer`` index within the partition (0 for the base)."""

        def read_layer(index: int) -> DataFrame:
            paths = [stack[index].path for stack in stacks if index < len(stack)]
            return self._files(paths, file_test).withColumn("_layer", lit(index))

        return reduce(DataFrame.union, map(read_layer, range(max(map(len, stacks)))))

    def _bases(
        self, stacks: Iterable[list[_Layer]], file_test: str | None = None
    ) -> DataFrame:
        return self._files([stack[0].path for stack in stacks], file_test)

    def _newest_deltas(
        self, stacks: list[list[_Layer]], file_test: str | None = None
    ) -> DataFrame:
        """Return the latest delta row per key. Within a partition, folder names sort in write order."""
        deltas_df = self._files(
            [delta.path for stack in stacks for delta in stack[1:]], file_test
        )
        if max(map(len, stacks)) == 2:
            return deltas_df
        return self._first(
            deltas_df.selectExpr("*", "_metadata.file_path AS _file"), desc("_file")
        ).drop("_file")

    def _files(self, paths: list[str], file_test: str | None = None) -> DataFrame:
        if not paths:
            return empty(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.where(file_test) if file_test else df


def _count_delta_rows(stacks: Iterable[list[_Layer]]) -> int:
    return sum(delta.rows for stack in stacks for delta in stack[1:])


def _broadcast_if_small(keys_df: DataFrame, max_rows: int) -> DataFrame:
    return broadcast(keys_df) if max_rows <= joins.BROADCAST_ROWS else keys_df


def _union_with_stored_flag(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return stored_df.withColumn("_stored", lit(True)).unionByName(
        incoming_df.withColumn("_stored", lit(False))
    )
