"""Utilities for reading input streams and for starting and replaying streaming jobs.

Every job ends in idempotent upserts, and Spark commits a batch only after they complete, so
reprocessing a batch after a crash is safe. No job uses a watermark: vendors correct bars that are
years old, so late data must always be accepted.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barloom.sources.scratch import create_work_folder

log = logging.getLogger(__name__)

REPLAY_DELIVERIES = 3

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and a handler for the new or updated rows of each micro-batch."""

    rows: DataFrame
    apply: Callable[[DataFrame], None]

    def start(
        self, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using ``trigger_interval`` (e.g. ``"1 minute"``) if given, else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_dir
        )
        with _use_rocksdb_by_default(self.rows.sparkSession):
            return writer.foreachBatch(self._on_batch).trigger(**trigger).start()

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(checkpoint_dir).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self.apply(batch)
        log.info("batch %d applied in %.1f s", batch_id, time.monotonic() - start_time)


@contextmanager
def _use_rocksdb_by_default(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is configured, since state without a watermark outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def replay(
    job_factory: Callable[..., StreamJob],
    archives: Mapping[str, DataFrame],
    delivery_expr: str = f"pmod(xxhash64(seq), {REPLAY_DELIVERIES})",
    n_deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Replay archived rows through a streaming job, to backfill its tables or to test it.

    ``job_factory`` receives one stream per archive. Rows are written unchanged, and the SQL expression
    ``delivery_expr`` assigns each a zero-based delivery index. The default delivers rows out of order
    to simulate late data. The job stops after each delivery and resumes from its checkpoint for the next.
    """
    spark = next(iter(archives.values())).sparkSession
    work_dir = create_work_folder(spark, "replay")
    for delivery_index in range(n_deliveries):
        for name, df in archives.items():
            df.where(f"{delivery_expr} = {delivery_index}").write.parquet(
                f"{work_dir}/{name}", mode="append"
            )
        streams = (
            read_inbox(spark, f"{work_dir}/{name}", df.schema)
            for name, df in archives.items()
        )
        job_factory(*streams).catch_up(f"{work_dir}/checkpoint")
