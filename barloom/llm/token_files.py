"""Read and write a corpus as Huffman-encoded token ids, in document order.

A token folder holds two Parquet tables, so Spark commits them atomically on any file system:

- ``code``: each ``id`` that occurs, its ``count`` in the corpus, the ``length`` of its canonical
  codeword, and ``block_ids``, the number of ids between two checkpoints.
- ``shards/shard=N``: the documents sorted by ascending ``doc_id``, within and across shards. Each has its
  ``start`` offset (the token count of all preceding documents), ``n_tokens``, the encoded ``bits`` and their
  ``checkpoints``, as described in ``huffman.HuffmanCode``.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, zeroifnull

from barloom.llm import arrays
from barloom.llm.documents import (
    BYTES_PER_CALL,
    derive_columns,
    id_sort_key,
    task_count,
    with_range_partition,
)
from barloom.llm.huffman import HuffmanCode, code_lengths
from barloom.llm.library_tokenizer import LibraryTokenizer
from barloom.operators.joins import lookup_join
from barloom.sources.scratch import staged

IDS_PER_SHARD = 16 << 20

_CODE_SCHEMA = "id int, count long, length int, block_ids int"
_SHARD_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    max_bits: int = 18,
    block_ids: int = 128,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the ids to a new token folder at ``path``.

    No other special tokens are added, and special-token strings in a text are treated as plain text. Every row
    is written: a null text becomes just ``eos_id``, rows sharing an id are ordered deterministically by content,
    and null ids sort last. Texts are tokenized once and never shuffled; only the encoded bits are.
    """
    tokenizer = LibraryTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    if eos_id < 0 or block_ids < 1:
        raise ValueError("end_id must not be negative, and block_ids must be positive")
    vocab_size = max(tokenizer.largest_id, eos_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        ids, offsets = tokenizer.encode(texts)
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        return [
            np.diff(offsets) + 1,
            arrays.to_binary(ids_with_eos, offsets + np.arange(len(offsets))),
        ]

    texts = docs.select(col("doc_id").cast("long"), "text")
    tokens = staged(
        derive_columns(
            texts, "text", tokenize, "n_tokens long, ids binary", keep=False
        ),
        compression="zstd",
    )
    ids, counts = _count_token_ids(tokens, id_dtype, vocab_size)
    lengths = code_lengths(counts, max_bits)
    sharded = with_range_partition(
        tokens,
        id_sort_key(),
        task_count(tokens, int(counts.sum()), IDS_PER_SHARD),
        "shard",
    )
    encoded = _with_start_offsets(
        _compress_tokens(sharded, HuffmanCode(ids, lengths, block_ids), id_dtype),
        sharded,
    )
    encoded.write.partitionBy("shard").parquet(f"{path}/shards", compression="none")

    # Write the code table last: a folder without it is incomplete and cannot be read by mistake.
    table = pa.table(
        {
            "id": ids,
            "count": counts,
            "length": lengths,
            "block_ids": np.full(len(ids), block_ids),
        }
    )
    docs.sparkSession.createDataFrame(table, _CODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/code"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in a token folder as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    table = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    code = HuffmanCode(
        table["id"].to_numpy(),
        table["length"].to_numpy(),
        int(table["block_ids"].to_numpy().max(initial=1)),
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bits", BYTES_PER_CALL // 2):
            counts, (checkpoints, _) = batch["n_tokens"].to_numpy(), arrays.from_lists(
                batch["checkpoints"]
            )
            ids = code.decode(
                *arrays.from_strings(batch["bits"]), checkpoints, counts
            ).astype("<u4")
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", arrays.to_binary(ids, arrays.lengths_to_offsets(counts))
            )

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    return shards.mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_ids(
    tokens: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids and their counts. The vocabulary size bounds the rows collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in arrays.split_batches(batches, "ids", BYTES_PER_CALL):
            counts += np.bincount(
                arrays.from_strings(batch["ids"])[0].view(id_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    return totals["id"].to_numpy(), totals["count"].to_numpy()


def _compress_tokens(
    tokens: DataFrame, code: HuffmanCode, id_dtype: np.dtype
) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ids", BYTES_PER_CALL // 8):
            data, offsets = arrays.from_strings(batch["ids"])
            bits, checkpoints = code.encode(
                data.view(id_dtype).astype(np.intp), offsets // id_dtype.itemsize
            )
            metadata = batch.select(["shard", "doc_id", "n_tokens"])
            metadata = metadata.append_column(
                "checkpoints", arrays.to_lists(*checkpoints)
            )
            yield metadata.append_column("bits", arrays.to_binary(*bits))

    return tokens.mapInArrow(
        compress,
        "shard int, doc_id long, n_tokens long, checkpoints array<long>, bits binary",
    )


def _with_start_offsets(encoded: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Sort each shard and add each document's global ``start`` offset, continuing from the preceding shards' total."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = token_counts.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_offsets = staged(
        totals.select(
            "shard", F.sum("n_tokens").over(preceding.orderBy("shard")).alias("base")
        )
    )
    shard_window = preceding.partitionBy("shard").orderBy(
        asc_nulls_last("doc_id"), "n_tokens", "bits"
    )
    start = zeroifnull("base") + zeroifnull("ahead")
    return (
        lookup_join(encoded, shard_offsets, ["shard"], salt_by="doc_id")
        .withColumn("ahead", F.sum("n_tokens").over(shard_window))
        .select(
            "shard", "doc_id", start.alias("start"), "n_tokens", "checkpoints", "bits"
        )
        .sortWithinPartitions("shard", asc_nulls_last("doc_id"), "n_tokens", "bits")
    )
