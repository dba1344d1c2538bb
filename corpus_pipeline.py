"""Convert raw documents to token ids: filter toxic texts, deduplicate, balance the sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last return the same columns as their input.

Texts are processed in full, and empty input produces empty output. Extra columns pass through every stage;
only the last replaces those named ``ids``, ``decoded``, ``n_tokens`` or ``round_trip``.

Stages that send texts to Python workers lower the session's Arrow batch size, unless it is explicitly set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, xxhash64

from barloom.llm import bpe, jaccard, lines, mixing, toxicity
from barloom.llm.documents import use_small_batches
from barloom.llm.tables import read_corpus_table, get_vocabulary_path
from barloom.sources import folders
from barloom.sources.scratch import create_work_folder, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic for their language by a classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty, a null language forms its own group, and duplicate rows are kept or dropped together.
    """
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that has it, and recompute ``n_chars``.

    No rows are dropped, and null text becomes empty. Rows with the same id count once, and null ids sort last.
    """
    return lines.drop_duplicate_lines(docs, counts=False).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null ids sort last, documents without words form one cluster, and duplicate rows are reduced to one.
    """
    use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights of 1, 2 and 3, assigned round-robin.

    A null source sorts last. Documents without words do not count toward any target and are dropped.
    """
    use_small_batches(spark)
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and token count. ``round_trip`` flags whether they decode to the text.

    Every row is encoded, including duplicates. Null or empty text produces no tokens.
    """
    use_small_batches(spark)
    ranks = bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    hashed_docs = docs.withColumn("round_trip", xxhash64(coalesce("text", lit(""))))
    derived_columns = {
        "n_tokens": size("ids").cast("long"),
        "round_trip": col("round_trip") == xxhash64("decoded"),
    }
    return (
        bpe.round_trip(hashed_docs, ranks).withColumns(derived_columns).drop("decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage.

    If ``out_dir`` is given, the results are persisted there and a rerun skips the completed stages.
    """
    out_dir = out_dir or create_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_dirs = [
            f"{out_dir}/{name}/{attempt}"
            for attempt in folders.list_children(spark, f"{out_dir}/{name}")
        ]
        if attempt_dirs and folders.exists(spark, f"{attempt_dirs[-1]}/_SUCCESS"):
            docs = spark.read.parquet(attempt_dirs[-1])
        else:
            docs = written(
                stage(spark, docs, sf_dir),
                f"{out_dir}/{name}/attempt-{len(attempt_dirs):04d}",
            )
    return docs
