"""Read the input tables of a corpus folder and locate vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
