"""Read downloaded listing files into the ``listing_lines`` table used by the catalog jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from barloom.operators.ranking import with_position
from barloom.sources import schemas


def read_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/feed=<feed>/file_date=<date>/<file>`` text files as ``listing_lines``.

    Line order matters: the first line is the header, and deduplication keeps the first entry per symbol.
    Spark may split a file and does not preserve row order, so it is restored from each split's file offset.
    """
    lines_df = spark.read.schema("value string, feed string, file_date date").text(
        folder
    )
    with_metadata_df = lines_df.selectExpr(
        "feed",
        "file_date",
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
    )
    numbered_df = with_position(with_metadata_df, ["file", "split", "serial"])
    with_ids_df = numbered_df.withColumns(
        {"line_id": col("position"), "file_id": xxhash64("file")}
    )
    return schemas.conform_to_schema(with_ids_df, schemas.INPUTS["listing_lines"])
