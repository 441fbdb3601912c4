"""Text-file sources: lines with their reading order, as a table or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path``: ``file_name, line_order, value``.

    ``line_order`` sorts lines in reading order across files: it is taken at the scan
    from the file, the split's start and the row's position, so it holds however the
    files are split into tasks.
    """
    raw = spark.read.text(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"),
                      F.struct(F.col("_metadata.file_path").alias("file"),
                               F.col("_metadata.file_block_start").alias("block"),
                               F.monotonically_increasing_id().alias("row")).alias("line_order"),
                      "value")


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New text files in ``folder`` and folders below it as a stream of lines.

    A line ends at a line feed; a carriage return right before it belongs to the line end.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    value = F.col("value")
    return reader.text(folder).select(
        F.when(value.endswith("\r"), F.substr(value, F.lit(1), F.length(value) - 1)).otherwise(value).alias("value"))
