"""File outputs: labelled text lines and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, column: str = "line", mode: str = "error") -> None:
    """Write one text line per row from ``column`` (the print form of a job's output)."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "error",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def tuple_text(*cols: str):
    """``(a,b)``: the text form of a tuple record."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]),
                    F.lit(")"))
