"""Reading the landed Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings: seq, id, time, temperature, arrived_at."""
    return read_table(spark, tables_dir, "readings")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sensor-topic messages: msg_id, partition_no, offset_no, received_at, value."""
    return read_table(spark, tables_dir, "feed_lines")


def word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of text files: line_id, file_name, line_no, value."""
    return read_table(spark, tables_dir, "word_lines")


def from_rows(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A bounded table from an inline collection with a fixed schema (small inputs only)."""
    return spark.createDataFrame(rows, schema)
