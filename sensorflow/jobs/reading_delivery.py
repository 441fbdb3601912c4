"""Payload jobs over landed readings: record text, search documents, labelled lines, routing tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_double_text, labelled_line, reading_record_text
from sensorflow.operators.routing import select_tags, tag_rows
from sensorflow.sources.tables import readings


def _non_null(df: DataFrame) -> DataFrame:
    return df.where(F.col("temperature").isNotNull())


def reading_text_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``SensorReading(id,time,temperature)`` text per reading, for bulk delivery."""
    r = _non_null(readings(spark, tables_dir))
    return r.select("seq", reading_record_text("id", F.col("time").cast("string"),
                                               "temperature").alias("value"))


def search_document_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One all-text search document per reading, identified by its arrival number."""
    r = _non_null(readings(spark, tables_dir))
    return r.select(F.col("seq").cast("string").alias("doc_id"), "id",
                    F.col("time").cast("string").alias("time"),
                    jvm_double_text("temperature").alias("temperature"))


def labelled_text_output(spark: SparkSession, tables_dir: str, label: str = "sensor") -> DataFrame:
    """``<label>> SensorReading(...)`` lines, the print form of the readings."""
    payload = reading_text_payload(spark, tables_dir)
    return payload.select("seq", labelled_line(label, "value").alias("line"))


def tag_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its routing tag: high above 25 degrees, else lower."""
    return tag_rows(readings(spark, tables_dir)).select("seq", "id", "time", "temperature", "tags")


def select_tagged_readings(spark: SparkSession, tables_dir: str,
                           names: tuple[str, ...] = ("high",)) -> DataFrame:
    """Readings whose routing tag is one of ``names``."""
    tagged = tag_rows(readings(spark, tables_dir)).select("seq", "id", "time", "temperature", "tags")
    return select_tags(tagged, names)


TAG_READINGS_SQL = """
SELECT seq, id, time, temperature,
       CASE WHEN temperature > 25 AND NOT (CAST(temperature AS VARCHAR) = 'nan') THEN ['high'] ELSE ['lower'] END AS tags
FROM readings
"""
SELECT_HIGH_READINGS_SQL = """
SELECT seq, id, time, temperature FROM readings
WHERE temperature > 25 AND NOT (CAST(temperature AS VARCHAR) = 'nan')
"""
