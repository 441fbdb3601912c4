"""Data-quality jobs over landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators.quality import late_rows, redelivered, value_quality
from sensorflow.sources.tables import read_table, readings


def redelivered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of a reading that was delivered before: which one came first, and the how-manieth this is.

    Readings are told apart by the sensor's own numbers, so equal readings of a steady sensor
    don't count.
    """
    found = redelivered(read_table(spark, tables_dir, "deliveries"), ("id", "reading_no"), "delivery_id")
    return found.withColumnRenamed("original_seq", "first_delivery_id")


def sensor_value_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor counts of null, NaN, glitch and stuck temperatures."""
    return value_quality(readings(spark, tables_dir))


def late_rows_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a 1 s watermark delay would drop from 5 s windows, per sensor and window."""
    return late_rows(readings(spark, tables_dir), size=5, delay=1)


REDELIVERED_READINGS_SQL = """
SELECT delivery_id, id, reading_no, min(delivery_id) OVER reading AS first_delivery_id,
       row_number() OVER (reading ORDER BY delivery_id) AS copy_no
FROM deliveries WINDOW reading AS (PARTITION BY id, reading_no)
QUALIFY copy_no > 1
"""
LATE_ROWS_SQL = """
WITH r AS (
  SELECT *, max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         time - ((time % 5) + 5) % 5 AS s
  FROM readings
)
SELECT id, s AS window_start,
       count(*) FILTER (WHERE wm IS NOT NULL AND s + 5 <= wm - 1) AS dropped,
       count(*) FILTER (WHERE NOT (wm IS NOT NULL AND s + 5 <= wm - 1)) AS kept
FROM r GROUP BY id, s
HAVING count(*) FILTER (WHERE wm IS NOT NULL AND s + 5 <= wm - 1) > 0
"""
