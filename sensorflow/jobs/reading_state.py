"""Keyed, order-sensitive jobs over landed readings: alerts, rolling aggregates, latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_double_text
from sensorflow.operators.alerts import alert_counts, jump_alerts, rising_alerts
from sensorflow.operators.latest import latest_reading, merge_sensor_table
from sensorflow.operators.rolling import (rolling_min, rolling_reduce, rolling_sum,
                                          running_count_per_key)
from sensorflow.sources.tables import read_table, readings


def _non_null(df: DataFrame) -> DataFrame:
    return df.where(F.col("temperature").isNotNull())


def jump_alerts_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps over 5 degrees; a previous 0.0 counts as no history."""
    return jump_alerts(readings(spark, tables_dir), threshold=5.0)


def jump_alerts_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps over 10 degrees; a previous 0.0 counts as no history."""
    return jump_alerts(readings(spark, tables_dir), threshold=10.0)


def jump_alerts_zero_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps over 10 degrees where 0.0 is an ordinary previous value."""
    return jump_alerts(readings(spark, tables_dir), threshold=10.0, zero_is_unset=False)


def alert_counts_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and 5-degree jump alerts per sensor, for ranking noisy sensors."""
    return alert_counts(readings(spark, tables_dir), threshold=5.0)


def rising_alerts_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rise followed by 5 s of arrival time with no fall, over the whole landed table."""
    return rising_alerts(readings(spark, tables_dir), delay_seconds=5.0, clock="arrived_at")


def rolling_sum_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running temperature total per sensor, time kept from its first reading."""
    return rolling_sum(_non_null(readings(spark, tables_dir)))


def rolling_reduce_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold: first reading unchanged, then running time minus one and temperature plus ten."""
    return rolling_reduce(_non_null(readings(spark, tables_dir)))


def running_count_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading, how many readings its sensor has sent so far."""
    return running_count_per_key(readings(spark, tables_dir))


def rolling_min_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running minimum temperature per sensor; NaN once a NaN has been folded in."""
    return rolling_min(_non_null(readings(spark, tables_dir)))


def latest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's last-arrived reading with its temperature as JVM text."""
    latest = latest_reading(readings(spark, tables_dir))
    return latest.select("id", "seq", "time", "temperature",
                         jvm_double_text("temperature").alias("temperature_text"))


def latest_reading_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's newest reading by event time (ties: last arrival)."""
    return latest_reading(readings(spark, tables_dir), by_event_time=True).select(
        "id", "seq", "time", "temperature")


def upsert_readings_into_sensor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational ``sensor`` table after merging each sensor's last-arrived reading."""
    winners = latest_reading(readings(spark, tables_dir)).select(
        "id", F.col("time").cast("string").alias("time"), "temperature")
    return merge_sensor_table(read_table(spark, tables_dir, "sensor_sink"), winners)


_JUMP_SQL = """
WITH r AS (
  SELECT seq, id, temperature, (CAST(temperature AS VARCHAR) = 'nan') AS t_nan,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS last_temperature,
         lag((CAST(temperature AS VARCHAR) = 'nan')) OVER (PARTITION BY id ORDER BY seq) AS last_nan
  FROM readings WHERE temperature IS NOT NULL
)
SELECT seq, id, last_temperature, temperature FROM r
WHERE last_temperature IS NOT NULL AND NOT last_nan AND NOT t_nan
  AND {zero} abs(last_temperature - temperature) > {threshold}
"""
JUMP_ALERTS_SQL = _JUMP_SQL.format(zero="last_temperature <> 0.0 AND", threshold="5.0")
JUMP_ALERTS_10_SQL = _JUMP_SQL.format(zero="last_temperature <> 0.0 AND", threshold="10.0")
JUMP_ALERTS_ZERO_KEPT_SQL = _JUMP_SQL.format(zero="", threshold="10.0")
ALERT_COUNTS_SQL = f"""
WITH a AS ({JUMP_ALERTS_SQL})
SELECT r.id, count(*) AS readings, count(a.seq) AS alerts
FROM readings r LEFT JOIN a ON r.seq = a.seq
WHERE r.temperature IS NOT NULL
GROUP BY r.id
"""
ROLLING_SUM_SQL = """
SELECT seq, id,
       first_value(time) OVER (PARTITION BY id ORDER BY seq) AS time,
       sum(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM readings WHERE temperature IS NOT NULL
"""
ROLLING_REDUCE_SQL = """
WITH r AS (
  SELECT seq, id, temperature,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         first_value(time) OVER (PARTITION BY id ORDER BY seq) AS t1
  FROM readings WHERE temperature IS NOT NULL
)
SELECT seq, id, t1 - (n - 1) AS time,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM r
"""
RUNNING_COUNT_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS cnt FROM readings
"""
ROLLING_MIN_SQL = """
WITH f AS (
  SELECT seq, id, CASE WHEN (CAST(temperature AS VARCHAR) = 'nan') THEN NULL ELSE temperature END AS v,
         CASE WHEN (CAST(temperature AS VARCHAR) = 'nan') THEN 1 ELSE 0 END AS is_nan
  FROM readings WHERE temperature IS NOT NULL
), r AS (
  SELECT seq, id,
         min(v) OVER (PARTITION BY id ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
         max(is_nan) OVER (PARTITION BY id ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nan_seen
  FROM f
)
SELECT seq, id, CASE WHEN nan_seen = 1 THEN 'NaN'::DOUBLE ELSE m END AS min_temperature FROM r
"""
LATEST_BY_EVENT_TIME_SQL = """
SELECT id, arg_max(seq, (time, seq)) AS seq, max(time) AS time,
       arg_max(temperature, (time, seq)) AS temperature
FROM readings WHERE temperature IS NOT NULL GROUP BY id
"""
UPSERT_SENSOR_TABLE_SQL = """
WITH w AS (
  SELECT id, CAST(arg_max(time, seq) AS VARCHAR) AS time, arg_max(temperature, seq) AS temperature
  FROM readings WHERE temperature IS NOT NULL GROUP BY id
)
SELECT s.id, CASE WHEN w.id IS NOT NULL THEN w.time ELSE s.time END AS time,
       CASE WHEN w.id IS NOT NULL THEN w.temperature ELSE s.temperature END AS temperature
FROM sensor_sink s LEFT JOIN w ON s.id = w.id
UNION ALL
SELECT id, time, temperature FROM w WHERE id NOT IN (SELECT id FROM sensor_sink WHERE id IS NOT NULL)
"""
