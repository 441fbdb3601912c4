"""Comparing stores with the feed, and readings as regular series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.jobs.reading_state import latest_reading_per_sensor
from sensorflow.operators.quality import GLITCH_VALUE, STUCK_VALUE
from sensorflow.sources.tables import read_table, readings

#: Seconds of a sensor that one ordered group fills.
SPAN = 300


def store_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether table ``sensor`` and hash ``sensor_temperature`` hold each sensor's latest reading.

    Per sensor and store: ``current``, ``stale``, ``missing`` (no entry) or ``retired`` (an
    entry, but no reading). Output: ``id, last_seq, table_rows, table_state, hash_state``.
    """
    latest = latest_reading_per_sensor(spark, tables_dir).select(
        "id", F.col("seq").alias("last_seq"), F.col("time").cast("string").alias("_time"),
        F.col("temperature").alias("_temperature"), "temperature_text")
    table = (read_table(spark, tables_dir, "sensor_sink").join(latest, "id", "left")
             .withColumn("_holds", F.coalesce((F.col("time") == F.col("_time")) & (F.col("temperature") == F.col("_temperature")),
                                              F.lit(False)))
             .groupBy("id").agg(F.count("*").alias("table_rows"), F.bool_and("_holds").alias("_table_holds")))
    hashed = (read_table(spark, tables_dir, "hash_store").where("hash_key = 'sensor_temperature'")
              .select(F.col("field").alias("id"), F.col("value").alias("_hash")))
    joined = latest.join(table, "id", "full").join(hashed, "id", "full")

    def state(entry: str, holds: Column) -> Column:
        return (F.when(F.col(entry).isNull(), "missing").when(F.col("last_seq").isNull(), "retired")
                .when(holds, "current").otherwise("stale"))

    return joined.select(
        "id", "last_seq", F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
        state("table_rows", F.col("_table_holds")).alias("table_state"),
        state("_hash", F.col("_hash") == F.col("temperature_text")).alias("hash_state"))


def regular_temperature_series(spark: SparkSession, tables_dir: str, hold: int = 5) -> DataFrame:
    """One temperature per sensor and second; the last one stands for up to ``hold`` seconds.

    Faulty values are left out. Output: ``id, time, temperature, age`` (seconds since the
    reading). A sensor's seconds are filled in spans of ``SPAN``, so a busy sensor is no hot
    key; a reading that is held beyond its span also takes part in the next.
    """
    t, time, span = F.col("temperature"), F.col("time"), F.col("_span")
    usable = t.isNotNull() & ~F.isnan(t) & (F.abs(t) < float("inf")) & ~t.isin(GLITCH_VALUE, STUCK_VALUE)
    seconds = readings(spark, tables_dir).where(usable).groupBy("id", "time").agg(F.max_by("temperature", "seq").alias("temperature"))

    def span_of(second: Column) -> Column:
        return second - F.pmod(second, F.lit(SPAN))

    spans = F.sequence(span_of(time), span_of(time + hold - 1), F.lit(SPAN).cast("long"))
    following = F.lead("time").over(Window.partitionBy("id", "_span").orderBy("time"))
    last_age = F.when(time.isNull(), 0).otherwise(F.least(F.lit(hold - 1), following - time - 1))
    held = (seconds.select("*", F.explode_outer(spans).alias("_span")).withColumn("_last", last_age.cast("long"))
            .select("id", "time", "temperature", "_span", F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("age")))
    return (held.where(span_of(time + F.col("age")).eqNullSafe(span))
            .select("id", (time + F.col("age")).alias("time"), "temperature", "age"))


STORE_DRIFT_SQL = """
WITH latest AS (
    SELECT id, max(seq) AS last_seq, arg_max(time, seq) AS time, arg_max(temperature, seq) AS temperature
    FROM readings WHERE temperature IS NOT NULL GROUP BY id),
sink AS (
    SELECT s.id, count(*) AS table_rows,
           bool_and(coalesce(s.time = CAST(l.time AS VARCHAR) AND s.temperature = l.temperature, false)) AS holds
    FROM sensor_sink s LEFT JOIN latest l USING (id) GROUP BY s.id)
SELECT id, last_seq, coalesce(table_rows, 0) AS table_rows,
       CASE WHEN table_rows IS NULL THEN 'missing' WHEN last_seq IS NULL THEN 'retired'
            WHEN holds THEN 'current' ELSE 'stale' END AS table_state,
       CASE WHEN h.value IS NULL THEN 'missing' WHEN last_seq IS NULL THEN 'retired'
            WHEN h.value = CASE WHEN l.temperature = floor(l.temperature) AND abs(l.temperature) < 1e7
                                THEN CAST(CAST(l.temperature AS BIGINT) AS VARCHAR) || '.0'
                                ELSE CAST(l.temperature AS VARCHAR) END THEN 'current' ELSE 'stale' END AS hash_state
FROM latest l FULL JOIN sink USING (id)
FULL JOIN (SELECT field AS id, value FROM hash_store WHERE hash_key = 'sensor_temperature') h USING (id)
"""
REGULAR_SERIES_SQL = """
WITH seconds AS (
    SELECT id, time, arg_max(temperature, seq) AS temperature FROM readings
    WHERE temperature NOT IN (0, 9999) AND abs(temperature) < 'infinity'::DOUBLE AND CAST(temperature AS VARCHAR) <> 'nan'
    GROUP BY id, time)
SELECT id, time + age AS time, temperature, age
FROM (SELECT *, lead(time) OVER (PARTITION BY id ORDER BY time) AS following FROM seconds), range(5) a(age)
WHERE following IS NULL OR time + age < following
"""
