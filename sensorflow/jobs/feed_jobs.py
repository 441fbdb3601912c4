"""Jobs over the raw sensor topic (``feed_lines``): parse, route, fold, alert and deliver.

Every job that parses sets bad messages aside: :func:`feed_quarantine` lists them and
the ``run_*`` forms write them next to the main output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_double_text, labelled_line, reading_record_text
from sensorflow.operators.alerts import jump_alert_fanout, jump_alerts, rising_alerts
from sensorflow.operators.latest import latest_per_key, merge_hash, merge_sensor_table
from sensorflow.operators.rolling import rolling_reduce, rolling_sum
from sensorflow.operators.routing import mark_warming, side_output, split_outputs
from sensorflow.operators.windows import window_count, window_min
from sensorflow.sources.feed import split_feed
from sensorflow.sources.tables import feed_lines, read_table

READINGS_VIEW = "sensor_readings"


def parsed_feed(spark: SparkSession, tables_dir: str, time_as_text: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    return split_feed(feed_lines(spark, tables_dir), time_as_text, keep=keep)[0]


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with numeric event time: ``seq, id, time, temperature``."""
    return parsed_feed(spark, tables_dir)


def parse_feed_text_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings keeping the time field as text."""
    return parsed_feed(spark, tables_dir, time_as_text=True)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that fail the numeric-time parse: ``msg_id, value``."""
    return split_feed(feed_lines(spark, tables_dir))[1]


def echo_sensor_feed(spark: SparkSession, tables_dir: str, label: str = "file1") -> DataFrame:
    """Each non-null message as a labelled text line, unchanged."""
    feed = feed_lines(spark, tables_dir).where(F.col("value").isNotNull())
    return feed.select(F.col("msg_id").alias("seq"), labelled_line(label, "value").alias("line"))


def kafka_relay_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``SensorReading(id,time,temperature)`` per valid message, for topic sinkTest."""
    r = parsed_feed(spark, tables_dir, time_as_text=True)
    return r.select("seq", reading_record_text("id", "time", "temperature").alias("value"))


def search_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One all-text search document per valid message."""
    r = parsed_feed(spark, tables_dir, time_as_text=True)
    return r.select("seq", "id", "time", jvm_double_text("temperature").alias("temperature"))


def hash_sink_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value store after writing each sensor's last temperature text into its hash."""
    r = parsed_feed(spark, tables_dir, time_as_text=True)
    latest = latest_per_key(r, "id", "seq", ("temperature",))
    updates = latest.select(F.col("id").alias("field"), jvm_double_text("temperature").alias("value"))
    return merge_hash(read_table(spark, tables_dir, "hash_store"), updates)


def jdbc_upsert_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational ``sensor`` table after upserting each sensor's last-arrived message."""
    r = parsed_feed(spark, tables_dir, time_as_text=True)
    winners = latest_per_key(r, "id", "seq", ("time", "temperature"))
    return merge_sensor_table(read_table(spark, tables_dir, "sensor_sink"), winners)


def rising_temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rise followed by 5 s of broker receive time without a fall."""
    r = parsed_feed(spark, tables_dir, keep=("received_at",))
    return rising_alerts(r, delay_seconds=5.0, clock="received_at")


def jump_alert_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump alerts over 5 (rule process) and 10 degrees (rule flatmap) from one parse."""
    return jump_alert_fanout(parsed_feed(spark, tables_dir), {"process": 5.0, "flatmap": 10.0})


def checkpointed_jump_alerts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps over 10 degrees, zero an ordinary value: the result a resumed stream must equal."""
    return jump_alerts(parsed_feed(spark, tables_dir), threshold=10.0, zero_is_unset=False)


def tumbling_min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 s window minimum of parsed messages; 1 s watermark delay over message order."""
    return window_min(parsed_feed(spark, tables_dir), size=5, late="drop", delay=1)


def cold_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main output for readings at or above 10 degrees, side output (id only) below."""
    return side_output(parsed_feed(spark, tables_dir), threshold=10.0).select(
        "seq", "output", "id", "time", "temperature")


def transform_rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per sensor; the time text of the sensor's first message is kept."""
    return rolling_sum(parsed_feed(spark, tables_dir, time_as_text=True))


def transform_rolling_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold per sensor: previous time minus one, new temperature plus ten; time as text."""
    folded = rolling_reduce(parsed_feed(spark, tables_dir))
    return folded.withColumn("time", F.col("time").cast("string"))


def split_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading once under high or lower and once under all."""
    r = parsed_feed(spark, tables_dir, time_as_text=True)
    return split_outputs(r).select("output", "seq", "id", "time", "temperature")


def connect_and_comap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and lower streams merged; high readings noted as warming."""
    return mark_warming(parsed_feed(spark, tables_dir, time_as_text=True))


def union_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the high, lower and all streams: every reading exactly twice."""
    return split_and_select(spark, tables_dir).drop("output")


def table_select_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings registered as a table; id and temperature where temperature > 10."""
    parsed_feed(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    return spark.table(READINGS_VIEW).selectExpr("seq", "id", "temperature").where(
        "temperature > 10 AND NOT isnan(temperature)")


def table_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings per sensor per 10 s window as an add-only change stream."""
    return window_count(parsed_feed(spark, tables_dir), size=10)


SQL_WINDOW_COUNT = f"""
SELECT TRUE AS is_add, id, window_start, window_start + 10 AS window_end, count(id) AS cnt
FROM (SELECT id, times - pmod(times, 10) AS window_start FROM {READINGS_VIEW}_timed)
GROUP BY id, window_start
"""


def sql_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 s per-sensor window count as a SQL query over a registered table."""
    timed = parsed_feed(spark, tables_dir).select("id", F.col("time").alias("times"), "temperature")
    timed.createOrReplaceTempView(f"{READINGS_VIEW}_timed")
    return spark.sql(SQL_WINDOW_COUNT)


PARSE_FEED_LINES_SQL = r"""
WITH f AS (
  SELECT msg_id, value, string_split(value, ',') AS p FROM feed_lines
), s AS (
  SELECT msg_id, value, len(p) AS n,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM f
)
SELECT msg_id AS seq, f1 AS id, TRY_CAST(f2 AS BIGINT) AS time, TRY_CAST(f3 AS DOUBLE) AS temperature
FROM s
WHERE value IS NOT NULL AND n >= 3
  AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f3, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)')
"""
QUARANTINED_FEED_LINES_SQL = f"""
SELECT msg_id, value FROM feed_lines
WHERE msg_id NOT IN (SELECT seq FROM ({PARSE_FEED_LINES_SQL}))
"""
TABLE_WINDOW_COUNT_SQL = f"""
WITH r AS ({PARSE_FEED_LINES_SQL})
SELECT TRUE AS is_add, id, time - ((time % 10) + 10) % 10 AS window_start,
       time - ((time % 10) + 10) % 10 + 10 AS window_end, count(*) AS cnt
FROM r GROUP BY id, time - ((time % 10) + 10) % 10
"""
TABLE_SELECT_FILTER_SQL = f"""
SELECT seq, id, temperature FROM ({PARSE_FEED_LINES_SQL})
WHERE temperature > 10 AND NOT (CAST(temperature AS VARCHAR) = 'nan')
"""
PARSE_FEED_TEXT_TIME_SQL = r"""
WITH f AS (
  SELECT msg_id, value, string_split(value, ',') AS p FROM feed_lines
), s AS (
  SELECT msg_id, value, len(p) AS n,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM f
)
SELECT msg_id AS seq, f1 AS id, f2 AS time, TRY_CAST(f3 AS DOUBLE) AS temperature
FROM s
WHERE value IS NOT NULL AND n >= 3
  AND regexp_full_match(f3, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)')
"""
_HIGH = "(temperature > 25 AND CAST(temperature AS VARCHAR) <> 'nan')"
SPLIT_AND_SELECT_SQL = f"""
WITH r AS ({PARSE_FEED_TEXT_TIME_SQL})
SELECT CASE WHEN {_HIGH} THEN 'high' ELSE 'lower' END AS output, seq, id, time, temperature FROM r
UNION ALL
SELECT 'all' AS output, seq, id, time, temperature FROM r
"""
UNION_TAGGED_SQL = f"""
SELECT seq, id, time, temperature FROM ({SPLIT_AND_SELECT_SQL})
"""
CONNECT_AND_COMAP_SQL = f"""
SELECT seq, id, temperature, CASE WHEN {_HIGH} THEN 'warming' END AS note
FROM ({PARSE_FEED_TEXT_TIME_SQL})
"""
COLD_SIDE_OUTPUT_SQL = f"""
WITH r AS ({PARSE_FEED_LINES_SQL}),
c AS (SELECT *, temperature < 10 AND CAST(temperature AS VARCHAR) <> 'nan' AS cold FROM r)
SELECT seq, CASE WHEN cold THEN 'side' ELSE 'main' END AS output, id,
       CASE WHEN cold THEN NULL ELSE time END AS time,
       CASE WHEN cold THEN NULL ELSE temperature END AS temperature
FROM c
"""
TRANSFORM_ROLLING_SUM_SQL = f"""
SELECT seq, id, first_value(time) OVER (PARTITION BY id ORDER BY seq) AS time,
       sum(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM ({PARSE_FEED_TEXT_TIME_SQL})
"""
TRANSFORM_ROLLING_REDUCE_SQL = f"""
WITH r AS (
  SELECT seq, id, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         first_value(time) OVER (PARTITION BY id ORDER BY seq) AS t1
  FROM ({PARSE_FEED_LINES_SQL})
)
SELECT seq, id, CAST(t1 - (n - 1) AS VARCHAR) AS time,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM r
"""
_FEED_JUMP_SQL = """
WITH r AS (
  SELECT seq, id, temperature, CAST(temperature AS VARCHAR) = 'nan' AS t_nan,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS last_temperature,
         lag(CAST(temperature AS VARCHAR) = 'nan') OVER (PARTITION BY id ORDER BY seq) AS last_nan
  FROM ({parsed})
)
SELECT {rule} seq, id, last_temperature, temperature FROM r
WHERE last_temperature IS NOT NULL AND NOT last_nan AND NOT t_nan
  AND {zero} abs(last_temperature - temperature) > {threshold}
"""
JUMP_ALERT_FANOUT_SQL = (
    "SELECT * FROM ("
    + _FEED_JUMP_SQL.format(parsed=PARSE_FEED_LINES_SQL, rule="'process' AS rule,",
                            zero="last_temperature <> 0.0 AND", threshold="5.0")
    + ") UNION ALL SELECT * FROM ("
    + _FEED_JUMP_SQL.format(parsed=PARSE_FEED_LINES_SQL, rule="'flatmap' AS rule,",
                            zero="last_temperature <> 0.0 AND", threshold="10.0")
    + ")")
CHECKPOINTED_JUMP_ALERTS_SQL = _FEED_JUMP_SQL.format(parsed=PARSE_FEED_LINES_SQL, rule="",
                                                     zero="", threshold="10.0")
