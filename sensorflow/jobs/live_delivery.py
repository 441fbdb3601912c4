"""Delivery of the sensor feed while messages keep arriving: to a topic, a database and stores.

Each job reads the feed as a stream. Every batch sets its bad messages aside under the job's
``quarantine`` folder and hands the valid ones on under the batch's id, so a batch that is
repeated after a failure replaces its first attempt.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_double_text, reading_record_text
from sensorflow.jobs.feed_jobs import PARSE_FEED_TEXT_TIME_SQL
from sensorflow.operators.latest import latest_per_key, merge_sensor_table
from sensorflow.sinks.folder_stores import FolderClient, folder_entries
from sensorflow.sinks.jdbc import upsert_jdbc
from sensorflow.sinks.stores import index_documents, write_hash_fields
from sensorflow.sources.feed import flag_feed, split_flagged
from sensorflow.sources.tables import feed_lines, read_table
from sensorflow.streaming.carry import CarryTable
from sensorflow.streaming.runner import StreamJob


def deliver_batches(job: StreamJob, deliver: Callable[[DataFrame, int], None],
                    finite: bool = False) -> Callable[[DataFrame, int], None]:
    """A function for each batch of the feed: quarantine its bad messages, ``deliver`` the others.

    With ``finite``, messages whose temperature is NaN or infinite are bad too.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_feed(batch, time_as_text=True)
        if finite:
            known = ~F.isnan("temperature") & (F.abs("temperature") < float("inf"))
            flagged = flagged.withColumn("_ok", F.col("_ok") & known)
        parsed, bad = split_flagged(flagged)
        bad.write.mode("overwrite").parquet(os.path.join(job.dir, "quarantine", f"batch_id={batch_id}"))
        deliver(parsed, batch_id)

    return run


def continuous_topic_relay(spark: SparkSession, tables_dir: str, steps: int = 3,
                           publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish each valid message as reading text while messages arrive: ``seq, value``.

    ``publish`` sends one batch's ``value`` column, for example
    ``lambda batch: write_topic(batch, servers, "sinkTest")``. What it was given is also kept
    as a table, which is the result. With a live topic, :func:`relay_topic` runs the job.
    """
    job = StreamJob(spark, "topic-relay")

    def deliver(parsed: DataFrame, batch_id: int) -> None:
        payload = parsed.select("seq", reading_record_text("id", "time", "temperature").alias("value"))
        payload.write.mode("overwrite").parquet(os.path.join(job.output, f"batch_id={batch_id}"))
        if publish:
            publish(payload.select("value"))

    job.run(feed_lines(spark, tables_dir), "msg_id", lambda s: s, steps, for_each_batch=deliver_batches(job, deliver))
    return job.result("seq long, value string, batch_id long").drop("batch_id")


def relay_topic(job: StreamJob, messages: DataFrame, publish: Callable[[DataFrame], None], every: str = "5 seconds"):
    """Start the relay on a stream of topic messages; returns the running query.

    ``messages`` comes from ``read_topic_stream``, which starts at the latest offset unless the
    job has saved a position. Stop the query and start it again with the same job to resume.
    """
    def deliver(parsed: DataFrame, batch_id: int) -> None:
        publish(parsed.select(reading_record_text("id", "time", "temperature").alias("value")))

    numbered = messages.withColumn("msg_id", F.col("offset_no"))
    return job.start(numbered, deliver_batches(job, deliver), every)


def mysql_upsert_sensor(spark: SparkSession, tables_dir: str, steps: int = 3, url: str | None = None,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Keep table ``sensor`` current from arriving messages: the last arrival per sensor counts.

    With a MySQL ``url`` each batch is merged into the table there, by MySQL's own statements.
    Without one the job starts from the landed copy of the table and applies the same rule to
    it, which shows what the table would hold.
    """
    job = StreamJob(spark, "mysql-upsert")
    table = read_table(spark, tables_dir, "sensor_sink").select("id", "time", "temperature")
    versions = CarryTable(os.path.join(job.dir, "table"), "id string, time string, temperature double")
    if url is None:
        versions.write(table, -1)

    def deliver(parsed: DataFrame, batch_id: int) -> None:
        winners = latest_per_key(parsed, "id", "seq", ("time", "temperature")).select("id", "time", "temperature")
        if url is None:
            versions.write(merge_sensor_table(versions.before(spark, batch_id), winners), batch_id)
        else:
            upsert_jdbc(winners, url, "sensor", "id", properties, column_types="id VARCHAR(256), time VARCHAR(256)")

    job.run(feed_lines(spark, tables_dir), "msg_id", lambda s: s, steps,
            for_each_batch=deliver_batches(job, deliver, finite=True))
    return spark.read.jdbc(url, "sensor", properties=properties) if url else versions.before(spark, 2 ** 62)


def deliver_feed_to_stores(spark: SparkSession, tables_dir: str, steps: int = 3,
                           client: Callable[[int], object] | None = None) -> DataFrame | None:
    """Each message as a document of index ``sensor``, each sensor's last one in hash ``sensor_temperature``.

    Documents have their message's number as id, so a repeated batch changes nothing.
    ``client(batch_id)`` makes the client that a task uses for both stores. Without one the
    job keeps both stores as files and returns their contents: ``store, entry, id, time,
    temperature``.
    """
    job = StreamJob(spark, "feed-to-stores")
    folder = os.path.join(job.dir, "stores")
    connect = client or (lambda batch_id: FolderClient(folder, batch_id))

    def deliver(parsed: DataFrame, batch_id: int) -> None:
        text = jvm_double_text("temperature")
        docs = parsed.select("seq", "id", "time", text.alias("temperature"))
        index_documents(docs, lambda: connect(batch_id), "sensor", id_col="seq")
        latest = latest_per_key(parsed, "id", "seq", ("temperature",))
        write_hash_fields(latest.select(F.col("id").alias("field"), text.alias("value")), lambda: connect(batch_id))

    job.run(feed_lines(spark, tables_dir), "msg_id", lambda s: s, steps, for_each_batch=deliver_batches(job, deliver))
    if client:
        return None
    doc = F.from_json("value", "id string, time string, temperature string")
    is_doc = F.col("store") == "index"
    return folder_entries(spark, folder).select(
        "store", "entry", F.when(is_doc, doc["id"]).otherwise(F.col("entry")).alias("id"),
        F.when(is_doc, doc["time"]).alias("time"),
        F.when(is_doc, doc["temperature"]).otherwise(F.col("value")).alias("temperature"))


_TEXT = """CASE CAST(temperature AS VARCHAR) WHEN 'nan' THEN 'NaN' WHEN 'inf' THEN 'Infinity' WHEN '-inf' THEN '-Infinity'
                ELSE CAST(temperature AS VARCHAR) END"""
TOPIC_RELAY_SQL = f"""
SELECT seq, 'SensorReading(' || id || ',' || time || ',' || {_TEXT} || ')' AS value FROM ({PARSE_FEED_TEXT_TIME_SQL})
"""
UPSERT_SENSOR_SQL = f"""
WITH w AS (
    SELECT id, arg_max(time, seq) AS time, arg_max(temperature, seq) AS temperature FROM ({PARSE_FEED_TEXT_TIME_SQL})
    WHERE CAST(temperature AS VARCHAR) NOT IN ('nan', 'inf', '-inf') GROUP BY id)
SELECT s.id, CASE WHEN w.id IS NULL THEN s.time ELSE w.time END AS time,
       CASE WHEN w.id IS NULL THEN s.temperature ELSE w.temperature END AS temperature
FROM sensor_sink s LEFT JOIN w ON s.id = w.id
UNION ALL SELECT id, time, temperature FROM w WHERE NOT EXISTS (SELECT 1 FROM sensor_sink s WHERE s.id = w.id)
"""
STORE_ENTRIES_SQL = f"""
WITH r AS (SELECT seq, id, time, {_TEXT} AS temperature FROM ({PARSE_FEED_TEXT_TIME_SQL}))
SELECT 'index' AS store, CAST(seq AS VARCHAR) AS entry, id, time, temperature FROM r
UNION ALL SELECT 'hash', id, id, NULL, arg_max(temperature, seq) FROM r GROUP BY id
"""
