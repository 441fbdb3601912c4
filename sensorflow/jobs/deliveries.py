"""Jobs that deliver their results: text files, tables, quarantine, stores and databases.

Each ``run_*`` function reads the landed tables under ``tables_dir`` and writes under
``out_dir`` (or to the given external target). Outputs that belong together come from
one read: routed rows carry an ``output`` column and are written partitioned by it, and
a job writing several outputs parses the feed once and keeps the parse in the checkpoint
folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import labelled_line
from sensorflow.jobs import feed_jobs, reading_delivery, word_jobs
from sensorflow.operators.alerts import jump_flags
from sensorflow.operators.latest import latest_per_key
from sensorflow.operators.rolling import rolling_sum
from sensorflow.operators.routing import split_outputs
from sensorflow.operators.windows import window_min
from sensorflow.session import fixed
from sensorflow.sinks.files import tuple_text, write_table, write_text_lines
from sensorflow.sinks.jdbc import upsert_jdbc
from sensorflow.sinks.kafka import write_topic
from sensorflow.sinks.stores import index_documents, write_hash_fields
from sensorflow.sources.feed import flag_feed, quarantine, split_flagged
from sensorflow.sources.tables import feed_lines


def parse_once(spark: SparkSession, tables_dir: str, time_as_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) of the feed, parsed once for all outputs of one job."""
    return split_flagged(fixed(flag_feed(feed_lines(spark, tables_dir), time_as_text)))


def run_feed_job(job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, tables_dir: str, out_dir: str,
                 time_as_text: bool = False) -> None:
    """Write what a job over the sensor feed returns, and the messages that it couldn't use.

    ``time_as_text`` is for jobs that take a message's time as text, so any time is good.
    """
    write_table(job(spark, tables_dir), os.path.join(out_dir, "result"))
    write_table(quarantine(feed_lines(spark, tables_dir), time_as_text), os.path.join(out_dir, "quarantine"))


def run_batch_word_count(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Word counts written as ``(word,cnt)`` text lines."""
    counts = word_jobs.batch_word_count(spark, tables_dir)
    write_text_lines(counts.select(tuple_text("word", "cnt").alias("line")), out_dir)


def run_echo_sensor_feed(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Every non-null message as a ``file1> `` labelled line."""
    write_text_lines(feed_jobs.echo_sensor_feed(spark, tables_dir), out_dir)


def run_labelled_text_output(spark: SparkSession, tables_dir: str, out_dir: str,
                             label: str = "sensor") -> None:
    """Readings as ``<label>> SensorReading(...)`` lines."""
    write_text_lines(reading_delivery.labelled_text_output(spark, tables_dir, label), out_dir)


def run_parse_feed(spark: SparkSession, tables_dir: str, out_dir: str,
                   time_as_text: bool = False) -> None:
    """Parsed readings and the quarantine (msg_id, value), as two tables from one parse."""
    parsed, bad = parse_once(spark, tables_dir, time_as_text)
    write_table(parsed, os.path.join(out_dir, "readings"))
    write_table(bad, os.path.join(out_dir, "quarantine"))


def run_transform_rolling_sum(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Running sums written as ``sensor> (seq,id,time,temperature)`` lines, plus quarantine."""
    parsed, bad = parse_once(spark, tables_dir, time_as_text=True)
    sums = rolling_sum(parsed)
    line = labelled_line("sensor", tuple_text("seq", "id", "time", "temperature"))
    write_text_lines(sums.select(line.alias("line")), os.path.join(out_dir, "sums"))
    write_table(bad, os.path.join(out_dir, "quarantine"))


def run_split_and_select(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Outputs high, lower and all as separate folders (``output=<name>``), one scan."""
    parsed, bad = parse_once(spark, tables_dir, time_as_text=True)
    write_table(split_outputs(parsed), os.path.join(out_dir, "outputs"),
                partition_by=("output",))
    write_table(bad, os.path.join(out_dir, "quarantine"))


def run_jump_alert_fanout(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Readings, 5-degree and 10-degree alerts as three outputs of one read of the feed."""
    parsed, bad = parse_once(spark, tables_dir)
    flagged = jump_flags(parsed, {"_p": 5.0, "_f": 10.0}, keep=("time",))
    outputs = F.array(F.lit("readings"), F.when(F.col("_p"), F.lit("process")),
                      F.when(F.col("_f"), F.lit("flatmap")))
    routed = (flagged.select(F.explode(outputs).alias("output"), "seq", "id", "time",
                             "last_temperature", "temperature")
              .where(F.col("output").isNotNull()))
    write_table(routed, os.path.join(out_dir, "outputs"), partition_by=("output",))
    write_table(bad, os.path.join(out_dir, "quarantine"))


def run_tumbling_min_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Window minimums (1 s watermark delay), the parsed readings and the quarantine."""
    parsed, bad = parse_once(spark, tables_dir)
    write_table(window_min(parsed, size=5, late="drop", delay=1),
                os.path.join(out_dir, "minimums"))
    write_table(parsed, os.path.join(out_dir, "readings"))
    write_table(bad, os.path.join(out_dir, "quarantine"))


def run_kafka_relay(spark: SparkSession, tables_dir: str, servers: str, topic: str = "sinkTest") -> None:
    """Publish each valid message's record text to ``topic`` without a key."""
    write_topic(feed_jobs.kafka_relay_payload(spark, tables_dir), servers, topic)


def run_hash_sink(spark: SparkSession, tables_dir: str, client_factory) -> int:
    """Write each sensor's last temperature text into hash ``sensor_temperature``."""
    from sensorflow.functions.text import jvm_double_text

    parsed = feed_jobs.parsed_feed(spark, tables_dir, time_as_text=True)
    latest = latest_per_key(parsed, "id", "seq", ("temperature",))
    updates = latest.select(F.col("id").alias("field"), jvm_double_text("temperature").alias("value"))
    return write_hash_fields(updates, client_factory, "sensor_temperature")


def run_search_index(spark: SparkSession, tables_dir: str, client_factory,
                     use_ids: bool = True) -> int:
    """Index one all-text document per valid message in index ``sensor``."""
    docs = feed_jobs.search_index_documents(spark, tables_dir)
    if not use_ids:
        docs = docs.drop("seq")
    return index_documents(docs, client_factory, "sensor", id_col="seq" if use_ids else None)


def run_jdbc_upsert(spark: SparkSession, tables_dir: str, url: str, table: str = "sensor",
                    properties: dict[str, str] | None = None) -> None:
    """Upsert each sensor's last-arrived message into relational table ``table``."""
    parsed = feed_jobs.parsed_feed(spark, tables_dir, time_as_text=True)
    winners = latest_per_key(parsed, "id", "seq", ("time", "temperature"))
    upsert_jdbc(winners.select("id", "time", "temperature"), url, table, "id", properties,
                column_types="id VARCHAR(256)")
