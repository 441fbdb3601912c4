"""Sink writers: statements for databases, store clients, text outputs, quarantines."""

import glob
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from sensorflow.jobs import deliveries, feed_jobs
from sensorflow.sinks.jdbc import upsert_statements
from tests.conftest import data_dir

SF = "sf0.001"


class FolderHashClient:
    """Fake key-value client for the test: appends HSET calls to a JSON-lines file."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")

    def hset_many(self, hash_key, mapping):
        with open(self.path, "a", encoding="utf-8") as fh:
            for k, v in mapping.items():
                fh.write(json.dumps([hash_key, k, v]) + "\n")


class FolderSearchClient:
    """Fake search client for the test: documents keyed by id in JSON-lines files."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")

    def bulk_index(self, index, docs, ids):
        with open(self.path, "a", encoding="utf-8") as fh:
            for doc, doc_id in zip(docs, ids or [None] * len(docs)):
                fh.write(json.dumps([index, doc_id, doc]) + "\n")


def _read_lines(folder):
    out = []
    for f in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(f, encoding="utf-8") as fh:
            out += [json.loads(x) for x in fh]
    return out


def test_hash_and_search_clients(spark):
    tables = data_dir(SF)
    folder = tempfile.mkdtemp(prefix="hash-")
    n = deliveries.run_hash_sink(spark, tables, lambda: FolderHashClient(folder))
    written = {(h, k): v for h, k, v in _read_lines(folder)}
    assert n == len(written)
    merged = {(r.hash_key, r.field): r.value for r in feed_jobs.hash_sink_latest(spark, tables).collect()}
    for key, value in written.items():
        assert merged[key] == value
    docs_dir = tempfile.mkdtemp(prefix="docs-")
    count = deliveries.run_search_index(spark, tables, lambda: FolderSearchClient(docs_dir))
    docs = _read_lines(docs_dir)
    assert count == len(docs) == feed_jobs.parse_feed_text_time(spark, tables).count()
    assert all(set(d) == {"id", "time", "temperature"} for _, _, d in docs)
    assert all(isinstance(v, str) for _, _, d in docs for v in d.values())


@pytest.mark.parametrize("url", ["jdbc:mysql://db/test", "jdbc:postgresql://db/test"])
def test_upsert_statements_update_then_insert(url):
    con = duckdb.connect()
    con.execute("CREATE TABLE sensor (id VARCHAR, time VARCHAR, temperature DOUBLE)")
    con.execute("CREATE TABLE stage (id VARCHAR, time VARCHAR, temperature DOUBLE)")
    con.executemany("INSERT INTO sensor VALUES (?, ?, ?)", [("s1", "1", 1.0), ("s1", "2", 2.0), ("S1", "3", 3.0), ("old", None, None)])
    con.executemany("INSERT INTO stage VALUES (?, ?, ?)", [("s1", "9", 9.5), ("new", "8", None), ("s1 ", "7", 7.0)])
    for _ in range(2):  # a repeated batch changes nothing
        for statement in upsert_statements(url, "sensor", "stage", ["id", "time", "temperature"], "id"):
            con.execute(statement.replace("`", '"'))
        rows = con.execute("SELECT * FROM sensor").fetchall()
        assert sorted(rows, key=repr) == sorted(
            [("s1", "9", 9.5), ("s1", "9", 9.5), ("S1", "3", 3.0), ("old", None, None), ("new", "8", None), ("s1 ", "7", 7.0)], key=repr)


def test_upsert_compares_bytes_on_mysql():
    update, insert = upsert_statements("jdbc:mysql://db/test", "sensor", "stage", ["id", "time"], "id")
    same = "s.`id` = t.`id` AND CAST(s.`id` AS BINARY) = CAST(t.`id` AS BINARY)"
    assert update == (f"UPDATE sensor t SET `time` = (SELECT s.`time` FROM stage s WHERE {same}) "
                      f"WHERE EXISTS (SELECT 1 FROM stage s WHERE {same})")
    assert insert == ("INSERT INTO sensor (`id`, `time`) SELECT s.`id`, s.`time` FROM stage s "
                      f"WHERE NOT EXISTS (SELECT 1 FROM sensor t WHERE {same})")


FEED_JOBS = [
    ("rising_temperature_alerts", True), ("transform_rolling_reduce", False), ("connect_and_comap", True),
    ("union_tagged", True), ("table_select_filter", False), ("table_window_count", False), ("sql_window_count", False),
    ("hash_sink_latest", True), ("search_index_documents", True), ("jdbc_upsert_sensor", True), ("kafka_relay_payload", True),
]


@pytest.mark.parametrize("name,time_as_text", FEED_JOBS)
def test_feed_jobs_set_bad_messages_aside(spark, tmp_path, name, time_as_text):
    # Made up for the test: one good message, one with a broken time, one with a broken temperature.
    feed = spark.createDataFrame([(1, "s1, 5, 20.5"), (2, "s1, 5.5, 20.5"), (3, "s1, 5, --")], "msg_id long, value string")
    feed.withColumn("received_at", F.timestamp_seconds("msg_id")).write.parquet(str(tmp_path / "feed_lines.parquet"))
    spark.createDataFrame([], "hash_key string, field string, value string").write.parquet(str(tmp_path / "hash_store.parquet"))
    spark.createDataFrame([], "id string, time string, temperature double").write.parquet(str(tmp_path / "sensor_sink.parquet"))
    out = str(tmp_path / "out")
    deliveries.run_feed_job(getattr(feed_jobs, name), spark, str(tmp_path), out, time_as_text)
    assert sorted(r.msg_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == ([3] if time_as_text else [2, 3])
    assert spark.read.parquet(f"{out}/result").columns


def test_text_outputs_and_fanout(spark):
    tables = data_dir(SF)
    out = tempfile.mkdtemp(prefix="out-")
    deliveries.run_batch_word_count(spark, os.path.join(tables), os.path.join(out, "wc"))
    from sensorflow.jobs import word_jobs

    lines = spark.read.text(os.path.join(out, "wc"))
    assert lines.count() == word_jobs.batch_word_count(spark, tables).count()
    assert lines.where(F.col("value").startswith("(")).count() == lines.count()
    deliveries.run_jump_alert_fanout(spark, tables, os.path.join(out, "fan"))
    routed = spark.read.parquet(os.path.join(out, "fan", "outputs"))
    by = {r.output: r.n for r in routed.groupBy("output").agg(F.count("*").alias("n")).collect()}
    parsed = feed_jobs.parse_feed_lines(spark, tables)
    assert by["readings"] == parsed.where("temperature IS NOT NULL").count()
    fan = feed_jobs.jump_alert_fanout_job(spark, tables)
    assert by.get("process", 0) == fan.where("rule = 'process'").count()
    assert by.get("flatmap", 0) == fan.where("rule = 'flatmap'").count()
    quarantine = spark.read.parquet(os.path.join(out, "fan", "quarantine"))
    assert quarantine.count() + parsed.count() == spark.read.parquet(f"{tables}/feed_lines.parquet").count()


def test_multi_output_jobs_write_what_the_queries_return(spark):
    tables = data_dir(SF)
    out = tempfile.mkdtemp(prefix="runs-")

    def bag(df, cols):
        return sorted(repr(tuple(r)) for r in df.select(*cols).collect())

    deliveries.run_parse_feed(spark, tables, os.path.join(out, "parse"))
    parsed = feed_jobs.parse_feed_lines(spark, tables)
    landed = spark.read.parquet(os.path.join(out, "parse", "readings"))
    assert bag(landed, parsed.columns) == bag(parsed, parsed.columns)
    bad = feed_jobs.feed_quarantine(spark, tables)
    assert bag(spark.read.parquet(os.path.join(out, "parse", "quarantine")), bad.columns) == \
        bag(bad, bad.columns)
    deliveries.run_split_and_select(spark, tables, os.path.join(out, "split"))
    routed = spark.read.parquet(os.path.join(out, "split", "outputs"))
    want = feed_jobs.split_and_select(spark, tables)
    assert bag(routed, want.columns) == bag(want, want.columns)
    deliveries.run_tumbling_min_job(spark, tables, os.path.join(out, "tmin"))
    mins = spark.read.parquet(os.path.join(out, "tmin", "minimums"))
    want = feed_jobs.tumbling_min_job(spark, tables)
    assert bag(mins, want.columns) == bag(want, want.columns)
    deliveries.run_transform_rolling_sum(spark, tables, os.path.join(out, "sums"))
    lines = spark.read.text(os.path.join(out, "sums", "sums"))
    assert lines.count() == feed_jobs.transform_rolling_sum(spark, tables).count()
    assert lines.where(~F.col("value").startswith("sensor> (")).count() == 0
