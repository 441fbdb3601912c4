"""Delivery while messages arrive: stand-in publishers and stores, restarts and repeated batches."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorflow.jobs import feed_jobs, live_delivery, word_jobs
from sensorflow.sinks import folder_stores
from sensorflow.sinks.custom import FolderStoreWriter, _Tasks, export
from sensorflow.streaming.runner import StreamJob
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def _bag(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


def test_relay_publishes_every_valid_message_across_restarts(spark, tables):
    published = []
    got = live_delivery.continuous_topic_relay(
        spark, tables, steps=4, publish=lambda batch: published.append([r.value for r in batch.collect()]))
    want = feed_jobs.kafka_relay_payload(spark, tables)
    assert _bag(got, want.columns) == _bag(want, want.columns)
    assert len(published) == 4 and sorted(sum(published, [])) == sorted(r.value for r in want.collect())


def test_relay_of_a_live_topic_resumes_where_it_stopped(spark):
    schema = "value string, partition_no int, offset_no long, received_at timestamp"
    job, published = StreamJob(spark, "relay"), []

    def send(*values):  # stands in for messages that reach the topic
        job.arrive(spark.createDataFrame([(v, 0, n, None) for n, v in enumerate(values)], schema))

    def relay():
        messages = job.arriving(spark.createDataFrame([], schema).schema)
        return live_delivery.relay_topic(job, messages, lambda b: published.extend(r.value for r in b.collect()), "0 seconds")

    send("s1, 1, 2.5")
    for later in (("s2, 2, 30", "broken"), ("s3, 3, -1.5",)):
        query = relay()
        query.processAllAvailable()
        query.stop()
        send(*later)
    query = relay()
    query.processAllAvailable()
    query.stop()
    assert sorted(published) == ["SensorReading(s1,1,2.5)", "SensorReading(s2,2,30.0)", "SensorReading(s3,3,-1.5)"]
    assert [r.value for r in spark.read.parquet(os.path.join(job.dir, "quarantine")).collect()] == ["broken"]


def test_stores_hold_every_message_and_the_last_value(spark, tables):
    got = live_delivery.deliver_feed_to_stores(spark, tables, steps=3)
    docs = feed_jobs.search_index_documents(spark, tables).withColumn("entry", F.col("seq").cast("string"))
    assert _bag(got.where("store = 'index'"), docs.drop("seq").columns) == _bag(docs, docs.drop("seq").columns)
    hashed = {r.entry: r.temperature for r in got.where("store = 'hash'").collect()}
    merged = feed_jobs.hash_sink_latest(spark, tables).where("hash_key = 'sensor_temperature'")
    assert hashed.items() <= {r.field: r.value for r in merged.collect()}.items()


def test_repeated_batch_changes_no_store(spark):
    job, sent = StreamJob(spark, "repeated"), []
    run = live_delivery.deliver_batches(job, lambda parsed, n: sent.append((n, parsed.count())), finite=True)
    batch = spark.createDataFrame([(1, "s1, 1, 2.5"), (2, "s1, 1, NaN"), (3, None)], "msg_id long, value string")
    run(batch, 7)
    run(batch, 7)
    assert sent == [(7, 1), (7, 1)]
    assert sorted(r.msg_id for r in spark.read.parquet(os.path.join(job.dir, "quarantine")).collect()) == [2, 3]


def test_table_of_last_arrivals_equals_batch_merge(spark, tmp_path):
    # Made up for the test: duplicate table rows, ids that differ in case, a late winner, a value no database holds.
    feed = [(1, "a, 50, 1"), (2, "b, 10, 2"), (3, "a, 40, 3"), (4, "A, 1, 4"), (5, "a, 60, NaN"), (6, "c, x, 6")]
    spark.createDataFrame(feed, "msg_id long, value string").write.parquet(str(tmp_path / "feed_lines.parquet"))
    table = [("a", "1", 0.5), ("a", None, None), ("old", "7", 7.0)]
    spark.createDataFrame(table, "id string, time string, temperature double").write.parquet(str(tmp_path / "sensor_sink.parquet"))
    got = sorted(map(tuple, live_delivery.mysql_upsert_sensor(spark, str(tmp_path), steps=4).collect()))
    assert got == [("A", "1", 4.0), ("a", "40", 3.0), ("a", "40", 3.0), ("b", "10", 2.0), ("c", "x", 6.0), ("old", "7", 7.0)]


def test_store_shows_an_export_whole_or_not_at_all(spark, tmp_path):
    class Failing(FolderStoreWriter):
        def write(self, batch):
            super().write(batch)
            if 70 in batch["n"].to_pylist():
                raise ValueError("made up for the test")

    rows = spark.range(100).selectExpr("id AS n").repartition(6)
    folder = str(tmp_path / "store")
    with pytest.raises(Exception, match="made up for the test"):
        export(rows, Failing(folder))
    store = FolderStoreWriter(folder)
    assert store.contents(spark, "n long").count() == 0
    export(rows, store)
    with pytest.raises(Exception, match="made up for the test"):
        export(rows, Failing(folder))
    assert sorted(r.n for r in store.contents(spark, "n long").collect()) == list(range(100))


def test_rows_of_a_failed_try_never_show(spark, tmp_path):
    store = FolderStoreWriter(str(tmp_path))
    batches = [pa.record_batch({"n": [1, 2]}), pa.record_batch({"n": [3]})]

    def breaking():
        yield batches[0]
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        _Tasks(store).write(breaking())
    receipts = [_Tasks(store).write(iter(batches)), _Tasks(store).write(iter([]))]
    _Tasks(store).commit(receipts)
    assert sorted(r.n for r in store.contents(spark, "n long").collect()) == [1, 2, 3]


def test_words_of_arriving_files_count_once(spark):
    job = StreamJob(spark, "arriving")
    inbox = os.path.join(job.dir, "inbox")
    os.makedirs(os.path.join(inbox, "sub"))
    # Made up for the test: line ends of two kinds, empty lines, and two files that are alike.
    for name, text in [("a.txt", "x y\r\nx\n\n"), ("sub/b.txt", "x  z"), ("c.txt", "y\rY\n"), ("d.txt", "y\rY\n"), (None, "")]:
        if name:
            with open(os.path.join(inbox, name), "w", encoding="utf-8", newline="") as file:
                file.write(text)
        got = {r.word: r.cnt for r in word_jobs.count_arriving_words(job, inbox, files_per_batch=1).collect()}
    assert got == {"x": 3, "y": 1, "": 1, "z": 1, "y\rY": 2}


def test_store_files_are_written_while_entries_arrive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_stores, "FILE_ENTRIES", 10)
    client = folder_stores.FolderClient(str(tmp_path / "stores"), 0)
    for start in range(0, 35, 5):
        client.bulk_index("sensor", [{"id": "s"}] * 5, [str(n) for n in range(start, start + 5)])
        assert len(client.lines) < 10
    client.close()
    assert sorted(int(r.entry) for r in folder_stores.folder_entries(spark, str(tmp_path / "stores")).collect()) == list(range(35))
