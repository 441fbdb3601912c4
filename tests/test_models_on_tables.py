"""Jobs on the sf0.01 tables compared with plain sequential Python models."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorflow.jobs import feed_jobs, reading_delivery, reading_state, word_jobs
from sensorflow.operators.words import running_word_count
from sensorflow.sources.tables import readings, word_lines
from tests.conftest import data_dir
from tests.jvm_model import java_double_text, java_space_split

SF = "sf0.01"


@pytest.fixture(scope="module")
def tables():
    return data_dir(SF)


def _rising_model(rows, delay_us=5_000_000):
    """Sequential replay of the rising-alert state machine for one key's rows."""
    fired = []
    last, deadline = 0.0, None
    for clock, c in rows:
        if deadline is not None and deadline <= clock:
            fired.append(deadline)
            deadline = None
        if c > last and last != 0 and deadline is None:
            deadline = clock + delay_us
        elif c < last or last == 0:
            deadline = None
        last = c
    if deadline is not None:
        fired.append(deadline)
    return fired


def test_running_word_count_model(spark, tables):
    lines = word_lines(spark, tables).select("line_id", "value").toPandas().sort_values("line_id")
    seen, want = {}, {}
    for line_id, value in zip(lines.line_id, lines.value):
        if len(value) == 0:
            continue
        for pos, w in enumerate(java_space_split(value)):
            seen[w] = seen.get(w, 0) + 1
            want[(line_id, pos)] = (w, seen[w])
    for limit in (None, 2000):
        got = {(r.line_id, r.pos): (r.word, r.cnt)
               for r in running_word_count(word_lines(spark, tables), max_group_rows=limit).collect()}
        assert got == want
    totals = {r.word: r.cnt for r in word_jobs.batch_word_count(spark, tables).collect()}
    all_tokens = {}
    for value in lines.value:
        for w in java_space_split(value):
            all_tokens[w] = all_tokens.get(w, 0) + 1
    assert totals == all_tokens


def test_text_payloads_match_model(spark, tables):
    r = readings(spark, tables).where("temperature IS NOT NULL").toPandas()
    want = {s: f"SensorReading({i},{t},{java_double_text(x)})"
            for s, i, t, x in zip(r.seq, r.id, r.time, r.temperature)}
    got = {x.seq: x.value for x in reading_delivery.reading_text_payload(spark, tables).collect()}
    assert got == want
    docs = {x.doc_id: x.temperature for x in reading_delivery.search_document_payload(spark, tables).collect()}
    assert docs == {str(s): java_double_text(x) for s, x in zip(r.seq, r.temperature)}


def test_feed_delivery_payloads(spark, tables):
    parsed = feed_jobs.parse_feed_text_time(spark, tables).toPandas()
    relay = {x.seq: x.value for x in feed_jobs.kafka_relay_payload(spark, tables).collect()}
    assert relay == {s: f"SensorReading({i},{t},{java_double_text(x)})"
                     for s, i, t, x in zip(parsed.seq, parsed.id, parsed.time, parsed.temperature)}
    last = parsed.sort_values("seq").groupby("id").tail(1)
    store = pd.read_parquet(f"{tables}/hash_store.parquet")
    model = {(h, f): v for h, f, v in zip(store.hash_key, store.field, store.value)}
    for i, x in zip(last.id, last.temperature):
        model[("sensor_temperature", i)] = java_double_text(x)
    got = {(x.hash_key, x.field): x.value for x in feed_jobs.hash_sink_latest(spark, tables).collect()}
    assert got == model
    sink = pd.read_parquet(f"{tables}/sensor_sink.parquet")
    winners = {i: (t, x) for i, t, x in zip(last.id, last.time, last.temperature)}
    rows = []
    for i, t, x in zip(sink.id, sink.time, sink.temperature):
        rows.append((i, *winners[i]) if i in winners else (i, t, x))
    present = set(i for i in sink.id if i is not None)
    rows += [(i, *v) for i, v in winners.items() if i not in present]
    norm = lambda rs: sorted(repr((a, b, None if c is None or (isinstance(c, float) and math.isnan(c)) else c)) for a, b, c in rs)
    got_rows = [(x.id, x.time, x.temperature) for x in feed_jobs.jdbc_upsert_sensor(spark, tables).collect()]
    assert norm(got_rows) == norm(rows)


def test_parse_and_quarantine_partition_the_feed(spark, tables):
    parsed = feed_jobs.parse_feed_lines(spark, tables).select("seq")
    bad = feed_jobs.feed_quarantine(spark, tables).select(F.col("msg_id").alias("seq"))
    total = spark.read.parquet(f"{tables}/feed_lines.parquet").count()
    both = parsed.unionByName(bad)
    assert both.count() == total and both.distinct().count() == total
