"""User functions with state and timers, and reduce functions, against plain Python."""

import datetime
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorflow.operators.custom import expand_rows, join_extremes, keyed_fold

# Seconds and temperatures of one sensor, and when its rising alarm goes off.
RISING_CASES = [
    ([(0, 1.0), (1, 2.0)], [6]),
    ([(0, 1.0), (1, 2.0), (3, 2.0)], [6]),
    ([(0, 1.0), (1, 2.0), (3, 1.0)], []),
    ([(0, 1.0), (1, 2.0), (6, 1.0)], [6]),
    ([(0, 1.0), (1, 2.0), (3, 3.0), (7, 4.0)], [6, 12]),
    ([(0, -1.0), (1, 0.0), (2, 1.0)], []),
]


def _extremes(spark, count):
    rng = random.Random(4)
    rows = [(i, "hot" if rng.random() < 0.4 else f"s{rng.randrange(9)}", rng.choice([1.5, 2.0, -3.0, float("nan") if i > 1900 else 0.0, 7.0]))
            for i in range(count)]
    df = spark.createDataFrame(rows, "seq long, id string, t double").repartition(5)
    return rows, df.select("seq", "id", F.col("t").alias("first_temperature"), F.col("t").alias("min_temperature"),
                           F.col("t").alias("max_temperature"), F.col("t").alias("last_temperature"), F.lit(1).alias("cnt"))


@pytest.mark.parametrize("emit", ["every", "last"])
def test_user_reduce_of_a_hot_key_runs_in_many_tasks(spark, emit):
    rows, df = _extremes(spark, 2000)
    schema = "seq long, id string, first_temperature double, min_temperature double, max_temperature double, last_temperature double, cnt int"
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows would be one partition
    try:
        found = keyed_fold(df, join_extremes, schema, emit=emit).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    want, state = [], {}
    for seq, key, t in rows:
        row = {"seq": seq, "id": key, "first_temperature": t, "min_temperature": t, "max_temperature": t, "last_temperature": t, "cnt": 1}
        state[key] = join_extremes(state[key], row) if key in state else row
        want.append(state[key])
    want = want if emit == "every" else list(state.values())
    columns = [c.split()[0] for c in schema.split(", ")]
    assert sorted(repr([r[c] for c in columns]) for r in found) == sorted(repr([w[c] for c in columns]) for w in want)
    if emit == "every":
        assert len({r.part for r in found if r.id == "hot"}) > 2
    assert keyed_fold(df.limit(0), join_extremes, schema, emit=emit).collect() == []


def test_user_reduce_joins_each_row_once(spark):
    joined = spark.sparkContext.accumulator(0)

    def join(earlier, later):
        joined.add(1)
        return {**earlier, "last": later["last"], "cnt": earlier["cnt"] + later["cnt"]}

    ids = ["hot" if i % 3 else [None, "", "a", "b"][i % 4] for i in range(3000)]
    df = spark.createDataFrame([(i, key, i, 1) for i, key in enumerate(ids)], "seq long, id string, last long, cnt long")
    found = keyed_fold(df.repartition(5), join, "id string, last long, cnt int", emit="last").collect()
    want = {key: (2999 - ids[::-1].index(key), ids.count(key)) for key in ids}
    assert len(found) == len(want) and {r.id: (r.last, r.cnt) for r in found} == want
    assert joined.value == len(ids) - len(want)


def test_user_reduce_gets_plain_values_of_every_type(spark):
    seen = spark.sparkContext.accumulator(0)
    columns = "seq long, id string, small int, text string, value double, flag boolean, day date, at timestamp, parts array<int>"
    day, at = datetime.date(2024, 2, 29), datetime.datetime(2024, 2, 29, 1, 2, 3)
    full, gaps = (7, "x", 1.5, True, day, at, [1, 2]), (None,) * 7

    def join(earlier, later):
        kinds = [type(earlier[c]).__name__ for c in ("seq", "id", "small", "text", "value", "flag", "day", "at", "parts")]
        seen.add(kinds == (["int", "str", "int", "str", "float", "bool", "date", "datetime", "list"] if earlier["id"] == "full"
                           else ["int", "str"] + ["NoneType"] * 7))
        return later

    for key, values in (("full", full), ("gaps", gaps)):
        df = spark.createDataFrame([(i, key, *values) for i in range(4)], columns).coalesce(1)
        assert [tuple(r) for r in keyed_fold(df, join, columns, emit="last").collect()] == [(3, key, *values)]
    assert seen.value == 6


def test_table_function_returns_any_number_of_rows(spark):
    class Digits:
        def eval(self, text: str):
            for at, letter in enumerate(text):
                if letter.isdigit():
                    yield at, int(letter)

    lines = spark.createDataFrame([("a1b22",), ("none",), (None,), ("7",), ("7",)], "line string")
    found = sorted(map(tuple, expand_rows(lines, "line", Digits, "at int, digit int").collect()))
    assert found == [(0, 7), (0, 7), (1, 1), (3, 2), (4, 2)]
