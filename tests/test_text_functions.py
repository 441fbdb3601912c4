import random
import struct

from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_double_text, jvm_space_split, jvm_trim
from tests.jvm_model import java_double_text, java_space_split


def _random_doubles(n, seed=7):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        bits = rng.getrandbits(64)
        x = struct.unpack("<d", struct.pack("<Q", bits))[0]
        out.append(x)
    return out


EDGE_VALUES = [0.0, -0.0, 1.0, 30.0, 9999.0, 21.95, 23.5, -0.86, 1e7, 9999999.0, 1e-3,
               0.00099, 1e-4, 1e23, 2e23, 5e-324, 1.7976931348623157e308, 123456789.123,
               0.1, 1 / 3, float("nan"), float("inf"), float("-inf"), 100.0, 1234567.0,
               12345678.0, 31.21698, -1e-300]


def test_double_text_matches_shortest_java_form(spark):
    values = EDGE_VALUES + [v for v in _random_doubles(3000)] + [
        round(random.Random(1).uniform(-50, 60), k) for k in range(6)]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.t for r in df.select("i", jvm_double_text("x").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == java_double_text(v), (v, got[i])


def test_space_split_follows_jvm_rules(spark):
    # made-up lines covering the split boundary cases
    lines = ["", " ", "   ", "a", " a  b  ", "a b", "a\tb c", "  x", "é  ü", "a "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", jvm_space_split("s").alias("t")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == java_space_split(s), (s, got[i])
    assert got[4] == ["", "a", "", "b"]
    assert got[0] == [""]
    assert got[2] == []


def test_trim_strips_control_and_space_only(spark):
    df = spark.createDataFrame([("\t a \n",), (" a ",), ("   ",)], "s string")
    got = [r.t for r in df.select(jvm_trim("s").alias("t")).collect()]
    assert got == ["a", " a ", ""]
