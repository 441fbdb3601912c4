"""Property tests: split plans equal short sequential models on random inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sensorflow.operators.windows import window_count
from sensorflow.plans.keyed_scan import (first_value, keyed_scan, previous_value, running_count,
                                         running_min, running_sum)

VALUES = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(-0.0),
                   st.integers(-30, 60).map(float))
ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 40),
                          VALUES), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, id string, time bigint, temperature double")


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) else a == b


@SETTINGS
@given(rows=ROWS, limit=st.integers(1, 8))
def test_keyed_scan_matches_sequential_model(spark, rows, limit):
    df = _frame(spark, rows)
    got = {r.seq: r for r in keyed_scan(
        df, ["id"], ["seq"],
        [running_count("n"), running_sum("temperature", "total"), first_value("time", "t1"),
         previous_value("temperature", "prev"), running_min("temperature", "low")],
        max_group_rows=limit).collect()}
    state = {}
    for seq, (key, t, v) in enumerate(rows, start=1):
        n, total, t1, prev, low, nan_seen = state.get(key, (0, None, t, None, None, False))
        if v is not None and not math.isnan(v):
            low = v if low is None else min(low, v)
        nan_seen = nan_seen or (v is not None and math.isnan(v))
        want_prev = prev if n else None
        total = v if total is None else (total if v is None else total + v)
        n += 1
        r = got[seq]
        assert r.n == n and r.t1 == t1
        assert _same(r.total, total)
        assert _same(r.prev, want_prev)
        assert _same(r.low, float("nan") if nan_seen else low)
        state[key] = (n, total, t1, v, low, nan_seen)


@SETTINGS
@given(rows=ROWS, delay=st.integers(0, 6), limit=st.integers(1, 8))
def test_drop_policy_matches_model(spark, rows, delay, limit):
    got = {(r.id, r.window_start): r.cnt for r in window_count(
        _frame(spark, rows), size=10, late="drop", delay=delay, max_group_rows=limit).collect()}
    want, top = {}, None
    for key, t, _ in rows:
        s = t - t % 10
        if top is None or s + 10 > top - delay:
            want[(key, s)] = want.get((key, s), 0) + 1
        top = t if top is None else max(top, t)
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(allow_nan=True, allow_infinity=True), min_size=50, max_size=200))
def test_double_text_matches_java_model(spark, values):
    from sensorflow.functions.text import jvm_double_text
    from tests.jvm_model import java_double_text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.t for r in df.select("i", jvm_double_text("x").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == java_double_text(v), (v, got[i])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(st.sampled_from([" ", " ", "a", "b", "\t", "\u00e9", "e\u0301",
                                                "\u0416", "\u5b57", ",", "."]),
                               max_size=12).map("".join), min_size=1, max_size=40))
def test_tokens_and_counts_match_java_split(spark, lines):
    from sensorflow.operators.words import running_word_count, word_count
    from tests.jvm_model import java_space_split

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id bigint, value string")
    want = {}
    for v in lines:
        for w in java_space_split(v):
            want[w] = want.get(w, 0) + 1
    assert {r.word: r.cnt for r in word_count(df).collect()} == want
    seen, running = {}, {}
    for i, v in enumerate(lines):
        if not v:
            continue
        for pos, w in enumerate(java_space_split(v)):
            seen[w] = seen.get(w, 0) + 1
            running[(i, pos)] = (w, seen[w])
    got = {(r.line_id, r.pos): (r.word, r.cnt)
           for r in running_word_count(df, max_group_rows=3).collect()}
    assert got == running
