"""Boundary cases of parsing, tokenizing, alerts and late-data policies."""

import pytest
from sensorflow.operators.windows import window_min
from sensorflow.operators.words import running_word_count, word_count
from sensorflow.sources.feed import split_feed


def _readings(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, id string, time bigint, temperature double")


def test_parse_rules(spark):
    # made-up messages covering each parse rule
    values = ["a, 1, 2, extra", "a, 1", "a, 1, x", None, "", "   ", " b ,\t7 , 30,5",
              "c, 1735689642.5, 3", "d, 99999999999999999999, 3", "e, +5, -1e3", "f, 5, NaN",
              "g, 5, nan", "h, 5, Infinity", "i, 5, -Infinity", "j, 17x5, 2", ", 5, 1"]
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")
    ok, bad = split_feed(feed)
    got = {r.seq: (r.id, r.time, r.temperature) for r in ok.collect()}
    assert got[0] == ("a", 1, 2.0)
    assert got[6] == ("b", 7, 30.0)
    assert got[9] == ("e", 5, -1000.0)
    assert got[10][2] != got[10][2]
    assert got[12][2] == float("inf") and got[13][2] == float("-inf")
    assert got[15] == ("", 5, 1.0)
    assert set(got) == {0, 6, 9, 10, 12, 13, 15}
    assert {r.msg_id for r in bad.collect()} == set(range(len(values))) - set(got)
    ok_text, _ = split_feed(feed, time_as_text=True)
    text = {r.seq: r.time for r in ok_text.collect()}
    assert text[7] == "1735689642.5" and text[14] == "17x5" and text[8] == "99999999999999999999"


def test_word_count_boundaries(spark):
    lines = spark.createDataFrame([(1, ""), (2, " a  b  "), (3, "   "), (4, "a")],
                                  "line_id bigint, value string")
    counts = {r.word: r.cnt for r in word_count(lines).collect()}
    assert counts == {"": 3, "a": 2, "b": 1}
    running = [(r.line_id, r.pos, r.word, r.cnt) for r in
               running_word_count(lines).orderBy("line_id", "pos").collect()]
    assert running == [(2, 0, "", 1), (2, 1, "a", 1), (2, 2, "", 2), (2, 3, "b", 1), (4, 0, "a", 2)]


@pytest.mark.parametrize("delay,expected", [(0, 3.0), (1, 1.0)])
def test_drop_policy_delay(spark, delay, expected):
    r = _readings(spark, [(1, "s", 1, 3.0), (2, "s", 5, 9.0), (3, "s", 2, 1.0)])
    got = {x.window_start: x.min_temperature for x in
           window_min(r, size=5, late="drop", delay=delay).collect()}
    assert got == {0: expected, 5: 9.0}


def test_drop_uses_all_keys(spark):
    r = _readings(spark, [(1, "s", 1, 1.0), (2, "t", 6, 1.0), (3, "s", 2, 5.0)])
    one = {(x.id, x.window_start): x.min_temperature for x in window_min(r, size=5, late="drop", delay=1).collect()}
    assert one[("s", 0)] == 1.0
    six = {(x.id, x.window_start): x.min_temperature for x in window_min(r, size=5, late="drop", delay=6).collect()}
    assert six[("s", 0)] == 1.0
    r2 = _readings(spark, [(1, "s", 1, 9.0), (2, "t", 6, 1.0), (3, "s", 2, 5.0)])
    dropped = {(x.id, x.window_start): x.min_temperature for x in window_min(r2, size=5, late="drop", delay=1).collect()}
    kept = {(x.id, x.window_start): x.min_temperature for x in window_min(r2, size=5, late="drop", delay=6).collect()}
    assert dropped[("s", 0)] == 9.0 and kept[("s", 0)] == 5.0


def test_sliding_drop_is_per_window(spark):
    r = _readings(spark, [(1, "s", 9, 3.0), (2, "s", 5, 1.0)])
    got = {x.window_start: x.min_temperature for x in
           window_min(r, size=8, slide=4, late="drop", delay=1).collect()}
    assert got == {4: 1.0, 8: 3.0}


def test_offset_windows(spark):
    r = _readings(spark, [(1, "s", 8, 1.0)])
    got = sorted(x.window_start for x in window_min(r, size=10, slide=5, offset=2).collect())
    assert got == [2, 7]


def test_window_min_nan_wins(spark):
    r = _readings(spark, [(1, "s", 1, 3.0), (2, "s", 2, float("nan")), (3, "s", 3, None)])
    got = window_min(r, size=5).first().min_temperature
    assert got != got


RISING_CASES = [
    ([(0, 1.0), (1, 2.0)], [6]),
    ([(0, 1.0), (1, 2.0), (3, 2.0)], [6]),
    ([(0, 1.0), (1, 2.0), (3, 1.0)], []),
    ([(0, 1.0), (1, 2.0), (6, 1.0)], [6]),
    ([(0, 1.0), (1, 2.0), (3, 3.0), (7, 4.0)], [6, 12]),
    ([(0, -1.0), (1, 0.0), (2, 1.0)], []),
]


@pytest.mark.parametrize("size,slide,offset", [(10, 4, 0), (7, 3, 2), (5, 5, 1), (8, 4, 28800)])
def test_window_assignment_matches_enumeration(spark, size, slide, offset):
    from sensorflow.operators.windows import assign_windows

    times = [-7, -1, 0, 1, 3, 4, 9, 10, 11, 1735689642]
    df = spark.createDataFrame([(t,) for t in times], "time bigint")
    got = sorted((r.time, r.window_start) for r in assign_windows(df, "time", size, slide, offset).collect())
    want = []
    for t in times:
        first = t - size + 1
        s = first + ((offset - first) % slide)
        while s <= t:
            want.append((t, s))
            s += slide
    assert got == sorted(want)


def test_running_totals_do_not_depend_on_partitioning(spark):
    from sensorflow.operators.rolling import rolling_sum

    rows = spark.range(6000).selectExpr(
        "id AS seq", "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('s', id % 40) END AS id", "id AS time",
        "CASE WHEN id = 5990 THEN double('NaN') WHEN id = 4000 THEN 1e300 ELSE (id * 7919 % 4001) / 7 END AS temperature")
    found = [sorted((r.seq, repr(r.temperature)) for r in rolling_sum(rows, max_group_rows=n).collect())
             for n in (None, 90, 700, 10 ** 6)]
    assert found[0] == found[1] == found[2] == found[3]


def test_line_separators_and_huge_times_in_messages(spark, tmp_path):
    from sensorflow.jobs import feed_jobs

    # Made up for the test: fields that end in unusual line separators, and a time in microseconds.
    values = ["s1, 5, 20.5\u0085", "s1, 5\u2028, 20.5", "s1, 1735689642000000, 3.5", "s1, 7, 4.5", "s1, -3, 4.5"]
    feed = spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")
    feed.write.parquet(str(tmp_path / "feed_lines.parquet"))
    assert sorted(r.msg_id for r in feed_jobs.feed_quarantine(spark, str(tmp_path)).collect()) == [0, 1]
    by_sql, by_table = (sorted(map(tuple, job(spark, str(tmp_path)).select(
        "id", "window_start", "window_end", "cnt").collect()))
        for job in (feed_jobs.sql_window_count, feed_jobs.table_window_count))
    assert by_sql == by_table and len(by_sql) == 3
