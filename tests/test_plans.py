"""Physical plans of built-in batch operators: JVM only, no single-task windows, pruned scans."""

import contextlib
import io
import re

import pytest

from sensorflow.jobs import feed_jobs, reading_delivery, reading_state, reading_windows, word_jobs
from sensorflow.plans import chunks
from sensorflow.plans.keyed_scan import first_value, keyed_scan, previous_value
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "MapInArrow", "FlatMapGroupsInPandas")

BUILT_IN = {
    "tumbling_min": reading_windows.tumbling_min,
    "sliding_min": reading_windows.sliding_min,
    "tumbling_count": reading_windows.tumbling_count,
    "jump_alerts": reading_state.jump_alerts_5,
    "rolling_sum": reading_state.rolling_sum_per_sensor,
    "rolling_min": reading_state.rolling_min_per_sensor,
    "running_count": reading_state.running_count_per_sensor,
    "latest": reading_state.latest_reading_per_sensor,
    "text_payload": reading_delivery.reading_text_payload,
    "parse": feed_jobs.parse_feed_lines,
    "transform_rolling_sum": feed_jobs.transform_rolling_sum,
    "word_count": word_jobs.batch_word_count,
    "running_word_count": word_jobs.running_word_counts,
}


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(BUILT_IN))
def test_built_in_plans_stay_on_the_jvm(spark, name):
    df = BUILT_IN[name](spark, data_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "AdaptiveSparkPlan" not in plan or "isFinalPlan=true" in plan
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "SinglePartition" not in plan, name
    # Formatted plans mark operators compiled by whole-stage code generation with "*".
    assert re.search(r"(^|[-+] )\* \w", plan, re.MULTILINE), name


def test_drop_policy_orders_only_the_bucket_table(spark):
    plan = _plan(reading_windows.tumbling_min_drop_late(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    # The only global ordering is over per-bucket maxima, which is broadcast back.
    assert plan.count("SinglePartition") <= 1
    assert "BroadcastExchange" in plan


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(reading_state.jump_alerts_5(spark, data_dir("sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("arrived_at" not in s and "time" not in s.replace("temperature", "")
                           for s in schemas)
    assert "PushedFilters: [IsNotNull(temperature)" in plan


def test_summaries_of_split_keys_need_no_sorting(spark):
    rows = spark.range(4000).selectExpr("id AS seq", "'hot' AS id", "id * 2 AS time")
    found = keyed_scan(rows, "id", "seq", [first_value("time", "first"), previous_value("time", "before")], max_group_rows=500)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.seq, r.first, r.before) for r in found.collect()} == {(i, 0, 2 * i - 2 if i else None) for i in range(4000)}


@pytest.mark.parametrize("count", [100_000, 100_003])
def test_bounds_of_ordinary_inputs_take_one_pass(spark, monkeypatch, count):
    monkeypatch.setattr(chunks, "chunk_bounds", lambda *_: pytest.fail("read the input a second time"))
    rows = spark.range(count).withColumnRenamed("id", "seq")
    total, limit, bounds = chunks.plan_bounds(rows, "seq")
    parts = chunks.with_chunk(rows, "seq", bounds, "part").groupBy("part").count().collect()
    assert total == count and len(parts) == 2 * chunks.parallelism_of(rows)
    assert max(r["count"] for r in parts) < 1.2 * limit
