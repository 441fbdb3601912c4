"""Site overviews, silence alarms, single landing and user reduces against plain Python."""

import duckdb
import pytest

from sensorflow.jobs import audit_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_regular_series_holds_readings_across_spans_and_groups_them_before_filling(spark, tmp_path):
    times = {"a": [0, 297, 298, 303, 599, 700], "b": [-2, 299, 600]}
    rows = [(n, i, t, float(t + 1000)) for n, (i, t) in enumerate((i, t) for i, seen in times.items() for t in seen)]
    spark.createDataFrame(rows, "seq long, id string, time long, temperature double").write.parquet(str(tmp_path / "readings.parquet"))
    want = {(i, s, float(last + 1000), s - last) for i, seen in times.items() for t in seen for s in range(t, t + 5)
            for last in [max(x for x in seen if x <= s)]}
    found = audit_jobs.regular_temperature_series(spark, str(tmp_path))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    # Sorting each reading once for every second that it fills takes several times the memory.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
